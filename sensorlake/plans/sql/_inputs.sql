-- Decoded inputs shared by the statements of this folder (DuckDB dialect).
-- decoded: every readings-log row; readings: one row per log position;
-- announcements: one row per announcement position; catalog: cleaned configs.
decoded AS (
    SELECT
        try(decode(key)) AS key,
        "timestamp",
        CASE WHEN is_obj THEN json_extract_string(txt, '$.id') END AS id,
        CASE WHEN is_obj THEN json_extract_string(txt, '$.name') END AS name,
        CASE WHEN is_obj THEN json_extract_string(txt, '$.sensor_type') END AS sensor_type,
        CASE WHEN is_obj AND json_type(txt, '$.value') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
             THEN CAST(CAST(json_extract(txt, '$.value') AS DOUBLE) AS FLOAT) END AS value,
        topic,
        "partition" AS log_partition,
        "offset" AS log_offset,
        CAST(timezone('UTC', "timestamp") AS DATE) AS reading_date,
        raw,
        txt,
        is_obj
    FROM (
        SELECT *, value AS raw, try(decode(value)) AS txt,
               CASE WHEN json_valid(try(decode(value))) THEN json_type(try(decode(value))) = 'OBJECT'
                    ELSE false END AS is_obj
        FROM reading_log
    ) AS t
),
readings AS (
    SELECT DISTINCT ON (topic, log_partition, log_offset) * FROM decoded
),
announcements AS (
    SELECT DISTINCT ON (topic, log_partition, log_offset)
        CASE WHEN a_obj THEN json_extract_string(atxt, '$.id') END AS id,
        CASE WHEN a_obj THEN json_extract_string(atxt, '$.name') END AS name,
        "timestamp", topic, "partition" AS log_partition, "offset" AS log_offset
    FROM (
        SELECT *, try(decode(value)) AS atxt,
               CASE WHEN json_valid(try(decode(value))) THEN json_type(try(decode(value))) = 'OBJECT'
                    ELSE false END AS a_obj
        FROM announcement_log
    ) AS a
),
catalog AS (
    SELECT
        config_path,
        coalesce(id, '') AS id,
        coalesce(name, '') AS name,
        coalesce(topic, '') AS topic,
        coalesce(data_topic, '') AS data_topic,
        CASE WHEN type IN (SELECT family FROM families) THEN type ELSE 'unclassified' END AS sensor_type,
        coalesce(CASE WHEN regexp_full_match(trim(frequency), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                      THEN CAST(trim(frequency) AS DOUBLE) END, 1.0) AS frequency
    FROM sensor_configs
)
