WITH c AS (
    SELECT topic, reading_date AS day, value,
           CASE WHEN raw IS NULL OR octet_length(raw) = 0 THEN 'empty_payload'
                WHEN NOT is_obj THEN 'unparsable'
                WHEN id IS NULL THEN 'missing_id'
                WHEN sensor_type IS NULL THEN 'missing_sensor_type'
                WHEN value IS NULL THEN 'missing_value' END AS reason
    FROM readings
)
SELECT topic, day, count(*) AS n_records,
       count(*) FILTER (WHERE reason = 'empty_payload') AS n_empty,
       count(*) FILTER (WHERE reason = 'unparsable') AS n_unparsable,
       count(*) FILTER (WHERE reason = 'missing_id') AS n_missing_id,
       count(*) FILTER (WHERE reason = 'missing_sensor_type') AS n_missing_sensor_type,
       count(*) FILTER (WHERE reason = 'missing_value') AS n_missing_value,
       count(*) FILTER (WHERE reason IS NULL AND (isnan(value) OR isinf(value))) AS n_non_finite
FROM c GROUP BY topic, day
