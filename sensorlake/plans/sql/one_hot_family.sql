WITH f AS (
    SELECT * FROM (
        SELECT topic, log_partition, log_offset, sensor_type, "timestamp", lag(value) OVER w AS prev_value
        FROM readings
        WHERE id IS NOT NULL AND sensor_type IS NOT NULL AND value IS NOT NULL AND isfinite(value)
        WINDOW w AS (PARTITION BY id ORDER BY "timestamp", log_partition, log_offset)
    ) AS x WHERE prev_value IS NOT NULL
),
cats AS (
    SELECT list_sort(list(DISTINCT sensor_type)) AS c FROM f WHERE "timestamp" <= TIMESTAMPTZ '2025-03-24 00:00:00+00'
)
SELECT topic, log_partition, log_offset, sensor_type,
       list_transform(c, lambda x: CASE WHEN x = sensor_type THEN 1.0 ELSE 0.0 END)
           || [CASE WHEN list_contains(c, sensor_type) THEN 0.0 ELSE 1.0 END] AS family_vector
FROM f, cats
