WITH f AS (
    SELECT * FROM (
        SELECT topic, log_partition, log_offset, "timestamp", value, lag(value) OVER w AS prev_value
        FROM readings
        WHERE id IS NOT NULL AND sensor_type IS NOT NULL AND value IS NOT NULL AND isfinite(value)
        WINDOW w AS (PARTITION BY id ORDER BY "timestamp", log_partition, log_offset)
    ) AS x WHERE prev_value IS NOT NULL
),
p AS (
    SELECT coalesce(regr_slope(CAST(value AS DOUBLE), CAST(prev_value AS DOUBLE)), 0.0) AS b,
           avg(CAST(value AS DOUBLE)) AS my, avg(CAST(prev_value AS DOUBLE)) AS mx,
           var_pop(CAST(prev_value AS DOUBLE)) AS vx
    FROM f WHERE "timestamp" <= TIMESTAMPTZ '2025-03-24 00:00:00+00'
)
SELECT topic, log_partition, log_offset, CAST(value AS DOUBLE) AS value,
       CASE WHEN vx > 0 THEN (my - b * mx) + b * CAST(prev_value AS DOUBLE) ELSE my END AS prediction
FROM f, p
