WITH f AS (
    SELECT * FROM (
        SELECT topic, log_partition, log_offset, id, sensor_type, "timestamp", value,
               CAST(lag(value) OVER w AS DOUBLE) AS prev_value,
               avg(CAST(value AS DOUBLE)) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS prev3_mean,
               CAST(hour(timezone('UTC', "timestamp")) AS INTEGER) AS hour_of_day
        FROM readings
        WHERE id IS NOT NULL AND sensor_type IS NOT NULL AND value IS NOT NULL AND isfinite(value)
        WINDOW w AS (PARTITION BY id ORDER BY "timestamp", log_partition, log_offset)
    ) AS x WHERE prev_value IS NOT NULL
),
p AS (
    SELECT avg(prev_value) AS m1, stddev_samp(prev_value) AS s1, avg(prev3_mean) AS m2, stddev_samp(prev3_mean) AS s2,
           avg(hour_of_day) AS m3, stddev_samp(hour_of_day) AS s3, list_sort(list(DISTINCT sensor_type)) AS c
    FROM f WHERE "timestamp" <= TIMESTAMPTZ '2025-03-24 00:00:00+00'
)
SELECT topic, log_partition, log_offset, id, sensor_type, "timestamp", CAST(value AS DOUBLE) AS label,
       [CASE WHEN s1 > 0 THEN (prev_value - m1) / s1 ELSE 0.0 END,
        CASE WHEN s2 > 0 THEN (prev3_mean - m2) / s2 ELSE 0.0 END,
        CASE WHEN s3 > 0 THEN (hour_of_day - m3) / s3 ELSE 0.0 END]
       || list_transform(c, lambda x: CASE WHEN x = sensor_type THEN 1.0 ELSE 0.0 END)
       || [CASE WHEN list_contains(c, sensor_type) THEN 0.0 ELSE 1.0 END] AS features,
       "timestamp" <= TIMESTAMPTZ '2025-03-24 00:00:00+00' AS is_train
FROM f, p
