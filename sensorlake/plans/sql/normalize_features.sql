WITH f AS (
    SELECT * FROM (
        SELECT topic, log_partition, log_offset, "timestamp", CAST(lag(value) OVER w AS DOUBLE) AS prev_value,
               avg(CAST(value AS DOUBLE)) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS prev3_mean,
               CAST(hour(timezone('UTC', "timestamp")) AS INTEGER) AS hour_of_day
        FROM readings
        WHERE id IS NOT NULL AND sensor_type IS NOT NULL AND value IS NOT NULL AND isfinite(value)
        WINDOW w AS (PARTITION BY id ORDER BY "timestamp", log_partition, log_offset)
    ) AS x WHERE prev_value IS NOT NULL
),
p AS (
    SELECT min(prev_value) AS lo1, max(prev_value) AS hi1, min(prev3_mean) AS lo2, max(prev3_mean) AS hi2,
           min(hour_of_day) AS lo3, max(hour_of_day) AS hi3
    FROM f WHERE "timestamp" <= TIMESTAMPTZ '2025-03-24 00:00:00+00'
)
SELECT topic, log_partition, log_offset,
       CASE WHEN hi1 = lo1 THEN 0.5 ELSE (prev_value - lo1) / (hi1 - lo1) END AS prev_value_n,
       CASE WHEN hi2 = lo2 THEN 0.5 ELSE (prev3_mean - lo2) / (hi2 - lo2) END AS prev3_mean_n,
       CASE WHEN hi3 = lo3 THEN 0.5 ELSE (hour_of_day - lo3) / (hi3 - lo3) END AS hour_n
FROM f, p
