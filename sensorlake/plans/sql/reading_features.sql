SELECT topic, log_partition, log_offset, id, sensor_type, "timestamp", value, prev_value, prev3_mean, hour_of_day
FROM (
    SELECT *, lag(value) OVER w AS prev_value,
           avg(CAST(value AS DOUBLE)) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS prev3_mean,
           CAST(hour(timezone('UTC', "timestamp")) AS INTEGER) AS hour_of_day
    FROM readings
    WHERE id IS NOT NULL AND sensor_type IS NOT NULL AND value IS NOT NULL AND isfinite(value)
    WINDOW w AS (PARTITION BY id ORDER BY "timestamp", log_partition, log_offset)
) AS f
WHERE prev_value IS NOT NULL
