SELECT sensor_type, bucket_end - INTERVAL 1 DAY AS bucket_start, bucket_end,
       count(value) AS n_readings, avg(CAST(value AS DOUBLE)) AS avg_value, min(value) AS min_value,
       max(value) AS max_value, count(DISTINCT id) AS n_sensors
FROM (SELECT *, timezone('UTC', make_timestamp(CASE WHEN epoch_us("timestamp") % CAST(86400000000 AS BIGINT) = 0 THEN epoch_us("timestamp")
                     ELSE (epoch_us("timestamp") // CAST(86400000000 AS BIGINT) + 1) * CAST(86400000000 AS BIGINT) END)) AS bucket_end
      FROM readings WHERE sensor_type IS NOT NULL) AS r
GROUP BY sensor_type, bucket_end
