SELECT id, bucket_end - INTERVAL 1 HOUR AS bucket_start, bucket_end,
       count(value) AS n_readings, avg(CAST(value AS DOUBLE)) AS avg_value, min(value) AS min_value, max(value) AS max_value
FROM (SELECT *, timezone('UTC', make_timestamp(CASE WHEN epoch_us("timestamp") % CAST(3600000000 AS BIGINT) = 0 THEN epoch_us("timestamp")
                     ELSE (epoch_us("timestamp") // CAST(3600000000 AS BIGINT) + 1) * CAST(3600000000 AS BIGINT) END)) AS bucket_end
      FROM readings WHERE id IS NOT NULL) AS r
GROUP BY id, bucket_end
