SELECT id, minute_end, count(*) AS n, avg(CAST(value AS DOUBLE)) AS mean_value,
       first(value ORDER BY "timestamp" DESC, log_partition DESC, log_offset DESC) AS last_value
FROM (SELECT *, timezone('UTC', make_timestamp(CASE WHEN epoch_us("timestamp") % CAST(60000000 AS BIGINT) = 0 THEN epoch_us("timestamp")
                     ELSE (epoch_us("timestamp") // CAST(60000000 AS BIGINT) + 1) * CAST(60000000 AS BIGINT) END)) AS minute_end
      FROM readings WHERE id IS NOT NULL AND value IS NOT NULL) AS r
GROUP BY id, minute_end
