SELECT topic, log_partition AS "partition", log_offset AS "offset", "timestamp", id,
       (epoch_us(latest) - epoch_us("timestamp")) / 1e6 AS lateness_seconds
FROM (SELECT *, max("timestamp") OVER (PARTITION BY topic, log_partition ORDER BY log_offset
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
      FROM readings) AS r
WHERE latest > "timestamp"
