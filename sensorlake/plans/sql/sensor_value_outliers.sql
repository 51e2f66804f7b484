WITH v AS (
    SELECT * FROM readings WHERE id IS NOT NULL AND value IS NOT NULL AND isfinite(value)
),
m AS (
    SELECT id, avg(CAST(value AS DOUBLE)) AS mean, stddev_samp(CAST(value AS DOUBLE)) AS sd, count(*) AS n
    FROM v GROUP BY id
)
SELECT topic, log_partition, log_offset, v.id, "timestamp", value, (value - mean) / sd AS z
FROM v JOIN m USING (id)
WHERE n >= 2 AND sd > 0 AND abs((value - mean) / sd) > 4
