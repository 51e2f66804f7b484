WITH v AS (
    SELECT sensor_type, value FROM readings
    WHERE sensor_type IS NOT NULL AND value IS NOT NULL AND isfinite(value)
),
r AS (
    SELECT sensor_type, value,
           row_number() OVER (PARTITION BY sensor_type ORDER BY value) AS rn,
           count(*) OVER (PARTITION BY sensor_type) AS n
    FROM v
),
q AS (SELECT unnest([0.05, 0.25, 0.5, 0.75, 0.95]) AS p)
SELECT r.sensor_type, CAST(q.p AS DOUBLE) AS p, r.value, r.n
FROM r JOIN q ON r.rn = greatest(CAST(ceil(CAST(q.p AS DECIMAL(10, 6)) * r.n) AS BIGINT), 1)
