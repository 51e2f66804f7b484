WITH v AS (
    SELECT sensor_type, CAST(value AS DOUBLE) AS v FROM readings
    WHERE sensor_type IS NOT NULL AND value IS NOT NULL AND isfinite(value)
),
b AS (SELECT sensor_type, min(v) AS lo, max(v) AS hi FROM v GROUP BY sensor_type),
binned AS (
    SELECT v.sensor_type, lo, hi,
           CASE WHEN hi = lo THEN 0 WHEN v.v = hi THEN 19
                ELSE least(CAST(floor((v.v - lo) / ((hi - lo) / 20)) AS INTEGER), 19) END AS bin
    FROM v JOIN b USING (sensor_type)
)
SELECT sensor_type, bin, lo + bin * ((hi - lo) / 20) AS bin_low, lo + bin * ((hi - lo) / 20) + (hi - lo) / 20 AS bin_high,
       count(*) AS n
FROM binned GROUP BY sensor_type, bin, lo, hi
