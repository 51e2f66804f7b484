SELECT sensor_type, count(value) AS n_readings,
       CASE WHEN count(value) > 0 THEN sum(CAST(value AS DOUBLE)) / count(value) END AS avg_value,
       min(value) AS min_value, max(value) AS max_value
FROM readings
WHERE id IS NOT NULL AND sensor_type IS NOT NULL
  AND "timestamp" > TIMESTAMPTZ '2025-03-10 00:00:00+00' AND "timestamp" <= TIMESTAMPTZ '2025-03-17 00:00:00+00'
GROUP BY sensor_type
