SELECT sensor_type, count(value) AS n_readings, avg(CAST(value AS DOUBLE)) AS avg_value,
       quantile_disc(value, 0.5) AS median_value, min(value) AS min_value, max(value) AS max_value
FROM readings
WHERE sensor_type IS NOT NULL
  AND "timestamp" > TIMESTAMPTZ '2025-03-01 00:00:00+00' AND "timestamp" <= TIMESTAMPTZ '2025-04-01 00:00:00+00'
GROUP BY sensor_type
