SELECT w.lookback_hours, r.sensor_type, w.window_start, w.window_end,
       count(r.value) AS n_readings, avg(CAST(r.value AS DOUBLE)) AS avg_value,
       quantile_disc(r.value, 0.5) AS median_value, min(r.value) AS min_value, max(r.value) AS max_value
FROM readings AS r
JOIN (VALUES (1, TIMESTAMPTZ '2025-03-30 23:00:00+00', TIMESTAMPTZ '2025-03-31 00:00:00+00'),
             (240, TIMESTAMPTZ '2025-03-24 00:00:00+00', TIMESTAMPTZ '2025-03-31 00:00:00+00'))
     AS w(lookback_hours, window_start, window_end)
  ON r."timestamp" > w.window_start AND r."timestamp" <= w.window_end
WHERE r.sensor_type IS NOT NULL
GROUP BY w.lookback_hours, r.sensor_type, w.window_start, w.window_end
