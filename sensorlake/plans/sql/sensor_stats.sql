SELECT id, count(value) AS n_readings, avg(CAST(value AS DOUBLE)) AS avg_value,
       quantile_disc(value, 0.5) AS median_value, min(value) AS min_value, max(value) AS max_value
FROM readings
WHERE id = (SELECT decode(key) FROM reading_log WHERE key IS NOT NULL
            GROUP BY decode(key) ORDER BY count(*) DESC, decode(key) LIMIT 1)
  AND "timestamp" > TIMESTAMPTZ '2025-03-10 00:00:00+00' AND "timestamp" <= TIMESTAMPTZ '2025-03-17 00:00:00+00'
GROUP BY id
