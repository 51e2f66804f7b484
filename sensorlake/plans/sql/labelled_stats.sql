WITH reg AS (
    SELECT id, first(name ORDER BY log_offset DESC, log_partition DESC) AS name
    FROM announcements WHERE id IS NOT NULL GROUP BY id
),
s AS (
    SELECT id, count(value) AS n_readings, avg(CAST(value AS DOUBLE)) AS avg_value,
           quantile_disc(value, 0.5) AS median_value, min(value) AS min_value, max(value) AS max_value
    FROM readings
    WHERE id IS NOT NULL
      AND "timestamp" > TIMESTAMPTZ '2025-03-01 00:00:00+00' AND "timestamp" <= TIMESTAMPTZ '2025-04-01 00:00:00+00'
    GROUP BY id
)
SELECT s.id, coalesce(reg.name, s.id) AS label, n_readings, avg_value, median_value, min_value, max_value
FROM s LEFT JOIN reg ON reg.id = s.id
