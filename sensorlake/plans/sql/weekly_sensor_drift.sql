WITH w AS (
    SELECT id, CAST(date_trunc('week', CAST(timezone('UTC', "timestamp") AS DATE)) AS DATE) AS week_start,
           count(*) AS n_readings, avg(CAST(value AS DOUBLE)) AS mean_value
    FROM readings
    WHERE id IS NOT NULL AND value IS NOT NULL AND isfinite(value)
    GROUP BY ALL
)
SELECT w.id, w.week_start, w.n_readings, w.mean_value, p.mean_value AS prev_mean_value,
       w.mean_value - p.mean_value AS change
FROM w LEFT JOIN w AS p ON p.id = w.id AND p.week_start = w.week_start - INTERVAL 7 DAY
