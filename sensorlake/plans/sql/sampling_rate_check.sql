SELECT c.config_path, c.id, c.frequency, coalesce(r.n, 0) AS n_records,
       CASE WHEN r.n >= 2 AND epoch_us(r.t1) > epoch_us(r.t0)
            THEN (r.n - 1) / ((epoch_us(r.t1) - epoch_us(r.t0)) / 1e6) END AS observed_hz,
       CASE WHEN r.n >= 2 AND epoch_us(r.t1) > epoch_us(r.t0) AND c.frequency > 0
            THEN (r.n - 1) / ((epoch_us(r.t1) - epoch_us(r.t0)) / 1e6) / c.frequency END AS ratio
FROM catalog AS c
LEFT JOIN (SELECT id, count(*) AS n, min("timestamp") AS t0, max("timestamp") AS t1
           FROM readings WHERE id IS NOT NULL GROUP BY id) AS r ON r.id = c.id
WHERE c.id <> ''
