SELECT CAST(row_number() OVER (ORDER BY n_readings DESC, id) AS INTEGER) AS rank, id, n_readings
FROM (SELECT id, count(value) AS n_readings FROM readings WHERE id IS NOT NULL GROUP BY id) AS c
ORDER BY n_readings DESC, id
LIMIT 10
