SELECT id, count(*) AS n_records, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM readings
WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM announcements WHERE id IS NOT NULL)
GROUP BY id
