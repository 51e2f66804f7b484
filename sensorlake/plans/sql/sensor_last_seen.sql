SELECT id, count(*) AS n_records, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       first(value ORDER BY "timestamp" DESC, log_partition DESC, log_offset DESC) AS last_value
FROM readings WHERE id IS NOT NULL
GROUP BY id
