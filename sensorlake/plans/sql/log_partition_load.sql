WITH p AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM reading_log),
k AS (SELECT topic, "partition", key, count(*) AS n FROM p GROUP BY topic, "partition", key)
SELECT p.topic, p."partition", count(*) AS n_records, count(DISTINCT p.key) AS n_keys,
       coalesce((SELECT max(n) FROM k WHERE k.topic = p.topic AND k."partition" = p."partition"
                 AND k.key IS NOT NULL), 0) / count(*) AS top_key_share,
       min(p."timestamp") AS first_time, max(p."timestamp") AS last_time
FROM p GROUP BY p.topic, p."partition"
