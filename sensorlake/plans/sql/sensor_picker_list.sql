SELECT id, coalesce(first(name ORDER BY log_offset DESC, log_partition DESC), id) AS label
FROM announcements WHERE id IS NOT NULL
GROUP BY id
