SELECT id, name, log_partition, log_offset, "timestamp" AS announced_at,
       lead("timestamp") OVER w AS replaced_at,
       lead(log_offset) OVER w IS NULL AS is_current
FROM announcements WHERE id IS NOT NULL
WINDOW w AS (PARTITION BY id ORDER BY log_offset, log_partition)
