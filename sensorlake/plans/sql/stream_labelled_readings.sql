WITH reg AS (
    SELECT id, first(name ORDER BY log_offset DESC, log_partition DESC) AS name
    FROM announcements WHERE id IS NOT NULL GROUP BY id
)
SELECT r.topic, r.log_partition, r.log_offset, r."timestamp", r.id, coalesce(reg.name, r.id) AS label,
       r.sensor_type, r.value
FROM readings AS r LEFT JOIN reg ON reg.id = r.id
