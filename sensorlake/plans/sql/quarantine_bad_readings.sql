SELECT topic, log_partition, log_offset, "timestamp", txt AS payload, reason
FROM (SELECT *, CASE WHEN raw IS NULL OR octet_length(raw) = 0 THEN 'empty_payload'
                     WHEN NOT is_obj THEN 'unparsable'
                     WHEN id IS NULL THEN 'missing_id'
                     WHEN sensor_type IS NULL THEN 'missing_sensor_type'
                     WHEN value IS NULL THEN 'missing_value' END AS reason
      FROM readings) AS r
WHERE reason IS NOT NULL
