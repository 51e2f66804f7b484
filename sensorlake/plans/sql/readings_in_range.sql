SELECT key, "timestamp", id, name, sensor_type, value, topic, log_partition, log_offset, reading_date
FROM readings
WHERE "timestamp" > TIMESTAMPTZ '2025-03-12 06:00:00+00' AND "timestamp" <= TIMESTAMPTZ '2025-03-12 18:00:00+00'
