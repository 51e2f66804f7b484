SELECT id, name, "timestamp", topic, log_partition, log_offset FROM announcements
