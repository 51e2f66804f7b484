SELECT DISTINCT ON (topic, "partition", "offset") key, value, topic, "partition", "offset", "timestamp", timestampType
FROM reading_log
