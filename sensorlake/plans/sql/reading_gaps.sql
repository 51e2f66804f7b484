SELECT id, prev AS gap_start, "timestamp" AS gap_end, (epoch_us("timestamp") - epoch_us(prev)) / 1e6 AS gap_seconds
FROM (SELECT id, "timestamp",
             lag("timestamp") OVER (PARTITION BY id ORDER BY "timestamp", log_partition, log_offset) AS prev
      FROM readings WHERE id IS NOT NULL) AS r
WHERE epoch_us("timestamp") - epoch_us(prev) > CAST(21600000000 AS BIGINT)
