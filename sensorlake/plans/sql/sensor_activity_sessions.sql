WITH o AS (
    SELECT id, "timestamp",
           lag("timestamp") OVER (PARTITION BY id ORDER BY "timestamp", log_partition, log_offset) AS prev,
           row_number() OVER (PARTITION BY id ORDER BY "timestamp", log_partition, log_offset) AS rn
    FROM readings WHERE id IS NOT NULL
),
s AS (
    SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us("timestamp") - epoch_us(prev) > 600000000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY id ORDER BY rn) AS session
    FROM o
)
SELECT id, min("timestamp") AS session_start, max("timestamp") AS session_end, count(*) AS n_records
FROM s GROUP BY id, session
