SELECT topic, "partition", prev + 1 AS first_missing, "offset" - 1 AS last_missing, "offset" - prev - 1 AS n_missing
FROM (SELECT topic, "partition", "offset",
             lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev
      FROM (SELECT DISTINCT topic, "partition", "offset" FROM reading_log) AS d) AS g
WHERE "offset" - prev > 1
