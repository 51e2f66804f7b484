WITH pos AS (
    SELECT topic, "partition", "offset", count(*) AS n_rows, any_value("timestamp") AS ts, any_value(value) AS payload
    FROM reading_log GROUP BY topic, "partition", "offset"
),
grp AS (
    SELECT topic, "partition", ts, payload, count(*) AS positions, sum(n_rows) AS n_rows
    FROM pos GROUP BY topic, "partition", ts, payload
),
named AS (
    SELECT positions, n_rows,
           CASE WHEN json_valid(try(decode(payload))) AND json_type(try(decode(payload))) = 'OBJECT'
                THEN json_extract_string(try(decode(payload)), '$.id') END AS id
    FROM grp
)
SELECT id, CAST(sum(n_rows) AS BIGINT) AS n_rows, CAST(sum(positions) AS BIGINT) AS n_positions,
       CAST(sum(n_rows) - sum(positions) AS BIGINT) AS n_copies, CAST(sum(positions) - count(*) AS BIGINT) AS n_retries
FROM named GROUP BY id
