WITH b AS (
    SELECT request_id, submitted_at, sensor_type AS scope, sensor_name AS target,
           trim(start_datetime) AS s, trim(end_datetime) AS e,
           '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2})(:[0-9]{2}(?:\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$' AS pat
    FROM stat_requests
),
q AS (
    SELECT request_id, submitted_at, scope, target,
           CASE WHEN regexp_matches(s, pat) THEN try_cast(
               regexp_extract(s, pat, 1) || ' ' || coalesce(nullif(regexp_extract(s, pat, 2), ''), '00:00')
               || coalesce(nullif(regexp_extract(s, pat, 3), ''), ':00')
               || coalesce(nullif(replace(regexp_extract(s, pat, 4), 'Z', '+00:00'), ''), '+00:00') AS TIMESTAMPTZ) END
               AS start_ts,
           CASE WHEN regexp_matches(e, pat) THEN try_cast(
               regexp_extract(e, pat, 1) || ' ' || coalesce(nullif(regexp_extract(e, pat, 2), ''), '00:00')
               || coalesce(nullif(regexp_extract(e, pat, 3), ''), ':00')
               || coalesce(nullif(replace(regexp_extract(e, pat, 4), 'Z', '+00:00'), ''), '+00:00') AS TIMESTAMPTZ) END
               AS end_ts
    FROM b
    WHERE target IS NOT NULL AND scope IN ('sensor', 'family')
),
arrived AS (
    SELECT *, max("timestamp") OVER (PARTITION BY topic, log_partition ORDER BY log_offset) AS arrived_at FROM readings
),
pairs AS (
    SELECT q.request_id, q.submitted_at, q.scope, q.target, r.value, r.arrived_at > q.submitted_at AS late
    FROM q JOIN arrived AS r
      ON ((q.scope = 'sensor' AND r.id = q.target) OR (q.scope = 'family' AND r.sensor_type = q.target))
     AND r."timestamp" > q.start_ts AND r."timestamp" <= q.end_ts
)
SELECT request_id, submitted_at, scope, target, count(*) FILTER (late) AS n_late,
       count(value) FILTER (NOT late) AS n_readings_then, avg(CAST(value AS DOUBLE)) FILTER (NOT late) AS avg_value_then,
       quantile_disc(value, 0.5) FILTER (NOT late) AS median_value_then,
       min(value) FILTER (NOT late) AS min_value_then, max(value) FILTER (NOT late) AS max_value_then,
       count(value) AS n_readings_now, avg(CAST(value AS DOUBLE)) AS avg_value_now,
       quantile_disc(value, 0.5) AS median_value_now, min(value) AS min_value_now, max(value) AS max_value_now
FROM pairs
GROUP BY ALL
HAVING count(*) FILTER (late) > 0
