WITH b AS (
    SELECT request_id, sensor_type AS scope, sensor_name AS target,
           trim(start_datetime) AS s, trim(end_datetime) AS e,
           '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2})(:[0-9]{2}(?:\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$' AS pat
    FROM stat_requests
),
q AS (
    SELECT request_id, scope, target,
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
)
SELECT q.request_id, q.scope, q.target, count(r.value) AS n_readings, avg(CAST(r.value AS DOUBLE)) AS avg_value,
       quantile_disc(r.value, 0.5) AS median_value, min(r.value) AS min_value, max(r.value) AS max_value
FROM q JOIN readings AS r
  ON ((q.scope = 'sensor' AND r.id = q.target) OR (q.scope = 'family' AND r.sensor_type = q.target))
 AND r."timestamp" > q.start_ts AND r."timestamp" <= q.end_ts
WHERE q.start_ts IS NOT NULL AND q.end_ts IS NOT NULL
GROUP BY q.request_id, q.scope, q.target
