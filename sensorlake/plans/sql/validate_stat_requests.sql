WITH b AS (
    SELECT request_id, sensor_type AS scope, sensor_name AS target,
           trim(start_datetime) AS s, trim(end_datetime) AS e,
           '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2})(:[0-9]{2}(?:\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$' AS pat
    FROM stat_requests
),
p AS (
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
),
r AS (
    SELECT *, CASE WHEN target IS NULL THEN 'missing_target'
                   WHEN scope IS NULL OR scope NOT IN ('sensor', 'family') THEN 'bad_scope'
                   WHEN start_ts IS NULL THEN 'bad_start'
                   WHEN end_ts IS NULL THEN 'bad_end' END AS reason
    FROM p
)
SELECT request_id, scope, target, start_ts, end_ts, reason IS NULL AS valid, reason FROM r
