WITH b AS (
    SELECT request_id, submitted_at, sensor_type AS scope, sensor_name AS target,
           trim(start_datetime) AS s, trim(end_datetime) AS e,
           '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2})(:[0-9]{2}(?:\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$' AS pat
    FROM stat_requests
),
p AS (
    SELECT *,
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
v AS (
    SELECT *, coalesce(target IS NOT NULL AND scope IN ('sensor', 'family') AND start_ts IS NOT NULL
                       AND end_ts IS NOT NULL, false) AS valid
    FROM p
)
SELECT timezone('UTC', make_timestamp(epoch_us(submitted_at) - epoch_us(submitted_at) % CAST(3600000000 AS BIGINT)))
           AS hour_start,
       scope, count(*) AS n_requests, count(*) FILTER (WHERE valid) AS n_valid,
       count(*) FILTER (WHERE NOT valid) AS n_rejected
FROM v GROUP BY ALL
