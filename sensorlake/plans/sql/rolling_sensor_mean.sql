SELECT topic, log_partition, log_offset, id, "timestamp", value,
       count(fv) OVER w AS rolling_count, avg(CAST(fv AS DOUBLE)) OVER w AS rolling_mean
FROM (SELECT *, CASE WHEN isfinite(value) THEN value END AS fv, epoch_us("timestamp") AS us
      FROM readings WHERE id IS NOT NULL) AS r
WINDOW w AS (PARTITION BY id ORDER BY us RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW)
