WITH fams AS (SELECT sensor_type FROM catalog UNION SELECT sensor_type FROM readings WHERE sensor_type IS NOT NULL)
SELECT f.sensor_type,
       (SELECT count(DISTINCT id) FROM catalog AS c WHERE c.sensor_type = f.sensor_type AND c.id <> '') AS n_configured,
       (SELECT count(DISTINCT id) FROM readings AS r WHERE r.sensor_type = f.sensor_type) AS n_publishing,
       (SELECT count(value) FROM readings AS r WHERE r.sensor_type = f.sensor_type) AS n_readings
FROM fams AS f
