WITH types AS (SELECT id, list_sort(list_distinct(list(sensor_type))) AS catalog_types FROM catalog GROUP BY id)
SELECT r.id, r.sensor_type, count(*) AS n_readings, first(t.catalog_types) AS catalog_types
FROM readings AS r JOIN types AS t ON r.id = t.id
WHERE r.sensor_type IS NOT NULL AND NOT list_contains(t.catalog_types, r.sensor_type)
GROUP BY r.id, r.sensor_type
