WITH c AS (
    SELECT s.*,
           CASE WHEN regexp_full_match(trim(frequency), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(trim(frequency) AS DOUBLE) END AS freq,
           type IN (SELECT family FROM families) AS listed,
           id IS NOT NULL AND id IN (SELECT id FROM sensor_configs WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
               AS repeated
    FROM sensor_configs AS s
),
codes AS (
    SELECT config_path, list_sort(list_filter([
        CASE WHEN id IS NULL THEN 'missing_id' END,
        CASE WHEN name IS NULL THEN 'missing_name' END,
        CASE WHEN topic IS NULL THEN 'missing_topic' END,
        CASE WHEN data_topic IS NULL THEN 'missing_data_topic' END,
        CASE WHEN freq IS NULL THEN 'bad_frequency' END,
        CASE WHEN freq IS NOT NULL AND freq <= 0 THEN 'nonpositive_frequency' END,
        CASE WHEN NOT coalesce(listed, false) THEN 'unlisted_family' END,
        CASE WHEN repeated THEN 'duplicate_id' END
    ], lambda x: x IS NOT NULL)) AS issues
    FROM c
)
SELECT config_path, issues FROM codes WHERE len(issues) > 0
