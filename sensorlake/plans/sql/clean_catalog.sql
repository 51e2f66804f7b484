SELECT config_path, id, name, topic, data_topic, sensor_type, frequency,
       CASE WHEN frequency > 0 THEN 1.0 / frequency END AS period_s
FROM catalog
