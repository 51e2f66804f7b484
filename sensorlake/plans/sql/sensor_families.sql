SELECT DISTINCT sensor_type FROM catalog
