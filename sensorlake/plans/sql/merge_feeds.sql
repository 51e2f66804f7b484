SELECT * FROM reading_log WHERE topic = 'sensor_readings'
UNION ALL
SELECT * FROM reading_log WHERE topic = 'lab_readings'
