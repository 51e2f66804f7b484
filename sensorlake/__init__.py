"""sensorlake: sensor-telemetry analytics on Spark.

Readings arrive as keyed JSON records in a log (Kafka, or envelope-shaped
Parquet exported from it).  The library decodes them, ingests them into a
date-partitioned readings table, keeps a registry and a catalog of sensors,
answers range statistics per sensor or family, monitors the health of the log
and turns readings into model features.  Every operator is a function from
DataFrame to DataFrame, so the same code serves batch tables and streams.
"""

__version__ = "0.1.0"
