"""Schemas of the log envelope, the payloads and the stored tables."""

from pyspark.sql import types as T

# Envelope of a log record, as Spark's Kafka source delivers it.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]

# Fields of a reading's and of a start-up announcement's JSON payload.
READING_PAYLOAD = {"id": "string", "name": "string", "value": "float", "sensor_type": "string"}
ANNOUNCEMENT_PAYLOAD = {"id": "string", "name": "string"}

# A decoded reading: one row per log record.
READING_COLUMNS = [
    "key",
    "timestamp",
    "id",
    "name",
    "sensor_type",
    "value",
    "topic",
    "log_partition",
    "log_offset",
    "reading_date",
]

POSITION = ["topic", "log_partition", "log_offset"]
ENVELOPE_POSITION = ["topic", "partition", "offset"]

STATS_COLUMNS = ["n_readings", "avg_value", "median_value", "min_value", "max_value"]
