"""Reading and writing logs of keyed records.

In production the logs are Kafka topics; offline they are Parquet files with
the same envelope columns.  Both paths return the envelope schema, so the
decoding jobs do not know which one they read.  The Kafka path needs the
``spark-sql-kafka`` package on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.schemas import ENVELOPE, ENVELOPE_COLUMNS


def read_log_stream(spark: SparkSession, path: str | None = None, file_name: str | None = None,
                    kafka: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A log as a stream from its earliest record.

    With ``kafka`` (options such as ``kafka.bootstrap.servers`` and
    ``subscribe``), read the topic from the earliest offset.  Otherwise read
    envelope-shaped Parquet files from the folder ``path``, optionally only
    those named ``file_name``; new files are picked up as they arrive.
    """
    if kafka is not None:
        reader = spark.readStream.format("kafka").option("startingOffsets", "earliest")
        for k, v in kafka.items():
            reader = reader.option(k, v)
        return reader.load().select(*ENVELOPE_COLUMNS)
    reader = spark.readStream.schema(ENVELOPE)
    if file_name:
        reader = reader.option("pathGlobFilter", file_name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # Folders named like partitions (arrival=...) add columns; keep the envelope.
    return reader.parquet(path).select(*ENVELOPE_COLUMNS)


def read_log(spark: SparkSession, path: str | None = None, kafka: dict | None = None) -> DataFrame:
    """A log as a batch: Kafka from earliest to latest offsets, or Parquet."""
    if kafka is not None:
        reader = spark.read.format("kafka").option("startingOffsets", "earliest").option("endingOffsets", "latest")
        for k, v in kafka.items():
            reader = reader.option(k, v)
        return reader.load().select(*ENVELOPE_COLUMNS)
    return spark.read.schema(ENVELOPE).parquet(path)


def write_log(records: DataFrame, path: str | None = None, kafka: dict | None = None) -> None:
    """Write keyed records (``key``, ``value``, ``topic`` binary/binary/string, and
    optionally ``headers``, an array of ``(key, value)``) to Kafka, each to its own topic, or append them as envelope-shaped Parquet with the time of
    writing as record time.  Each write has log partitions of its own, so no
    two records share a position; one writer at a time may append to a folder."""
    extra = [c for c in records.columns if c == "headers"]
    if kafka is not None:
        writer = records.select("key", "value", "topic", *extra).write.format("kafka")
        for k, v in kafka.items():
            writer = writer.option(k, v)
        writer.save()
        return
    envelope = records.select(
        "key", "value", "topic",
        (F.spark_partition_id() + _next_partition(records.sparkSession, path)).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"), *extra,
    )
    envelope.write.mode("append").parquet(path)


def _next_partition(spark: SparkSession, path: str) -> int:
    """The first log partition that the folder does not hold yet."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return 0
    last = spark.read.schema(ENVELOPE).parquet(path).agg(F.max("partition")).first()[0]
    return 0 if last is None else last + 1


def merge_feeds(*feeds: DataFrame) -> DataFrame:
    """One log from several feeds, every record kept, duplicates included."""
    out = feeds[0].select(*ENVELOPE_COLUMNS)
    for feed in feeds[1:]:
        out = out.unionByName(feed.select(*ENVELOPE_COLUMNS))
    return out
