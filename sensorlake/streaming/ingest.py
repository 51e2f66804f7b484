"""Streaming jobs that move log records into stored tables.

Every job reads a log stream (Kafka, or envelope Parquet files), runs with a
checkpoint and, by default, processes what is available and stops
(``availableNow``), so it can run as a scheduled batch or continuously with
another trigger.  Writes made in ``foreachBatch`` are idempotent: a batch
replayed after a failure writes no row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake.functions.time import utc_date
from sensorlake.operators.quality import quarantine, usable
from sensorlake.operators.readings import classify_readings, decode_readings
from sensorlake.schemas import POSITION, READING_COLUMNS
from sensorlake.sources.readings_table import append_new, append_unique


def run(query_builder, checkpoint: str, trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Start a stream writer with a checkpoint and the given trigger
    (``availableNow`` by default) and, for ``availableNow``, wait for it."""
    trigger = trigger or {"availableNow": True}
    writer = query_builder.option("checkpointLocation", checkpoint).trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    if trigger.get("availableNow") or trigger.get("once"):
        query.awaitTermination()
        if query.exception():
            raise RuntimeError(str(query.exception()))
    return query


def ingest_readings(log_stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Decode the log stream into the readings table, partitioned by
    ``reading_date``, one row per log position across restarts."""
    def write(batch: DataFrame, _epoch: int) -> None:
        append_new(decode_readings(batch), table)

    return run(log_stream.writeStream.foreachBatch(write), checkpoint, trigger)


def ingest_with_quarantine(log_stream: DataFrame, table: str, quarantine_table: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Route usable readings to the readings table and unusable records, with
    their reason, to the quarantine table, from the same micro-batches and
    one checkpoint."""
    def write(batch: DataFrame, _epoch: int) -> None:
        classified = classify_readings(batch).persist()
        try:
            append_new(usable(classified).select(*READING_COLUMNS), table)
            bad = quarantine(classified).withColumn("day", utc_date(F.col("timestamp")))
            append_unique(bad, quarantine_table, POSITION, "day", dedupe=False)
        finally:
            classified.unpersist()

    return run(log_stream.writeStream.foreachBatch(write), checkpoint, trigger)


def read_quarantine(spark, path: str) -> DataFrame:
    return spark.read.parquet(path).select("topic", "log_partition", "log_offset", "timestamp", "payload", "reason")
