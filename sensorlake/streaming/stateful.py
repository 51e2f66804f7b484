"""Stateful streaming jobs: de-duplication of log positions, the live
registry, live family statistics, the daily rollup, labelled readings and
windowed per-sensor statistics.

State lives in the checkpoint, so a restart continues where the previous run
stopped.  The RocksDB state store keeps large state on local disk instead of
the heap; it is chosen when the session has no provider configured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake.functions.time import MICROS_PER_DAY, ceil_bucket
from sensorlake.operators.readings import decode_readings
from sensorlake.operators.registry import decode_announcements, flat_announcements, with_labels
from sensorlake.operators.rollup import COLUMNS as ROLLUP_COLUMNS
from sensorlake.operators.stats import stat_aggregates
from sensorlake.schemas import ENVELOPE_POSITION, POSITION
from sensorlake.sources import snapshots
from sensorlake.sources.readings_table import append_unique
from sensorlake.sources.rollup_table import replace_in_rollup
from sensorlake.streaming.ingest import run

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ANNOUNCEMENT_WAIT_HOURS = 7 * 24
ANNOUNCEMENT_COPIES = 8


def use_disk_state(spark: SparkSession) -> None:
    """Prefer the RocksDB state store unless the session chose a provider."""
    current = spark.conf.get(PROVIDER_CONF, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(PROVIDER_CONF, ROCKSDB)


def dedupe_stream(log_stream: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Pass each log position on the first time it is seen, within and across
    micro-batches and restarts; the seen positions are checkpointed state.
    The sink is an append-only Parquet folder with its own commit log."""
    use_disk_state(log_stream.sparkSession)
    firsts = log_stream.dropDuplicates(ENVELOPE_POSITION)
    writer = firsts.writeStream.format("parquet").option("path", sink).outputMode("append")
    return run(writer, checkpoint, trigger)


def _distinct_readings(log_stream: DataFrame) -> DataFrame:
    return decode_readings(log_stream).dropDuplicates(POSITION)


def _snapshot_each_batch(path: str):
    """Store each complete result as a snapshot and keep the last two: readers of
    the one before can finish."""
    written = []

    def write(batch: DataFrame, _epoch: int) -> None:
        written.append(snapshots.write_version(batch, path))
        if len(written) > 2:
            snapshots.drop_version(batch.sparkSession, path, written.pop(0))

    return write


def live_family_stats(log_stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Statistics per family over all readings received so far; after each
    micro-batch the complete result becomes the latest snapshot under ``out``."""
    use_disk_state(log_stream.sparkSession)
    rows = _distinct_readings(log_stream).where(F.col("sensor_type").isNotNull())
    agg = rows.groupBy("sensor_type").agg(*stat_aggregates())
    writer = agg.writeStream.outputMode("complete").foreachBatch(_snapshot_each_batch(out))
    return run(writer, checkpoint, trigger)


def registry_stream(announcement_stream: DataFrame, out: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """The registry kept per id from the announcements stream: the name of
    the announcement latest in log order, as snapshots under ``out``.  Records
    without an id never enter it."""
    use_disk_state(announcement_stream.sparkSession)
    ann = decode_announcements(announcement_stream).where(F.col("id").isNotNull())
    order = F.struct(F.col("log_offset"), F.col("log_partition"))
    agg = ann.groupBy("id").agg(F.max_by(F.col("name"), order).alias("name"), F.max(order).alias("_last"))
    out_df = agg.select("id", "name", F.col("_last.log_offset").alias("last_offset"))
    writer = out_df.writeStream.outputMode("complete").foreachBatch(_snapshot_each_batch(out))
    return run(writer, checkpoint, trigger)


def rollup_stream(log_stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Daily rollup per (id, family, day) kept as state; after each
    micro-batch the updated keys are merged into the rollup table, replacing
    the stored rows of those keys in the days they touch.  Late records
    update their own day however late they are."""
    spark = log_stream.sparkSession
    use_disk_state(spark)
    rows = _distinct_readings(log_stream).where(F.col("id").isNotNull() & F.col("sensor_type").isNotNull())
    agg = rows.groupBy("id", "sensor_type", ceil_bucket(F.col("timestamp"), MICROS_PER_DAY).alias("bucket_end")).agg(
        F.count("value").alias("n_readings"),
        F.sum(F.col("value").cast("double")).alias("sum_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )

    def upsert(batch: DataFrame, _epoch: int) -> None:
        replace_in_rollup(batch.select(*ROLLUP_COLUMNS), table)

    writer = agg.writeStream.outputMode("update").foreachBatch(upsert)
    return run(writer, checkpoint, trigger)


def labelled_stream(log_stream: DataFrame, registry: DataFrame, sink: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Each distinct reading labelled with its sensor's registered name (or
    its id), joining every micro-batch with the registry as a static table.

    The sink is partitioned by ``reading_date`` and written idempotently: a
    position already stored is not appended again, so copies arriving in
    later micro-batches are dropped without keeping every position seen in
    streaming state."""

    def write(batch: DataFrame, _epoch: int) -> None:
        rows = decode_readings(batch)
        labelled = with_labels(rows, registry).select(
            *POSITION, "timestamp", "id", "label", "sensor_type", "value", "reading_date"
        ).distinct()
        append_unique(labelled, sink, POSITION, "reading_date", dedupe=False)

    return run(log_stream.writeStream.foreachBatch(write), checkpoint, trigger)


def unannounced_stream(log_stream: DataFrame, announcement_stream: DataFrame, sink: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Readings whose sensor had not announced itself by an hour after them.

    A reading waits in state until both streams have passed it by seven days, in
    case such an announcement is read late, and is then written once.  What
    itself arrives later than that is dropped.  Readings are spread over
    ``ANNOUNCEMENT_COPIES`` keys per sensor, so a busy sensor is no single task."""
    use_disk_state(log_stream.sparkSession)
    # A reading leaves the state an hour after the watermark has passed it.
    delay = f"{ANNOUNCEMENT_WAIT_HOURS - 1} hours"
    rows = decode_readings(log_stream).where(F.col("id").isNotNull()).withWatermark("timestamp", delay)
    rows = rows.select(*POSITION, "timestamp", "id", "sensor_type", "value").dropDuplicates([*POSITION, "timestamp"])
    rows = rows.withColumn("_part", F.pmod("log_offset", F.lit(ANNOUNCEMENT_COPIES)).cast("int"))
    announced = flat_announcements(announcement_stream).where(F.col("id").isNotNull()).select(
        F.col("id").alias("_id"), F.col("timestamp").alias("_announced")).withWatermark("_announced", delay)
    announced = announced.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(ANNOUNCEMENT_COPIES - 1))))
    in_time = F.expr("id = _id AND _part = _copy AND _announced <= timestamp + INTERVAL 1 HOUR")
    missing = rows.join(announced, in_time, "left_outer").where(F.col("_id").isNull())
    out = missing.select(*POSITION, "timestamp", "id", "sensor_type", "value")
    return run(out.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint, trigger)


def windowed_sensor_stats(log_stream: DataFrame, sink: str, checkpoint: str, window_minutes: int = 10,
                          delay: str = "10 minutes", trigger: dict | None = None) -> StreamingQuery:
    """Per-sensor statistics in end-inclusive event-time windows
    ``(end - width, end]``.  A window is emitted once the watermark (greatest
    record time seen minus ``delay``) passes its end; records older than the
    watermark are dropped, and copies of a log position within the watermark
    count once."""
    use_disk_state(log_stream.sparkSession)
    width = f"{window_minutes} minutes"
    rows = (
        decode_readings(log_stream)
        .where(F.col("id").isNotNull())
        .withWatermark("timestamp", delay)
        .dropDuplicatesWithinWatermark(POSITION)
    )
    # Windows shifted by one microsecond hold (k*w, (k+1)*w] instead of [k*w, (k+1)*w).
    agg = rows.groupBy("id", F.window("timestamp", width, width, "1 microsecond").alias("w")).agg(
        F.count("value").alias("n_readings"), F.avg("value").alias("avg_value"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
    )
    one = F.expr("INTERVAL 1 MICROSECOND")
    out = agg.select(
        "id", (F.col("w.start") - one).alias("window_start"), (F.col("w.end") - one).alias("window_end"),
        "n_readings", "avg_value", "min_value", "max_value",
    )
    writer = out.writeStream.format("parquet").option("path", sink).outputMode("append")
    return run(writer, checkpoint, trigger)
