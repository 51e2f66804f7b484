"""Health of the readings log: unusable payloads, replayed copies and
retries, late records, missing offsets, the load of each log partition and dates on which
the stored readings disagree with the log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.payload import non_finite
from sensorlake.functions.time import seconds_between
from sensorlake.operators.readings import QUARANTINE_REASONS, classify_readings, payload_id
from sensorlake.operators.sequence import offset_chunk, previous_values, running_max
from sensorlake.schemas import ENVELOPE_POSITION, POSITION, READING_COLUMNS
from sensorlake.session import materialize


def quarantine(classified: DataFrame) -> DataFrame:
    """Unusable records with their reason."""
    return classified.where(F.col("reason").isNotNull()).select(
        "topic", "log_partition", "log_offset", "timestamp", "payload", "reason"
    )


def usable(classified: DataFrame) -> DataFrame:
    """Records that are usable readings; NaN and infinite values are usable."""
    return classified.where(F.col("reason").isNull()).drop("reason", "payload")


def payload_error_summary(log: DataFrame) -> DataFrame:
    """Per topic and UTC day: records and the count of each payload problem."""
    classified = classify_readings(log, ["reading_date", "value", "reason"])
    counts = [F.count(F.lit(1)).alias("n_records")]
    for reason in QUARANTINE_REASONS:
        name = "n_" + reason.replace("_payload", "")
        counts.append(F.count(F.when(F.col("reason") == reason, 1)).alias(name))
    counts.append(F.count(F.when(F.col("reason").isNull() & non_finite(F.col("value")), 1)).alias("n_non_finite"))
    return classified.groupBy("topic", F.col("reading_date").alias("day")).agg(*counts)


def duplicate_report(log: DataFrame) -> DataFrame:
    """Per decoded id (null is a group): rows, distinct positions, replayed
    copies, and producer retries (same topic, partition, time and payload
    bytes as a record at a lower offset)."""
    # Copies at one position are identical, so grouping by the position with
    # its time and payload is grouping by the position.
    per_position = log.groupBy(*ENVELOPE_POSITION, "timestamp", F.col("value").alias("payload")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    # One group per (topic, partition, time, payload); every position in it
    # but the one at the lowest offset is a retry.  All share one payload and
    # so one id, which is decoded once per group.
    groups = per_position.groupBy("topic", "partition", "timestamp", "payload").agg(
        F.count(F.lit(1)).alias("positions"), F.sum("rows").alias("rows")
    )
    keyed = groups.select("positions", "rows", payload_id(F.col("payload")).alias("id"))
    return keyed.groupBy("id").agg(
        F.sum("rows").cast("long").alias("n_rows"),
        F.sum("positions").cast("long").alias("n_positions"),
        (F.sum("rows") - F.sum("positions")).cast("long").alias("n_copies"),
        (F.sum("positions") - F.count(F.lit(1))).cast("long").alias("n_retries"),
    )


def partition_load(log: DataFrame) -> DataFrame:
    """Per topic and log partition: records, distinct keys, the heaviest
    key's share and the time covered, over distinct positions."""
    distinct = log.select(*ENVELOPE_POSITION, "key", "timestamp").distinct()
    per_key = distinct.groupBy("topic", "partition", "key").agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("t0"), F.max("timestamp").alias("t1")
    )
    agg = per_key.groupBy("topic", "partition").agg(
        F.sum("n").cast("long").alias("n_records"),
        F.count("key").alias("n_keys"),
        F.max(F.when(F.col("key").isNotNull(), F.col("n"))).alias("_top"),
        F.min("t0").alias("first_time"),
        F.max("t1").alias("last_time"),
    )
    return agg.select(
        "topic", "partition", "n_records", "n_keys",
        (F.coalesce(F.col("_top"), F.lit(0)) / F.col("n_records")).alias("top_key_share"),
        "first_time", "last_time",
    )


def late_records(log: DataFrame, block: int = 1_000_000) -> DataFrame:
    """Records whose time is earlier than that of some lower offset in the
    same topic and partition, with how late they are in seconds.

    The ordered pass reads only positions and times, written once to the
    shared folder; the payloads of the late records are joined back after
    it to decode their ids."""
    times = materialize(log.select(*ENVELOPE_POSITION, "timestamp").distinct(), "late-input")
    marked = running_max(times, ["topic", "partition"], ["offset"], offset_chunk("offset", block),
                         "timestamp", "_latest_before")
    late = marked.where(F.col("_latest_before") > F.col("timestamp"))
    payloads = late.join(log.select(*ENVELOPE_POSITION, "value"), on=ENVELOPE_POSITION).distinct()
    return payloads.select(
        "topic", "partition", "offset", "timestamp", payload_id(F.col("value")).alias("id"),
        seconds_between(F.col("_latest_before"), F.col("timestamp")).alias("lateness_seconds"),
    )


def offset_gaps(log: DataFrame, block: int = 1_000_000) -> DataFrame:
    """Maximal runs of missing offsets between the least and greatest offset
    of each topic and partition."""
    offsets = materialize(log.select("topic", "partition", "offset").distinct(), "offsets")
    with_prev = previous_values(offsets, ["topic", "partition"], ["offset"], offset_chunk("offset", block),
                                "offset", k=1, prefix="prev")
    gaps = with_prev.where(F.col("offset") - F.col("prev_1") > 1)
    return gaps.select(
        "topic", "partition",
        (F.col("prev_1") + 1).alias("first_missing"),
        (F.col("offset") - 1).alias("last_missing"),
        (F.col("offset") - F.col("prev_1") - 1).alias("n_missing"),
    )


def audit_dates(stored: DataFrame, log: DataFrame) -> DataFrame:
    """Dates on which the stored readings differ from those of the log, which hold
    each position once: positions that the table lacks, rows that it has too many
    and positions stored with other contents.

    Nulls equal each other, and so do NaN values.  A row stored under another date
    is missing on its own date and surplus on the other.  One exchange by position
    serves both groupings."""
    both = log.select(*READING_COLUMNS, F.lit(1).alias("_log"), F.lit(0).alias("_stored")).unionByName(
        stored.select(*READING_COLUMNS, F.lit(0).alias("_log"), F.lit(1).alias("_stored")))
    rows = both.repartition(*POSITION).groupBy(*READING_COLUMNS).agg(F.max("_log").alias("_log"), F.sum("_stored").alias("_stored"))
    positions = rows.groupBy(*POSITION, "reading_date").agg(
        F.max("_log").alias("_log"), F.sum("_stored").alias("_stored"),
        F.sum(F.when(F.col("_log") == 0, F.col("_stored")).otherwise(0)).alias("_other"))
    logged = F.col("_log") == 1
    return positions.groupBy("reading_date").agg(
        F.count_if(logged & (F.col("_stored") == 0)).alias("n_missing"),
        F.sum(F.greatest(F.col("_stored") - F.col("_log"), F.lit(0))).alias("n_surplus"),
        F.count_if(logged & (F.col("_other") > 0)).alias("n_changed"),
    ).where("n_missing + n_surplus + n_changed > 0")
