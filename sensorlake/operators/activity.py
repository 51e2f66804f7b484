"""Which sensors publish, how often, with which silences, and how the traffic
compares with the catalog and the registry.

Inputs are decoded readings (copies of a log position count once: each
report keeps the columns it needs and de-duplicates them, unless told the
input is already unique), the cleaned catalog and the announcements.  Per-sensor
facts are aggregations with partial aggregation on each partition, so the
heaviest sensor is not one task.  Ordered facts (silences, sessions) use the
chunked helpers of ``sequence``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.time import MICROS_PER_DAY, MICROS_PER_SECOND, seconds_between
from sensorlake.operators.readings import distinct_rows
from sensorlake.operators.sequence import day_chunk, previous_values, running_max

ORDER = ["timestamp", "log_partition", "log_offset"]


def _latest_key():
    return F.struct(*[F.col(c) for c in ORDER])


def sensor_activity(readings: DataFrame, unique: bool = False) -> DataFrame:
    """Per non-null id: records, first and last time, and the latest value
    (greatest time, then partition, then offset)."""
    rows = distinct_rows(readings.where(F.col("id").isNotNull()), ["id", *ORDER, "value"], unique)
    return rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.max_by(F.col("value"), _latest_key()).alias("last_value"),
    )


def unregistered_sensors(readings: DataFrame, announced: DataFrame, unique: bool = False) -> DataFrame:
    """Publishing ids that never announced, compared exactly."""
    rows = distinct_rows(readings.where(F.col("id").isNotNull()), ["id", "timestamp"], unique)
    act = rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_records"), F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    return act.join(announced.select("id"), on="id", how="left_anti")


def silent_sensors(catalog: DataFrame, readings: DataFrame, announced: DataFrame) -> DataFrame:
    """Configured ids (non-empty) that never published a reading, whether
    each announced, and how many config rows name it."""
    configured = catalog.where(F.col("id") != "").groupBy("id").agg(F.count(F.lit(1)).alias("n_configs"))
    publishing = readings.where(F.col("id").isNotNull()).select("id").distinct()
    silent = configured.join(publishing, on="id", how="left_anti")
    flags = announced.select("id").distinct().withColumn("_announced", F.lit(True))
    return silent.join(flags, on="id", how="left").select(
        "id", F.coalesce(F.col("_announced"), F.lit(False)).alias("announced"), "n_configs"
    )


def reading_gaps(readings: DataFrame, threshold_seconds: float = 6 * 3600, unique: bool = False) -> DataFrame:
    """Consecutive readings of a sensor more than ``threshold_seconds`` apart."""
    rows = distinct_rows(readings.where(F.col("id").isNotNull()), ["id", *ORDER], unique)
    with_prev = previous_values(rows, ["id"], ORDER, day_chunk("timestamp"), "timestamp", k=1)
    gap = seconds_between(F.col("timestamp"), F.col("prev_1"))
    return with_prev.where(gap > F.lit(float(threshold_seconds))).select(
        "id", F.col("prev_1").alias("gap_start"), F.col("timestamp").alias("gap_end"), gap.alias("gap_seconds")
    )


def activity_sessions(readings: DataFrame, gap_seconds: float = 600, unique: bool = False) -> DataFrame:
    """Sessions of each sensor: runs of readings with no silence longer than
    ``gap_seconds``; a silence of exactly the gap stays in the session."""
    rows = distinct_rows(readings.where(F.col("id").isNotNull()), ["id", *ORDER], unique)
    with_prev = previous_values(rows, ["id"], ORDER, day_chunk("timestamp"), "timestamp", k=1, keep_chunk=True)
    starts = with_prev.withColumn(
        "_start",
        F.when(
            F.col("prev_1").isNull()
            | ((F.unix_micros("timestamp") - F.unix_micros("prev_1")) > F.lit(int(gap_seconds * MICROS_PER_SECOND))),
            F.col("timestamp"),
        ),
    )
    tagged = running_max(starts, ["id"], ORDER, None, "_start", "session_start", inclusive=True)
    return tagged.groupBy("id", "session_start").agg(
        F.max("timestamp").alias("session_end"), F.count(F.lit(1)).alias("n_records")
    )


def sampling_rate_check(catalog: DataFrame, readings: DataFrame, unique: bool = False) -> DataFrame:
    """Configured frequency against the rate observed in the log, per config
    row with a non-empty id."""
    rows = distinct_rows(readings.where(F.col("id").isNotNull()), ["id", "timestamp"], unique)
    observed = rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("timestamp").alias("_t0"), F.max("timestamp").alias("_t1")
    )
    rows = catalog.where(F.col("id") != "").join(observed, on="id", how="left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    span = seconds_between(F.col("_t1"), F.col("_t0"))
    hz = F.when((n >= 2) & (span > 0), (n - 1) / span)
    return rows.select(
        "config_path", "id", "frequency", n.alias("n_records"), hz.alias("observed_hz"),
    ).withColumn(
        "ratio",
        F.when(F.col("observed_hz").isNotNull() & (F.col("frequency") > 0), F.col("observed_hz") / F.col("frequency")),
    )


def family_mismatch(readings: DataFrame, catalog: DataFrame, unique: bool = False) -> DataFrame:
    """Readings whose family is none of the catalog families of their id."""
    types = catalog.groupBy("id").agg(F.array_sort(F.collect_set("sensor_type")).alias("catalog_types"))
    rows = distinct_rows(readings.where(F.col("id").isNotNull() & F.col("sensor_type").isNotNull()),
                         ["id", "sensor_type"], unique)
    counted = rows.groupBy("id", "sensor_type").agg(F.count(F.lit(1)).alias("n_readings"))
    joined = counted.join(types, on="id", how="inner")
    return joined.where(~F.array_contains(F.col("catalog_types"), F.col("sensor_type")))


def family_sensor_counts(catalog: DataFrame, readings: DataFrame, unique: bool = False) -> DataFrame:
    """Per family: configured sensors, publishing sensors and readings."""
    configured = catalog.groupBy("sensor_type").agg(
        F.countDistinct(F.when(F.col("id") != "", F.col("id"))).alias("n_configured")
    )
    traffic = distinct_rows(readings.where(F.col("sensor_type").isNotNull()), ["sensor_type", "id", "value"], unique)
    # Distinct (family, id) first: the later count is over a small table.
    per_sensor = traffic.groupBy("sensor_type", "id").agg(F.count("value").alias("_n"))
    publishing = per_sensor.groupBy("sensor_type").agg(
        F.count("id").alias("n_publishing"), F.sum("_n").cast("long").alias("n_readings")
    )
    both = configured.join(publishing, on="sensor_type", how="full_outer")
    return both.select(
        "sensor_type",
        F.coalesce("n_configured", F.lit(0)).cast("long").alias("n_configured"),
        F.coalesce("n_publishing", F.lit(0)).cast("long").alias("n_publishing"),
        F.coalesce("n_readings", F.lit(0)).cast("long").alias("n_readings"),
    )


def downtime_by_day(catalog: DataFrame, readings: DataFrame, unique: bool = False) -> DataFrame:
    """Seconds per config and UTC day in which a sensor's next reading was overdue.

    A reading is due one configured period after the one before it, and what comes
    later is downtime until it comes, split at midnight.  Configs without an id or a
    period are left out, and so is the time before a sensor's first reading and
    after its last."""
    configs = catalog.where((F.col("id") != "") & F.col("period_s").isNotNull()).select("config_path", "id", "period_s")
    rows = readings.where(F.col("id").isNotNull()).join(configs.select("id").distinct(), "id", "left_semi")
    shortest = configs.groupBy("id").agg(F.min("period_s").alias("shortest"))
    before = previous_values(distinct_rows(rows, ["id", *ORDER], unique), ["id"], ORDER, day_chunk("timestamp"), "timestamp", k=1)
    # pauses that no config of the id minds go before the configs multiply the rest
    pauses = before.where(F.col("prev_1").isNotNull()).join(shortest, "id").where(seconds_between(F.col("timestamp"), F.col("prev_1")) > F.col("shortest"))
    late = pauses.join(configs, "id").select(
        "config_path", "id", (F.unix_micros("prev_1") + F.col("period_s") * MICROS_PER_SECOND).alias("due"), F.unix_micros("timestamp").alias("came")
    ).where("came > due")
    first, last = (F.floor(F.col(c) / MICROS_PER_DAY).cast("int") for c in ("due", "came"))
    days = late.select("*", F.explode(F.sequence(first, last)).alias("number"))
    midnight = F.col("number").cast("long") * MICROS_PER_DAY
    seconds = (F.least("came", midnight + MICROS_PER_DAY) - F.greatest("due", midnight)) / MICROS_PER_SECOND
    total = days.groupBy("config_path", "id", F.date_from_unix_date("number").alias("day")).agg(F.sum(seconds).alias("downtime_seconds"))
    return total.where("downtime_seconds > 0")
