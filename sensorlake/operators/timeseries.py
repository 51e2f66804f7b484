"""Time-bucketed and distribution reports over decoded readings.

Buckets are end-inclusive, like the statistics range: a bucket holds the
times in ``(end - width, end]``, so a reading exactly on an edge belongs to
the bucket that ends there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.payload import non_finite
from sensorlake.functions.time import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    ceil_bucket,
    floor_bucket_index,
    utc_date,
)
from sensorlake.operators.readings import distinct_rows
from sensorlake.operators.stats import select_ranks, value_counts

LATEST = ["timestamp", "log_partition", "log_offset"]


def _basic_aggs() -> list[Column]:
    v = F.col("value")
    return [
        F.count(v).alias("n_readings"),
        F.avg(v).alias("avg_value"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
    ]


def bucketed_stats(readings: DataFrame, key: str, width_micros: int, distinct_ids: bool = False,
                   unique: bool = False) -> DataFrame:
    """Count, mean, minimum and maximum per key and end-inclusive bucket."""
    cols = [key, "timestamp", "value"] + (["id"] if distinct_ids and key != "id" else [])
    rows = distinct_rows(readings.where(F.col(key).isNotNull()), cols, unique).withColumn("bucket_end", ceil_bucket(F.col("timestamp"), width_micros))
    aggs = _basic_aggs()
    if distinct_ids:
        aggs.append(F.countDistinct("id").alias("n_sensors"))
    out = rows.groupBy(key, "bucket_end").agg(*aggs)
    start = F.timestamp_micros(F.unix_micros("bucket_end") - F.lit(width_micros)).alias("bucket_start")
    cols = [key, start, "bucket_end", "n_readings", "avg_value", "min_value", "max_value"]
    if distinct_ids:
        cols.append("n_sensors")
    return out.select(*cols)


def hourly_sensor_stats(readings: DataFrame, unique: bool = False) -> DataFrame:
    return bucketed_stats(readings, "id", MICROS_PER_HOUR, unique=unique)


def daily_family_stats(readings: DataFrame, unique: bool = False) -> DataFrame:
    return bucketed_stats(readings, "sensor_type", MICROS_PER_DAY, distinct_ids=True, unique=unique)


def minute_resample(readings: DataFrame, unique: bool = False) -> DataFrame:
    """One-minute buckets per sensor with count, mean and last value."""
    rows = distinct_rows(readings.where(F.col("id").isNotNull() & F.col("value").isNotNull()),
                         ["id", *LATEST, "value"], unique)
    return rows.groupBy("id", ceil_bucket(F.col("timestamp"), MICROS_PER_MINUTE).alias("minute_end")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean_value"),
        F.max_by(F.col("value"), F.struct(*[F.col(c) for c in LATEST])).alias("last_value"),
    )


def rolling_mean(readings: DataFrame, window_micros: int = MICROS_PER_HOUR, unique: bool = False) -> DataFrame:
    """For each reading, count and mean of the same sensor's finite values in
    ``(t - window, t]``.

    Each sensor's time is cut into blocks as long as the window, so a window
    reaches into one earlier block at most.  It holds the start of its own
    block up to ``t`` and the end of the block before.  Both are running sums,
    so the work grows linearly with a sensor's readings, and nothing is
    subtracted that could cost precision.
    """
    rows = distinct_rows(readings.where(F.col("id").isNotNull()), ["id", "timestamp", "value"], unique)
    t, block = F.unix_micros("timestamp"), floor_bucket_index(F.col("timestamp"), window_micros)
    homes = F.array(
        F.struct(block.alias("block"), t.alias("at"), F.lit(True).alias("own")),
        F.struct((block + 1).alias("block"), (t + window_micros).alias("at"), F.lit(False).alias("own")),
    )
    finite = F.when(~non_finite(F.col("value")), F.col("value").cast("double"))
    placed = rows.select("*", finite.alias("v"), F.inline(homes))
    until_now = Window.partitionBy("id", "block").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    not_yet_left = Window.partitionBy("id", "block").orderBy(-F.col("at")).rangeBetween(Window.unboundedPreceding, -1)
    entered, earlier = F.when(F.col("own"), F.col("v")), F.when(~F.col("own"), F.col("v"))
    summed = placed.select(
        "*",
        (F.count(entered).over(until_now) + F.count(earlier).over(not_yet_left)).alias("rolling_count"),
        (F.coalesce(F.sum(entered).over(until_now), F.lit(0.0)) + F.coalesce(F.sum(earlier).over(not_yet_left), F.lit(0.0))).alias("total"),
    )
    return summed.where("own").select(
        "topic", "log_partition", "log_offset", "id", "timestamp", "value", "rolling_count",
        F.when(F.col("rolling_count") > 0, F.col("total") / F.col("rolling_count")).alias("rolling_mean"),
    )


def value_histogram(readings: DataFrame, bins: int = 20, unique: bool = False) -> DataFrame:
    """Equal-width histogram of each family's finite values over its own
    range; the greatest value goes to the last bin.

    Equal values are counted first, so a large family meets its range as one row
    per value."""
    rows = readings.where(F.col("sensor_type").isNotNull() & F.col("value").isNotNull() & ~non_finite(F.col("value")))
    rows = distinct_rows(rows, ["sensor_type", "value"], unique)
    rows = rows.groupBy("sensor_type", F.col("value").cast("double").alias("v")).agg(F.count(F.lit(1)).alias("times"))
    bounds = rows.groupBy("sensor_type").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    joined = rows.join(bounds, on="sensor_type")
    raw_bin = F.floor((F.col("v") - F.col("lo")) / width).cast("int")
    b = F.when(F.col("hi") == F.col("lo"), F.lit(0)).when(F.col("v") == F.col("hi"), F.lit(bins - 1)).otherwise(
        F.least(raw_bin, F.lit(bins - 1))
    )
    counted = joined.groupBy("sensor_type", b.alias("bin"), "lo", "hi").agg(F.sum("times").alias("n"))
    w = (F.col("hi") - F.col("lo")) / F.lit(bins)
    low = F.col("lo") + F.col("bin") * w
    return counted.select("sensor_type", "bin", low.alias("bin_low"), (low + w).alias("bin_high"), "n")


def value_outliers(readings: DataFrame, z_limit: float = 4.0, unique: bool = False) -> DataFrame:
    """Readings more than ``z_limit`` sample standard deviations from their
    sensor's mean, over finite values."""
    rows = readings.where(F.col("id").isNotNull() & F.col("value").isNotNull() & ~non_finite(F.col("value")))
    rows = distinct_rows(rows, ["id", "timestamp", "value"], unique)
    moments = rows.groupBy("id").agg(
        F.avg(F.col("value").cast("double")).alias("_mean"),
        F.stddev_samp(F.col("value").cast("double")).alias("_sd"),
        F.count(F.lit(1)).alias("_n"),
    ).where((F.col("_n") >= 2) & (F.col("_sd") > 0))
    z = (F.col("value") - F.col("_mean")) / F.col("_sd")
    return rows.join(moments, on="id").select(
        "topic", "log_partition", "log_offset", "id", "timestamp", "value", z.alias("z")
    ).where(F.abs(F.col("z")) > F.lit(z_limit))


def top_sensors(readings: DataFrame, k: int = 10, unique: bool = False) -> DataFrame:
    """The ``k`` ids with most non-null values, ties by id; a top-k report."""
    rows = distinct_rows(readings.where(F.col("id").isNotNull()), ["id", "value"], unique)
    counts = rows.groupBy("id").agg(F.count("value").alias("n_readings"))
    ranked = counts.orderBy(F.col("n_readings").desc(), F.col("id").asc()).limit(k)
    w = Window.orderBy(F.col("n_readings").desc(), F.col("id").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "id", "n_readings")


def family_quantiles(readings: DataFrame, probabilities=(0.05, 0.25, 0.5, 0.75, 0.95),
                     unique: bool = False) -> DataFrame:
    """Quantiles of each family's finite values: for each p, the value at
    rank ceil(p * n) (at least 1), found by exact distributed selection."""
    rows = readings.where(F.col("sensor_type").isNotNull() & F.col("value").isNotNull() & ~non_finite(F.col("value")))
    rows = distinct_rows(rows, ["sensor_type", "value"], unique).select("sensor_type", "value")
    counts = value_counts(rows, ["sensor_type"])
    sizes = counts.groupBy("sensor_type").agg(F.sum("_c").cast("long").alias("n"))
    ps = F.array(*[F.lit(str(p)).cast("decimal(10,6)") for p in probabilities])
    wanted = sizes.select("sensor_type", "n", F.explode(ps).alias("_p")).select(
        "sensor_type", "n", F.col("_p").cast("double").alias("p"),
        F.greatest(F.ceil(F.col("_p") * F.col("n")).cast("long"), F.lit(1).cast("long")).alias("rank"),
    )
    picked = select_ranks(counts, ["sensor_type"], "value", wanted)
    return picked.select("sensor_type", "p", "value", "n")


def distinct_sensors_daily(readings: DataFrame, rsd: float = 0.05) -> DataFrame:
    """Approximate distinct ids per family and UTC day (HyperLogLog++).
    Copies of a position repeat an id, which a distinct count ignores, so
    no de-duplication is needed."""
    rows = readings.where(F.col("id").isNotNull() & F.col("sensor_type").isNotNull())
    return rows.groupBy("sensor_type", utc_date(F.col("timestamp")).alias("day")).agg(
        F.approx_count_distinct("id", rsd).alias("n_sensors")
    )


def weekly_sensor_drift(readings: DataFrame, unique: bool = False) -> DataFrame:
    """Per sensor and UTC calendar week (Monday to Sunday): count and mean of
    its finite values, the mean of the week before, and the change between
    them; a slow drift of a sensor's level shows up as a run of changes of
    one sign.  Weeks are joined to the week before as small per-week rows."""
    rows = readings.where(F.col("id").isNotNull() & F.col("value").isNotNull() & ~non_finite(F.col("value")))
    rows = distinct_rows(rows, ["id", "timestamp", "value"], unique)
    day = utc_date(F.col("timestamp"))
    # dayofweek: 1 = Sunday .. 7 = Saturday; Monday starts the week.
    week = F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)))
    weekly = rows.groupBy("id", week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("n_readings"), F.avg(F.col("value").cast("double")).alias("mean_value")
    )
    before = weekly.select(
        "id", F.date_add(F.col("week_start"), 7).alias("week_start"), F.col("mean_value").alias("prev_mean_value")
    )
    joined = weekly.join(before, on=["id", "week_start"], how="left")
    return joined.select(
        "id", "week_start", "n_readings", "mean_value", "prev_mean_value",
        (F.col("mean_value") - F.col("prev_mean_value")).alias("change"),
    )
