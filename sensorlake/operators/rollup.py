"""Daily rollups per sensor and family, and statistics answered from them.

A rollup row holds, per (id, sensor_type, day), the count of non-null
values, their sum, minimum and maximum: all of them merge by addition or
comparison, so a later batch of readings (late records included) updates a
stored day without rereading the day's raw readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.payload import non_finite
from sensorlake.functions.time import MICROS_PER_DAY, ceil_bucket, utc_date
from sensorlake.operators.readings import distinct_rows
from sensorlake.operators.stats import range_filter

KEY = ["id", "sensor_type", "bucket_end"]
COLUMNS = KEY + ["n_readings", "sum_value", "min_value", "max_value"]


def daily_rollup(readings: DataFrame, unique: bool = False) -> DataFrame:
    """Rollup of readings with a non-null id and family, each log position
    counted once."""
    rows = distinct_rows(readings.where(F.col("id").isNotNull() & F.col("sensor_type").isNotNull()),
                         ["id", "sensor_type", "timestamp", "value"], unique)
    return rows.groupBy("id", "sensor_type", ceil_bucket(F.col("timestamp"), MICROS_PER_DAY).alias("bucket_end")).agg(
        F.count("value").alias("n_readings"),
        F.sum(F.col("value").cast("double")).alias("sum_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def merge_rollups(stored: DataFrame, delta: DataFrame) -> DataFrame:
    """Add a delta rollup to stored rows: counts and sums add, minimum and
    maximum compare; keys only in the delta are inserted."""
    both = stored.select(*COLUMNS).unionByName(delta.select(*COLUMNS))
    return both.groupBy(*KEY).agg(
        F.sum("n_readings").cast("long").alias("n_readings"),
        F.sum("sum_value").alias("sum_value"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )


def bucket_date(df: DataFrame) -> DataFrame:
    """The storage partition of a rollup row: the UTC date of its bucket end."""
    return df.withColumn("bucket_date", utc_date(F.col("bucket_end")))


def stats_from_rollups(rollup: DataFrame, start, end) -> DataFrame:
    """Family statistics over a day-aligned range ``(start, end]`` from the
    rollup: a day belongs to the range when its bucket end does."""
    date_col = "bucket_date" if "bucket_date" in rollup.columns else None
    rows = rollup.where(range_filter(start, end, "bucket_end", date_col))
    agg = rows.groupBy("sensor_type").agg(
        F.sum("n_readings").cast("long").alias("n_readings"),
        F.sum("sum_value").alias("_sum"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )
    return agg.select(
        "sensor_type", "n_readings",
        F.when(F.col("n_readings") > 0, F.col("_sum") / F.col("n_readings")).alias("avg_value"),
        "min_value", "max_value",
    )


SKETCH_SIZE = 1000
"""Size of the quantile sketches; their rank error is about 0.3 % of the values."""


def daily_sketches(readings: DataFrame, unique: bool = False) -> DataFrame:
    """``(sensor_type, bucket_end, n, sketch)``: how many finite values a family has on a
    day, and a KLL sketch of them, which holds a few thousand values at most."""
    usable = F.col("sensor_type").isNotNull() & F.col("value").isNotNull() & ~non_finite(F.col("value"))
    rows = distinct_rows(readings.where(usable), ["sensor_type", "timestamp", "value"], unique)
    return rows.groupBy("sensor_type", ceil_bucket(F.col("timestamp"), MICROS_PER_DAY).alias("bucket_end")).agg(
        F.count("value").alias("n"), F.kll_sketch_agg_float("value", SKETCH_SIZE).alias("sketch")
    )


def quantiles_from_sketches(sketches: DataFrame, start, end, probabilities: tuple[float, ...]) -> DataFrame:
    """Quantiles of each family's values over the days in ``(start, end]``, from merged
    daily sketches: observed values whose rank is about right."""
    date_col = "bucket_date" if "bucket_date" in sketches.columns else None
    rows = sketches.where(range_filter(start, end, "bucket_end", date_col))
    merged = rows.groupBy("sensor_type").agg(F.sum("n").cast("long").alias("n"), F.kll_merge_agg_float("sketch", SKETCH_SIZE).alias("sketch"))
    answers = F.array(*[F.struct(F.lit(float(p)).alias("p"), F.kll_sketch_get_quantile_float("sketch", F.lit(float(p))).alias("value")) for p in probabilities])
    return merged.select("sensor_type", "n", F.inline(answers)).select("sensor_type", "p", "value", "n")
