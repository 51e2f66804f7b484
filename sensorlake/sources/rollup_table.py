"""The stored daily rollup: Parquet partitioned by ``bucket_date``, the UTC
date of the bucket end, one row per (id, sensor_type, bucket_end).

Both writers rewrite only the dates their input touches (dynamic partition
overwrite); the rows to write are materialised first, so the table is never
read and overwritten by the same plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators.rollup import COLUMNS, KEY, bucket_date, merge_rollups
from sensorlake.session import materialize
from sensorlake.sources.readings_table import table_exists

PARTITION = "bucket_date"


def read_rollup(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*COLUMNS)


def overwrite_dates(rows: DataFrame, path: str) -> None:
    """Replace the dates in ``rows``, which must not come from the table itself."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PARTITION).parquet(path)


def _touched(spark: SparkSession, rows: DataFrame, path: str):
    fresh = materialize(bucket_date(rows.select(*COLUMNS)), "rollup-delta")
    dates = [r[0] for r in fresh.select(PARTITION).distinct().collect()]
    stored = None
    if dates and table_exists(spark, path, PARTITION):
        stored = spark.read.parquet(path).where(F.col(PARTITION).isin(dates))
    return fresh, dates, stored


def merged_dates(delta: DataFrame, path: str) -> DataFrame:
    """All rows of the dates that ``delta`` touches as they will be once it is
    merged, with their partition column; the table stays as it is."""
    fresh, _, stored = _touched(delta.sparkSession, delta, path)
    return fresh if stored is None else bucket_date(merge_rollups(stored, fresh))


def add_to_rollup(delta: DataFrame, path: str) -> None:
    """Merge a rollup of new readings into the table: counts and sums add,
    minimum and maximum compare, new keys are inserted."""
    spark = delta.sparkSession
    fresh, dates, stored = _touched(spark, delta, path)
    if not dates:
        return
    merged = fresh if stored is None else bucket_date(merge_rollups(stored, fresh))
    overwrite_dates(materialize(merged.select(*COLUMNS, PARTITION), "rollup-merged"), path)


def replace_in_rollup(updated: DataFrame, path: str) -> None:
    """Replace the stored rows of the given keys with their new totals and
    keep every other row."""
    spark = updated.sparkSession
    fresh, dates, stored = _touched(spark, updated, path)
    if not dates:
        return
    merged = fresh
    if stored is not None:
        kept = stored.join(fresh.select(*KEY), on=KEY, how="left_anti").select(*COLUMNS, PARTITION)
        merged = kept.unionByName(fresh.select(*COLUMNS, PARTITION))
    overwrite_dates(materialize(merged, "rollup-merged"), path)
