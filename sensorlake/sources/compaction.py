"""Compaction of a stored table: a date's many small files become few.

Plain Parquet folders cannot exchange a date's files in one step.  The rows of the
dates are therefore copied to a hidden folder inside the table first, and a record
beside it names those dates.  While the record stands, readers take the dates from
the copy, and whoever writes next finishes the exchange.  A run that breaks off
at any point leaves every row readable exactly once.

One process at a time may write to a table.  A reader that has listed files before
they are exchanged may fail on a missing file and has to be started again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.sources import snapshots

PARTITION = "reading_date"
STORED_ORDER = ["sensor_type", "id", "timestamp"]
TARGET_BYTES = 256 * 1024 * 1024
SMALL_SHARE = 4
"""A file is small below this fraction of the target size."""
PLAN = f"{PARTITION} date, files int, copy string"


def stored_rows(spark: SparkSession, path: str) -> DataFrame:
    """All rows of the table at ``path``, also while dates are being exchanged."""
    pending = _pending(spark, path)
    if not pending:
        return spark.read.parquet(path)
    copied = spark.read.parquet(pending[0].copy)
    moving = F.coalesce(F.col(PARTITION).isin([r[PARTITION] for r in pending]), F.lit(False))
    return spark.read.schema(copied.schema).parquet(path).where(~moving).unionByName(copied)


def compact(spark: SparkSession, path: str, target_bytes: int = TARGET_BYTES,
            on_step: Callable[[str], None] = lambda step: None) -> list:
    """Merge the files of each date that has several small ones; return those dates.

    Such a date ends with fewer files, of about ``target_bytes`` each, sorted like
    those of ``append_new``.  Other dates keep their files.  ``on_step`` hears when
    the rows are ``copied`` and when the exchange is ``recorded``."""
    finish_exchange(spark, path)
    plan = _crowded_dates(spark, path, target_bytes).collect()  # a row per date
    if not plan:
        return []
    dates = [r[PARTITION] for r in plan]
    copy = f"{path}/_copies/{uuid.uuid4().hex}"
    spark.read.parquet(path).where(F.col(PARTITION).isin(dates)).write.partitionBy(PARTITION).parquet(copy)
    on_step("copied")
    _record(spark, path, [(r[PARTITION], r.files, copy) for r in plan])
    on_step("recorded")
    finish_exchange(spark, path)
    folder, fs = snapshots.file_system(spark, copy)
    fs.delete(folder, True)
    return dates


def finish_exchange(spark: SparkSession, path: str) -> None:
    """Complete an exchange that was recorded; without one, do nothing."""
    pending = _pending(spark, path)
    if not pending:
        return
    copied = spark.read.parquet(pending[0].copy)
    single = [r[PARTITION] for r in pending if r.files == 1]
    if single:  # all in one job, a task per date
        rows = copied.where(F.col(PARTITION).isin(single)).repartition(len(single), PARTITION)
        _replace(rows, path)
    for date, files, _ in pending:
        if files > 1:  # large dates: a job each, a task per file
            _replace(copied.where(F.col(PARTITION) == F.lit(date)).repartitionByRange(files, *STORED_ORDER), path)
    _record(spark, path, [])


def _replace(rows: DataFrame, path: str) -> None:
    ordered = rows.sortWithinPartitions(PARTITION, *STORED_ORDER)
    ordered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PARTITION).parquet(path)


def _crowded_dates(spark: SparkSession, path: str, target_bytes: int) -> DataFrame:
    """Dates with several small files and the number of files they should have.
    Only the sizes are read, not the files."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path)
    sizes = files.where(F.col(PARTITION).isNotNull()).groupBy(F.col(PARTITION).cast("date").alias(PARTITION)).agg(
        F.count("*").alias("stored"), F.sum("length").alias("bytes"), F.count_if(F.col("length") * SMALL_SHARE < target_bytes).alias("small"),
    )
    fitting = F.ceil(F.col("bytes") / F.lit(target_bytes))
    return sizes.where("small > 1").select(PARTITION, F.least(fitting, F.col("stored") - 1).cast("int").alias("files"))


def _pending(spark: SparkSession, path: str) -> list:
    record = snapshots.read_latest(spark, f"{path}/_exchange")
    return [] if record is None else record.collect()


def _record(spark: SparkSession, path: str, plan: list[tuple]) -> None:
    snapshots.write_version(spark.createDataFrame(plan, PLAN).coalesce(1), f"{path}/_exchange")
