"""The readings table: decoded readings stored as Parquet, partitioned by the
UTC date of the record time (``reading_date``), one row per log position.

Appends are idempotent: before rows are written, the positions already stored
on the same dates are removed from them, so replaying a batch after a failure
writes nothing twice.  Only the date partitions a batch touches are read for
that check.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.operators.readings import distinct_positions
from sensorlake.schemas import POSITION, READING_COLUMNS
from sensorlake.session import materialize
from sensorlake.sources.compaction import PARTITION, STORED_ORDER, finish_exchange, stored_rows


def table_exists(spark: SparkSession, path: str, partition: str = PARTITION) -> bool:
    """True when ``path`` holds at least one partition folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and any(
        st.getPath().getName().startswith(f"{partition}=") for st in fs.listStatus(hpath)
    )


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """The stored readings, columns in the decoded order."""
    return stored_rows(spark, path).select(*READING_COLUMNS)


def append_unique(batch: DataFrame, path: str, key: list[str], partition: str,
                  return_rows: bool = False, dedupe: bool = True,
                  sort_by: list[str] | None = None) -> DataFrame | None:
    """Append the rows of ``batch`` whose ``key`` is not stored yet to a
    table partitioned by ``partition`` (with ``dedupe``, also keep one row
    per key of the batch itself).

    Stored keys are looked up by ``without_stored``.  With ``sort_by``, equal rows
    are written once, sorted.  With ``return_rows`` the appended rows are materialised in the shared
    checkpoint folder and returned, so they do not change when the table does.
    """
    spark = batch.sparkSession
    finish_exchange(spark, path)
    fresh = batch.dropDuplicates(key) if dedupe else batch
    cached = None
    if table_exists(spark, path, partition):
        cached = fresh = fresh.persist(StorageLevel.MEMORY_AND_DISK)
        fresh = without_stored(fresh, path, key, partition)
    try:
        if sort_by:
            fresh = distinct_in_ranges(fresh, sort_by)
        if return_rows:
            fresh = materialize(fresh, "appended")
        out = fresh.sortWithinPartitions(*sort_by) if sort_by else fresh
        out.write.mode("append").partitionBy(partition).parquet(path)
    finally:
        if cached is not None:
            cached.unpersist()
    return fresh if return_rows else None


def distinct_in_ranges(rows: DataFrame, order: list[str]) -> DataFrame:
    """The distinct ``rows``, partitioned by ranges of ``order`` and sorted.

    Equal rows fall into one range and stand side by side there, so one shuffle
    and one sort do for both."""
    equal = Window.partitionBy(*order, *[c for c in rows.columns if c not in order]).orderBy(order[0])
    ranged = rows.repartitionByRange(*order)
    return ranged.withColumn("_copy", F.row_number().over(equal)).where(F.col("_copy") == 1).drop("_copy")


def without_stored(fresh: DataFrame, path: str, key: list[str], partition: str) -> DataFrame:
    """The rows of ``fresh`` whose ``key`` the table does not hold.

    Only the partitions that ``fresh`` touches are read and, where the key has log
    offsets, only files whose offsets reach into its own: a batch seldom shares
    them with what was stored long before."""
    bounds = [F.min("log_offset"), F.max("log_offset")] if "log_offset" in key else []
    values, *offsets = fresh.agg(F.collect_set(partition), *bounds).first()
    if not values:
        return fresh
    stored = stored_rows(fresh.sparkSession, path).where(F.col(partition).isin(values))
    if bounds:
        stored = stored.where(F.col("log_offset").between(*offsets))
    return fresh.join(stored.select(*key, partition), on=[*key, partition], how="left_anti").select(*fresh.columns)


def append_new(batch: DataFrame, path: str, return_rows: bool = False) -> DataFrame | None:
    """Append decoded readings whose log positions are not stored yet.

    Rows are range-partitioned and sorted by date, family, sensor and time, so
    a date gets few files and each holds its own range of sensors: the Parquet
    statistics let a query for one sensor or family skip the other files."""
    return append_unique(batch.select(*READING_COLUMNS), path, POSITION, PARTITION, return_rows, dedupe=False,
                         sort_by=[PARTITION, *STORED_ORDER])


def replace_dates(rebuilt: DataFrame, path: str, dates: list) -> None:
    """Overwrite the partitions of ``dates`` with ``rebuilt`` and leave every
    other partition's files as they are (dynamic partition overwrite).  A date
    for which ``rebuilt`` has no row becomes empty."""
    finish_exchange(rebuilt.sparkSession, path)
    rows = materialize(distinct_positions(rebuilt.select(*READING_COLUMNS)).where(F.col(PARTITION).isin(dates)),
                       "rebuilt-days")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PARTITION).parquet(path)
    # A dynamic overwrite leaves dates without new rows alone.
    filled = {str(r[0]) for r in rows.select(PARTITION).distinct().collect()}
    for date in {str(d) for d in dates} - filled:
        rows.limit(0).drop(PARTITION).write.mode("overwrite").parquet(f"{path}/{PARTITION}={date}")


def partition_files(path: str, date) -> list[str]:
    """Data files of one date partition on a local or mounted path."""
    folder = os.path.join(path, f"{PARTITION}={date}")
    if not os.path.isdir(folder):
        return []
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
