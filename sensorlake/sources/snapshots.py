"""Small tables kept as numbered snapshots.

A dimension such as the registry is rewritten whole when it changes.  Each
version goes to its own folder ``v=<n>`` and readers take the highest
complete one, so a reader never sees a half-written table and the previous
version stays available.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def store_once(path: str, rows: Callable[[], DataFrame], spark: SparkSession) -> DataFrame:
    """The table at ``path``; ``rows`` are computed and written only if no earlier
    run has completed it."""
    hpath, fs = file_system(spark, f"{path}/_SUCCESS")
    if not fs.exists(hpath):
        rows().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def versions(spark: SparkSession, root: str) -> list[int]:
    """Complete versions under ``root``, in ascending order."""
    hpath, fs = file_system(spark, root)
    if not fs.exists(hpath):
        return []
    out = []
    for st in fs.listStatus(hpath):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(st.getPath().suffix("/_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def write_version(df: DataFrame, root: str) -> int:
    """Write ``df`` as the next version and return its number."""
    spark = df.sparkSession
    done = versions(spark, root)
    number = (done[-1] + 1) if done else 1
    df.write.mode("overwrite").parquet(f"{root}/v={number:06d}")
    return number


def drop_version(spark: SparkSession, root: str, number: int) -> None:
    """Delete a version that the caller wrote itself and has since replaced."""
    hpath, fs = file_system(spark, f"{root}/v={number:06d}")
    fs.delete(hpath, True)


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    done = versions(spark, root)
    if not done:
        return None
    return spark.read.parquet(f"{root}/v={done[-1]:06d}")
