"""Keeps the stored readings, the daily rollup and the sensor registry up to date
together.

Each micro-batch of a log is one arrival.  What an arrival changes is first written
to a folder of its own, and only then applied to the tables.  A run that breaks off
is started again on the same checkpoint, gets the same arrival, finds the finished
parts and goes on from there.  Applying a part twice gives the same table, so every
reading counts once in the rollup however often a run breaks off.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators.readings import decode_readings, distinct_positions
from sensorlake.operators.registry import decode_announcements, latest_registry, merge_registry, with_labels
from sensorlake.operators.rollup import daily_rollup
from sensorlake.schemas import POSITION, READING_COLUMNS
from sensorlake.sources import readings_table, rollup_table, snapshots
from sensorlake.streaming.ingest import run


def refresh_tables(readings_log: DataFrame, announcements_log: DataFrame, root: str, trigger: dict | None = None,
                   on_step: Callable[[str], None] = lambda step: None) -> None:
    """Bring the tables under ``root`` up to date with both log streams.

    ``on_step`` hears the name of each finished step: ``readings``, ``rollup`` and
    ``registry``.
    """
    def add_readings(batch: DataFrame, arrival: int) -> None:
        spark, table, rollup = batch.sparkSession, f"{root}/readings", f"{root}/rollup"
        step = f"{root}/arrivals/{arrival}"

        def new_readings() -> DataFrame:
            rows = distinct_positions(decode_readings(batch).select(*READING_COLUMNS))
            if not readings_table.table_exists(spark, table):
                return rows
            return readings_table.without_stored(rows, table, POSITION, readings_table.PARTITION)

        added = snapshots.store_once(f"{step}/readings", new_readings, spark)
        if added.isEmpty():
            return
        readings_table.append_new(added, table)
        on_step("readings")
        merged = snapshots.store_once(f"{step}/rollup", lambda: rollup_table.merged_dates(daily_rollup(added, unique=True), rollup), spark)
        rollup_table.overwrite_dates(merged, rollup)
        on_step("rollup")

    def add_announcements(batch: DataFrame, arrival: int) -> None:
        spark, registry = batch.sparkSession, f"{root}/registry"
        arrived = decode_announcements(batch)
        current = snapshots.read_latest(spark, registry)
        if current is None:
            snapshots.write_version(latest_registry(arrived), registry)
        elif not arrived.isEmpty():
            snapshots.write_version(merge_registry(current, arrived), registry)
        on_step("registry")

    run(readings_log.writeStream.foreachBatch(add_readings), f"{root}/checkpoints/readings", trigger)
    run(announcements_log.writeStream.foreachBatch(add_announcements), f"{root}/checkpoints/announcements", trigger)


def labelled_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The stored rollup with each sensor's registered name, or its id without one."""
    registry = snapshots.read_latest(spark, f"{root}/registry")
    rows = with_labels(rollup_table.read_rollup(spark, f"{root}/rollup"), registry)
    return rows.select("id", "label", "sensor_type", "bucket_end", "n_readings", "sum_value", "min_value", "max_value")
