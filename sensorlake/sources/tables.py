"""Reading the input tables of a deployment: the two logs, the sensor configs,
the allowed families and the statistics requests, each stored as Parquet
under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.schemas import ENVELOPE

TABLES = ["reading_log", "announcement_log", "sensor_configs", "families", "stat_requests"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_envelopes(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A log exported as envelope-shaped Parquet, read with the envelope
    schema."""
    return spark.read.schema(ENVELOPE).parquet(table_path(tables_dir, name))
