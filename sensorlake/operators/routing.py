"""Sends readings and announcements to the topics configured for each sensor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.payload import encode_announcement, encode_reading

SOURCE = {"source_topic": ("topic", "string"), "log_partition": ("log_partition", "int"), "log_offset": ("log_offset", "long")}
"""Headers that tell where a record was read, with the column and type of each."""


def source_headers() -> Column:
    return F.array(*[F.struct(F.lit(name).alias("key"), F.col(column).cast("string").cast("binary").alias("value")) for name, (column, _) in SOURCE.items()])


def route_readings(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """``readings``, which have an id, with the ``target`` topic of their sensor: once for
    each of several topics, and with null where there is none."""
    routes = catalog.where(F.col("data_topic") != "").select("id", F.col("data_topic").alias("target")).distinct()
    return readings.join(routes, "id", "left")


def reading_records(routed: DataFrame) -> DataFrame:
    """Routed readings as log records whose headers hold their source position."""
    return routed.where(F.col("target").isNotNull()).select(
        F.col("id").cast("binary").alias("key"), encode_reading(F.col("id"), F.col("name"), F.col("value"), F.col("sensor_type")).alias("value"),
        F.col("target").alias("topic"), source_headers().alias("headers"),
    )


def announcement_records(catalog: DataFrame) -> DataFrame:
    """One announcement for each config with an announcements topic."""
    return catalog.where(F.col("topic") != "").select(
        F.col("id").cast("binary").alias("key"), encode_announcement(F.col("id"), F.col("name")).alias("value"), "topic",
        F.lit(None).cast("array<struct<key: string, value: binary>>").alias("headers"),
    )


def published_readings(records: DataFrame) -> DataFrame:
    """The readings among published records, with their source position."""
    header = F.map_from_entries("headers")
    position = [header[name].cast("string").cast(kind).alias(name) for name, (_, kind) in SOURCE.items()]
    return records.where(F.col("headers").isNotNull()).select(*position, "topic", "key", "value")
