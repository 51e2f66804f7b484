"""Cleaning and validation of the raw sensor configs.

A config row holds id, name, the announcement and data topics, a sampling
frequency in Hz as text and a family (``type``).  Cleaning defaults missing
text to the empty string, checks the family against the allowed list (falling
back to ``unclassified``), reads the frequency as a number (1.0 when it is not
one) and derives the sampling period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FALLBACK_FAMILY = "unclassified"

# A decimal number, optionally signed, with an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parsed_frequency(raw: Column) -> Column:
    """The frequency text as a double, or null when it is not a number."""
    text = F.trim(raw)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def _with_family_flag(configs: DataFrame, families: DataFrame) -> DataFrame:
    allowed = families.select(F.col("family").alias("_family")).distinct()
    return configs.join(allowed, configs["type"] == allowed["_family"], "left").withColumn(
        "_listed", F.col("_family").isNotNull()
    )


def clean_catalog(configs: DataFrame, families: DataFrame, fallback: str = FALLBACK_FAMILY) -> DataFrame:
    """One cleaned row per config row; ids that appear twice stay twice."""
    flagged = _with_family_flag(configs, families)
    freq = F.coalesce(parsed_frequency(F.col("frequency")), F.lit(1.0))
    return flagged.select(
        "config_path",
        F.coalesce(F.col("id"), F.lit("")).alias("id"),
        F.coalesce(F.col("name"), F.lit("")).alias("name"),
        F.coalesce(F.col("topic"), F.lit("")).alias("topic"),
        F.coalesce(F.col("data_topic"), F.lit("")).alias("data_topic"),
        F.when(F.col("_listed"), F.col("type")).otherwise(F.lit(fallback)).alias("sensor_type"),
        freq.alias("frequency"),
    ).withColumn("period_s", F.when(F.col("frequency") > 0, F.lit(1.0) / F.col("frequency")))


def catalog_families(catalog: DataFrame) -> DataFrame:
    """The families to choose from: distinct families of the cleaned catalog."""
    return catalog.select("sensor_type").distinct()


def catalog_issues(configs: DataFrame, families: DataFrame) -> DataFrame:
    """Config rows with at least one problem and the sorted list of codes."""
    flagged = _with_family_flag(configs, families)
    repeated = (
        configs.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("_dup_id")).count()
        .where(F.col("count") > 1).select("_dup_id")
    )
    flagged = flagged.join(repeated, flagged["id"] == repeated["_dup_id"], "left")
    freq = parsed_frequency(F.col("frequency"))
    checks = [
        ("missing_id", F.col("id").isNull()),
        ("missing_name", F.col("name").isNull()),
        ("missing_topic", F.col("topic").isNull()),
        ("missing_data_topic", F.col("data_topic").isNull()),
        ("bad_frequency", freq.isNull()),
        ("nonpositive_frequency", freq.isNotNull() & (freq <= 0)),
        ("unlisted_family", ~F.col("_listed")),
        ("duplicate_id", F.col("_dup_id").isNotNull()),
    ]
    codes = F.array(*[F.when(cond, F.lit(code)) for code, cond in checks])
    issues = F.array_sort(F.array_distinct(F.filter(codes, lambda c: c.isNotNull())))
    return flagged.select("config_path", issues.alias("issues")).where(F.size("issues") > 0)
