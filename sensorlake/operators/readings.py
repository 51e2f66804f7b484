"""Decoding of the readings log and the log-position rules that every reading
query shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.payload import number_field, parse_payload, payload_object, utf8_text
from sensorlake.functions.time import utc_date
from sensorlake.schemas import ENVELOPE_COLUMNS, ENVELOPE_POSITION, POSITION, READING_COLUMNS, READING_PAYLOAD

# Reasons a record cannot be used as a reading, in the order they are checked.
QUARANTINE_REASONS = ["empty_payload", "unparsable", "missing_id", "missing_sensor_type", "missing_value"]


def parse_once(parsed: Column, name: str) -> Column:
    """Emit a parsed payload through a generator.

    Filters on decoded fields cannot move below a generator, so the JSON is
    parsed once per record, after any spreading of the input, instead of
    being copied into every pushed-down predicate that reads a field."""
    return F.inline(F.array(F.struct(parsed.alias(name))))


def _decoded(log: DataFrame) -> DataFrame:
    """Envelope plus parsed payload, with helper columns ``_object``
    and ``_empty`` for the callers in this module."""
    with_text = log.select(
        "*",
        utf8_text(F.col("value")).alias("_text"),
        (F.col("value").isNull() | (F.length(F.col("value")) == 0)).alias("_empty"),
    )
    parsed = with_text.select("*", parse_once(parse_payload(F.col("_text"), READING_PAYLOAD), "_parsed"))
    obj = payload_object(F.col("_parsed"))
    return parsed.select(
        F.col("key").cast("string").alias("key"),
        F.col("timestamp"),
        obj["id"].alias("id"),
        obj["name"].alias("name"),
        obj["sensor_type"].alias("sensor_type"),
        number_field(obj["value"], F.col("_text"), "value").alias("value"),
        F.col("topic"),
        F.col("partition").alias("log_partition"),
        F.col("offset").alias("log_offset"),
        utc_date(F.col("timestamp")).alias("reading_date"),
        obj.isNotNull().alias("_object"),
        F.col("_empty"),
        *([F.col("_payload")] if "_payload" in log.columns else []),
    )


def payload_id(raw: Column) -> Column:
    """The reading payload's id from raw payload bytes, or null."""
    return payload_object(parse_payload(utf8_text(raw), {"id": "string"}))["id"]


def decode_readings(log: DataFrame) -> DataFrame:
    """One flat reading per log record, copies kept.

    The payload is read as UTF-8 JSON; anything that is not
    one JSON object (null, empty, truncated, followed by more text, not UTF-8) gives null fields and
    the row is kept.  Text fields that hold a number, an object or a list give its
    JSON text; a quoted value is null.  The time is the record's, never a payload field.
    """
    return _decoded(log).select(*READING_COLUMNS)


def distinct_positions(df: DataFrame, position: list[str] | None = None) -> DataFrame:
    """Keep one row per log position.  Apply after filters: the shuffle then
    moves only the rows that survive them.

    Rows at one position are copies of one record, and decoding is
    deterministic, so they are equal in every column: distinct rows are
    distinct positions.  ``distinct`` runs as a hash aggregation with a
    partial step before the exchange, where de-duplicating on the position
    alone would sort every row to pick one.
    """
    key = position or POSITION
    missing = [c for c in key if c not in df.columns]
    if missing:
        raise ValueError(f"position columns {missing} are not in {df.columns}")
    return df.distinct()


def distinct_rows(readings: DataFrame, columns: list[str], unique: bool = False) -> DataFrame:
    """``columns`` (plus the log position) of one row per log position.

    Projecting before de-duplicating keeps long text such as names out of
    the exchange when a report does not use it.  Pass ``unique`` for input
    that already holds each position once, such as the readings table.
    """
    cols = list(dict.fromkeys([*columns, *POSITION]))
    rows = readings.select(*cols)
    return rows if unique else rows.distinct()


def readings(log: DataFrame) -> DataFrame:
    """The distinct log positions of the log, decoded."""
    return distinct_positions(decode_readings(log))


def dedupe_log(log: DataFrame) -> DataFrame:
    """The log with one row per (topic, partition, offset), envelope unchanged.
    Rows at one position are identical copies, so this is a hash ``distinct``."""
    missing = [c for c in ENVELOPE_POSITION if c not in log.columns]
    if missing:
        raise ValueError(f"position columns {missing} are not in {log.columns}")
    return log.distinct()


def reason_column() -> Column:
    """Why a decoded record is unusable, or null; see ``QUARANTINE_REASONS``."""
    return (
        F.when(F.col("_empty"), F.lit("empty_payload"))
        .when(~F.col("_object"), F.lit("unparsable"))
        .when(F.col("id").isNull(), F.lit("missing_id"))
        .when(F.col("sensor_type").isNull(), F.lit("missing_sensor_type"))
        .when(F.col("value").isNull(), F.lit("missing_value"))
    )


def classify_readings(log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Decoded readings of the distinct positions with ``reason`` (null when
    usable) and ``payload``, the raw payload as UTF-8 text (invalid bytes
    replaced).  With ``columns``, only those and the position."""
    if not columns:  # a raw record holds its payload once, a classified one twice
        log = dedupe_log(log.select(*ENVELOPE_COLUMNS))
    decoded = _decoded(log.withColumn("_payload", F.make_valid_utf8(F.col("value").cast("string"))))
    classified = decoded.select(*READING_COLUMNS, reason_column().alias("reason"), F.col("_payload").alias("payload"))
    return distinct_positions(classified.select(*POSITION, *columns)) if columns else classified
