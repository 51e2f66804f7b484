"""Column expressions that read and write the JSON payloads of log records.

All of them run inside the JVM: decoding a payload is a ``from_json`` with a
fixed schema, never a Python function.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


_END = "]end"
_JSON = {"allowSingleQuotes": "false"}


def utf8_text(raw: Column) -> Column:
    """Bytes read as UTF-8 text; null when they are null or not valid UTF-8."""
    text = raw.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def parse_payload(text: Column, fields: dict[str, str]) -> Column:
    """JSON text parsed with the given types of its fields; see ``payload_object``.

    The text is read as the first element of an array that ends with an object of
    our own.  Anything after a payload's object then breaks the array, closes it
    too early or makes it longer.  A field of another type is null and leaves the
    others alone.
    """
    schema = ", ".join(f"`{name}`: {kind}" for name, kind in {**fields, _END: "int"}.items())
    return F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_END}": 1}}]')), f"array<struct<{schema}>>", _JSON)


def payload_object(parsed: Column) -> Column:
    """The parsed payload if it is exactly one JSON object, or null."""
    return F.when((F.size(parsed) == 2) & F.get(parsed, F.lit(1))[_END].isNotNull(), F.get(parsed, F.lit(0)))


def number_field(value: Column, text: Column, name: str) -> Column:
    """A parsed float unless the payload wrote it in quotes.

    The parser takes quoted text for a number only if it says NaN or an infinity,
    so only those payloads are looked at again."""
    written = F.schema_of_variant(F.from_json(text, f"{name} variant", _JSON)[name])
    return F.when(non_finite(value) & (written == "STRING"), None).otherwise(value)


def non_finite(value: Column) -> Column:
    """NaN, Infinity or -Infinity."""
    return F.isnan(value) | (F.abs(value) == F.lit(float("inf")))


def encode_reading(id_col: Column, name: Column, value: Column, sensor_type: Column, decimals: int = 3) -> Column:
    """A reading as UTF-8 JSON bytes with fields id, name, value and
    sensor_type, nulls written out and the value rounded half-even."""
    rounded = F.when(non_finite(value), value.cast("double")).otherwise(F.bround(value.cast("double"), decimals))
    body = F.struct(
        id_col.alias("id"), name.alias("name"), rounded.alias("value"), sensor_type.alias("sensor_type")
    )
    return F.to_json(body, {"ignoreNullFields": "false"}).cast("binary")


def encode_announcement(id_col: Column, name: Column) -> Column:
    """An announcement as UTF-8 JSON bytes with fields id and name."""
    body = F.struct(id_col.alias("id"), name.alias("name"))
    return F.to_json(body, {"ignoreNullFields": "false"}).cast("binary")
