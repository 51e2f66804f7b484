"""Time expressions that do not depend on the session time zone.

Bucket edges are computed on microseconds since the epoch, so an hour, a day
or a minute is always a UTC one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def to_utc(value: str | dt.datetime) -> dt.datetime:
    """A parameter bound as an aware UTC datetime; naive text means UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.strip())
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def epoch_micros(value: str | dt.datetime) -> int:
    moment = to_utc(value)
    delta = moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def ts_literal(value: str | dt.datetime) -> Column:
    """A timestamp literal for an instant, independent of the session zone."""
    return F.timestamp_micros(F.lit(epoch_micros(value)))


def micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(floor_bucket_index(ts, MICROS_PER_DAY).cast("int"))


def ceil_bucket(ts: Column, width_micros: int) -> Column:
    """End of the end-inclusive bucket holding ``ts``: the time rounded up to
    a multiple of the width, so a time on an edge stays in the bucket that
    ends there."""
    m = F.unix_micros(ts)
    rest = F.pmod(m, F.lit(width_micros))
    return F.timestamp_micros(F.when(rest == 0, m).otherwise(m - rest + F.lit(width_micros)))


def floor_bucket_index(ts: Column, width_micros: int) -> Column:
    """Index of the half-open bucket ``[k*w, (k+1)*w)`` holding ``ts``."""
    m = F.unix_micros(ts)
    return ((m - F.pmod(m, F.lit(width_micros))) / F.lit(width_micros)).cast("long")


def seconds_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))
