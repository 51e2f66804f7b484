"""The audit of stored readings against rows worked out by hand."""

import datetime as dt

from sensorlake.operators.quality import audit_dates

SCHEMA = ("key string, timestamp timestamp, id string, name string, sensor_type string, value float, "
          "topic string, log_partition int, log_offset long, reading_date date")
NAN = float("nan")


def row(offset, day, value, stored_day=None):
    time = dt.datetime(2025, 3, day, 12, tzinfo=dt.timezone.utc)
    return (None, time, "a", None, "T", value, "r", 0, offset, dt.date(2025, 3, stored_day or day))


def test_audit(spark):
    log = [row(0, 1, None), row(1, 1, NAN), row(2, 2, 1.0), row(3, 2, 2.0), row(4, 3, 1.0), row(5, 3, None), row(6, 4, 1.0)]
    stored = [
        row(0, 1, None), row(1, 1, NAN),  # day 1 agrees
        row(2, 2, 1.0), row(2, 2, 1.0), row(2, 2, 9.0), row(9, 2, 5.0),  # two rows too many, one of them changed; 9 unknown; 3 missing
        row(4, 3, None), row(5, 3, 0.0),  # both changed
        row(6, 4, 1.0, stored_day=5),  # under the wrong date
    ]
    found = audit_dates(spark.createDataFrame(stored, SCHEMA), spark.createDataFrame(log, SCHEMA)).collect()
    assert sorted((r.reading_date.day, r.n_missing, r.n_surplus, r.n_changed) for r in found) == [
        (2, 1, 3, 1), (3, 0, 0, 2), (4, 1, 0, 0), (5, 0, 1, 0)]


def test_nothing_stored_or_logged(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert audit_dates(none, none).collect() == []
