"""The refreshed tables equal those of a single run, whatever was broken off."""

import datetime as dt
import json

import pytest

from sensorlake.schemas import ENVELOPE
from sensorlake.sources.log import read_log_stream
from sensorlake.sources.readings_table import read_readings
from sensorlake.streaming.refresh import labelled_rollup, refresh_tables

DAY = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)


def reading(offset, hours, value, sensor="a"):
    payload = {"id": sensor, "name": "n", "value": value, "sensor_type": "T"}
    return (None, json.dumps(payload).encode(), "r", 0, offset, DAY + dt.timedelta(hours=hours), 0)


def announcement(offset, sensor, name):
    return (None, json.dumps({"id": sensor, "name": name}).encode(), "s", 0, offset, DAY, 0)


# readings and names made up for the test: offset 1 is replayed, offset 4 is late
ARRIVALS = [
    ([reading(0, 1, 1.0), reading(1, 2, 3.0), reading(2, 30, 5.0, "b")], [announcement(0, "a", "first")]),
    ([reading(1, 2, 3.0), reading(3, 31, 7.0), reading(4, 3, 0.5)], [announcement(1, "a", "second"), announcement(2, "b", None)]),
]
END = [
    ("a", "second", DAY + dt.timedelta(days=1), 3, 4.5, 0.5, 3.0),
    ("a", "second", DAY + dt.timedelta(days=2), 1, 7.0, 7.0, 7.0),
    ("b", "b", DAY + dt.timedelta(days=2), 1, 5.0, 5.0, 5.0),
]


@pytest.mark.parametrize("broken_at", [None, "readings", "rollup", "registry"])
def test_two_arrivals(spark, tmp_path, broken_at):
    spark.conf.set("spark.sql.session.timeZone", "UTC")

    def refresh(on_step=lambda step: None):
        refresh_tables(read_log_stream(spark, f"{tmp_path}/r"), read_log_stream(spark, f"{tmp_path}/s"), f"{tmp_path}/t", on_step=on_step)

    def break_off(step):
        if step == broken_at:
            raise RuntimeError("broken off")

    for number, logs in enumerate(ARRIVALS):
        for name, rows in zip("rs", logs):
            spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.parquet(f"{tmp_path}/{name}/part={number}")
        if number and broken_at:
            with pytest.raises(Exception, match="broken off"):
                refresh(break_off)
        refresh()
    steps = []
    refresh(steps.append)  # nothing new
    assert steps == []
    got = sorted((r.id, r.label, r.bucket_end.astimezone(dt.timezone.utc), r.n_readings, r.sum_value, r.min_value, r.max_value)
                 for r in labelled_rollup(spark, f"{tmp_path}/t").collect())
    assert got == END
    assert sorted(r.log_offset for r in read_readings(spark, f"{tmp_path}/t/readings").collect()) == [0, 1, 2, 3, 4]
