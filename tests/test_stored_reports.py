"""Reports over stored tables and histories, against rows worked out by hand or a
plain refit.  All readings, names and configs are made up for the tests."""

import datetime as dt
import json
import math

import numpy as np
import pandas as pd
import pytest

from sensorlake.operators.activity import downtime_by_day
from sensorlake.operators.backtest import backtest
from sensorlake.operators.registry import decode_announcements, with_names_at_time
from sensorlake.operators.rollup import bucket_date, daily_sketches, quantiles_from_sketches
from sensorlake.operators.routing import announcement_records, published_readings, reading_records, route_readings
from sensorlake.operators.stats import family_drilldown, in_range
from sensorlake.schemas import ENVELOPE
from sensorlake.sources.log import read_log, write_log
from sensorlake.sources.readings_table import append_new, read_readings

READING = ("key string, timestamp timestamp, id string, name string, sensor_type string, value float, topic string, "
           "log_partition int, log_offset long, reading_date date")
START = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)


def at(hours):
    return START + dt.timedelta(hours=hours)


def readings(spark, rows):
    """From ``(hours, id, family, value)``, one log position each."""
    full = [(None, at(h), i, "n", f, v, "r", 0, k, at(h).date()) for k, (h, i, f, v) in enumerate(rows)]
    return spark.createDataFrame(full, READING)


@pytest.fixture(autouse=True)
def utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_downtime_is_split_at_midnight(spark):
    rows = readings(spark, [(1, "a", "T", 1.0), (1.5, "a", "T", None), (22, "a", "T", 1.0), (50, "a", "T", 1.0), (5, "b", "T", 1.0)])
    catalog = spark.createDataFrame([("hourly", "a", 3600.0), ("slow", "a", 86_400.0), ("b", "b", 1.0), ("none", "a", None), ("empty", "", 1.0)],
                                    "config_path string, id string, period_s double")
    got = {(r.config_path, r.day.day): r.downtime_seconds for r in downtime_by_day(catalog, rows).collect()}
    # due at 2:00, 2:30 and 23:00 by the hour; by the day only 22:00 of the second day passes
    assert got == {("hourly", 3): (22 - 2.5 + 1) * 3600, ("hourly", 4): 86_400.0, ("hourly", 5): 7200.0, ("slow", 4): 7200.0, ("slow", 5): 7200.0}


def test_names_follow_the_time_of_the_reading(spark):
    def said(offset, hours, name, sensor="a"):
        return (None, json.dumps({"id": sensor, "name": name}).encode(), "s", 0, offset, at(hours), 0)

    # offset 1 is late: by its time offset 2 was already known
    log = spark.createDataFrame([said(0, 2, "first"), said(2, 10, "second"), said(1, 20, "late"), said(3, 60, None), said(4, 80, ""), said(5, 0, "x", "c")], ENVELOPE)
    rows = readings(spark, [(h, "a", "T", 1.0) for h in (1, 2, 9, 10, 30, 59, 60, 81)] + [(5, None, "T", 1.0), (5, "b", "T", 1.0)])
    got = {r.log_offset: (r.label, r.announced_at and r.announced_at.astimezone(dt.timezone.utc)) for r in with_names_at_time(rows, decode_announcements(log)).collect()}
    names = [("a", None), ("first", 2), ("first", 2), ("second", 10), ("second", 10), ("second", 10), ("a", 60), ("", 80), (None, None), ("b", None)]
    assert got == {i: (name, None if h is None else at(h)) for i, (name, h) in enumerate(names)}


def test_drilldown_reads_the_dates_of_the_range(spark, tmp_path):
    rows = [(13, "a", "T", 1.0), (14, "a", "T", 5.0), (15, "a", "T", 9.0), (16, "b", "T", None), (17, None, "T", 7.0), (18, "a", "H", 2.0),
            (12, "a", "T", 100.0), (36, "b", "H", 4.0), (37, "b", "H", 100.0), (13, "c", None, 1.0), (90, "a", "T", 3.0)]
    append_new(readings(spark, rows), f"{tmp_path}/t")
    stored = read_readings(spark, f"{tmp_path}/t")
    got = {(r.level, r.sensor_type, r.id): (r.n_readings, r.avg_value, r.median_value, r.min_value, r.max_value) for r in family_drilldown(stored, at(12), at(36)).collect()}
    assert got == {
        ("family", "T", None): (4, 5.5, 5.0, 1.0, 9.0), ("sensor", "T", "a"): (3, 5.0, 5.0, 1.0, 9.0), ("sensor", "T", "b"): (0, None, None, None, None),
        ("family", "H", None): (2, 3.0, 2.0, 2.0, 4.0), ("sensor", "H", "a"): (1, 2.0, 2.0, 2.0, 2.0), ("sensor", "H", "b"): (1, 4.0, 4.0, 4.0, 4.0),
    }
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")  # long column numbers would cut the filters short
    plan = in_range(stored, at(12), at(36))._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    filters = plan[plan.index("PartitionFilters") : plan.index("PushedFilters")]
    assert "reading_date" in filters and "2025-03-03" in filters and "2025-03-04" in filters


def test_quantiles_of_merged_days(spark):
    rng = np.random.default_rng(7)
    values = np.round(rng.lognormal(0, 2, 40_000), 2).astype(np.float32)
    hours = rng.integers(1, 97, len(values))
    rows = [(int(h), "a", "T", float(v)) for h, v in zip(hours, values)] + [(5, "a", "T", math.nan), (5, "a", "H", 3.0), (100, "a", "L", 3.0)]
    sketches = bucket_date(daily_sketches(readings(spark, rows)))
    asked = (0.05, 0.25, 0.5, 0.75, 0.95)
    got = {(r.sensor_type, r.p): r for r in quantiles_from_sketches(sketches, at(0), at(72), asked).collect()}
    own = np.sort(values[hours <= 72])
    assert len(got) == 10 and got["H", 0.5].value == 3.0
    for p in asked:
        rank = math.ceil(p * len(own))
        low, high = np.searchsorted(own, np.float32(got["T", p].value), "left") + 1, np.searchsorted(own, np.float32(got["T", p].value), "right")
        assert got["T", p].n == len(own) and low <= high and low - len(own) / 100 <= rank <= high + len(own) / 100


def test_records_reach_their_sensors_topics(spark, tmp_path):
    rows = readings(spark, [(1, "a", "T", 1.5), (2, "b", "T", 2.0), (3, "c", "T", 3.0), (4, "A", "T", 4.0)])
    catalog = spark.createDataFrame([("a", "x", "ann1", "one"), ("a", "y", "", "two"), ("a", "z", "ann2", "one"), ("b", "", "ann1", "")],
                                    "id string, name string, topic string, data_topic string")
    routed = route_readings(rows, catalog)
    write_log(reading_records(routed).unionByName(announcement_records(catalog)), str(tmp_path / "log"))
    got = published_readings(spark.read.parquet(str(tmp_path / "log"))).collect()
    assert {(r.source_topic, r.log_partition, r.log_offset, r.topic) for r in got} == {("r", 0, 0, "one"), ("r", 0, 0, "two")} and len(got) == 2
    assert json.loads(got[0].value) == {"id": "a", "name": "n", "value": 1.5, "sensor_type": "T"} and got[0].key == b"a"
    announced = [(r.topic, json.loads(r.value)["name"]) for r in read_log(spark, str(tmp_path / "log")).collect() if r.topic.startswith("ann")]
    assert sorted(announced) == [("ann1", ""), ("ann1", "x"), ("ann2", "z")]
    assert {r.id for r in routed.where("target IS NULL").collect()} == {"b", "c", "A"}


def test_backtest_equals_a_refit_each_day(spark):
    rng = np.random.default_rng(3)
    n = 900
    frame = pd.DataFrame({"sensor_type": rng.choice(["T", "H", "P"], n, p=[0.6, 0.3, 0.1]), "hours": rng.integers(1, 145, n), "prev_value": rng.normal(50, 9, n).astype(np.float32)})
    frame["prev3_mean"] = frame.prev_value + rng.normal(0, 2, n)
    frame["hour_of_day"] = frame.hours % 24
    frame["value"] = (frame.prev_value * 0.7 + frame.sensor_type.map({"T": 1, "H": 30, "P": -8}) + 0.2 * frame.hour_of_day + rng.normal(0, 1, n)).astype(np.float32)
    late = frame.hours.gt(100)
    frame.loc[late & (frame.sensor_type == "P"), "sensor_type"] = "new"
    frame["day"] = (frame.hours + 23) // 24
    features = spark.createDataFrame(frame.assign(timestamp=[at(int(h)) for h in frame.hours]))
    got = {r.bucket_end.astimezone(dt.timezone.utc): r for r in backtest(features, at(48)).collect()}
    assert sorted(got) == [at(24 * d) for d in range(2, 7)]
    for day in range(2, 7):
        past, now = frame[frame.day < day], frame[frame.day == day]
        now = now[now.sensor_type.isin(past.sensor_type)]
        design = lambda f: np.column_stack([f[["prev_value", "prev3_mean", "hour_of_day"]].to_numpy(float), *(f.sensor_type == k for k in sorted(set(past.sensor_type)))])
        weights = np.linalg.lstsq(design(past), past.value.to_numpy(float), rcond=None)[0]
        errors = now.value - design(now) @ weights
        row = got[at(24 * day)]
        assert (row.n_train, row.n_test) == (len(past), len(now))
        assert row.rmse == pytest.approx(np.sqrt((errors**2).mean()), rel=1e-6)
        assert row.baseline_rmse == pytest.approx(np.sqrt(((now.value.astype(float) - now.prev_value) ** 2).mean()), rel=1e-6)
