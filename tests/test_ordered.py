"""Ordered computations (silences, sessions, late records, offset gaps,
rolling means, history features) against plain-Python versions."""

import datetime as dt
import math
from collections import defaultdict

from sensorlake.operators import activity as act
from sensorlake.operators import features as fe
from sensorlake.operators import quality as ql
from sensorlake.operators import readings as rd
from sensorlake.operators import timeseries as ts
from sensorlake.operators.sequence import offset_chunk, previous_values
from tests.plain_python import same

UTC = dt.timezone.utc


def _utc(t):
    return t.replace(tzinfo=UTC) if t.tzinfo is None else t.astimezone(UTC)


def _by_id(rows):
    groups = defaultdict(list)
    for r in rows:
        if r["id"] is not None:
            groups[r["id"]].append(r)
    for g in groups.values():
        g.sort(key=lambda r: (_utc(r["timestamp"]), r["log_partition"], r["log_offset"]))
    return groups


def test_reading_gaps(spark, odd_log, odd_readings_py):
    got = sorted((r.id, _utc(r.gap_start), _utc(r.gap_end)) for r in act.reading_gaps(rd.readings(odd_log)).collect())
    want = []
    for i, g in _by_id(odd_readings_py).items():
        for a, b in zip(g, g[1:]):
            if (_utc(b["timestamp"]) - _utc(a["timestamp"])).total_seconds() > 6 * 3600:
                want.append((i, _utc(a["timestamp"]), _utc(b["timestamp"])))
    assert got == sorted(want)


def test_sessions(spark, odd_log, odd_readings_py):
    got = sorted((r.id, _utc(r.session_start), _utc(r.session_end), r.n_records)
                 for r in act.activity_sessions(rd.readings(odd_log)).collect())
    want = []
    for i, g in _by_id(odd_readings_py).items():
        start = prev = None
        n = 0
        for r in g:
            t = _utc(r["timestamp"])
            if prev is None or (t - prev).total_seconds() > 600:
                if start is not None:
                    want.append((i, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        want.append((i, start, prev, n))
    assert got == sorted(want)


def test_late_records_with_small_blocks(spark, odd_log, odd_readings_py):
    got = {(r.topic, r.partition, r.offset): r.lateness_seconds for r in ql.late_records(odd_log, block=50).collect()}
    parts = defaultdict(list)
    for r in odd_readings_py:
        parts[(r["topic"], r["log_partition"])].append(r)
    want = {}
    for (topic, part), rows in parts.items():
        rows.sort(key=lambda r: r["log_offset"])
        latest = None
        for r in rows:
            t = _utc(r["timestamp"])
            if latest is not None and latest > t:
                want[(topic, part, r["log_offset"])] = (latest - t).total_seconds()
            latest = t if latest is None else max(latest, t)
    assert set(got) == set(want)
    for k, v in want.items():
        assert math.isclose(got[k], v, abs_tol=1e-6)


def test_offset_gaps_with_small_blocks(spark, odd_log, odd_readings_py):
    got = sorted(tuple(r) for r in ql.offset_gaps(odd_log, block=37).collect())
    parts = defaultdict(set)
    for r in odd_readings_py:
        parts[(r["topic"], r["log_partition"])].add(r["log_offset"])
    want = []
    for (topic, part), offs in parts.items():
        s = sorted(offs)
        for a, b in zip(s, s[1:]):
            if b - a > 1:
                want.append((topic, part, a + 1, b - 1, b - a - 1))
    assert got == sorted(want)


def test_previous_values_equal_unchunked_lag(spark):
    rows = [("a", t, float(t)) for t in [1, 2, 3, 7, 8, 20, 21, 22, 23, 40]] + [("b", 5, 1.0), ("b", 30, None)]
    df = spark.createDataFrame(rows, "k string, t long, v double")
    got = previous_values(df, ["k"], ["t"], offset_chunk("t", 5), "v", k=3).collect()
    by = defaultdict(list)
    for k, t, v in rows:
        by[k].append((t, v))
    for r in got:
        seq = sorted(by[r.k])
        idx = [t for t, _ in seq].index(r.t)
        for i in range(1, 4):
            want = seq[idx - i][1] if idx - i >= 0 else None
            assert same(want, r[f"prev_{i}"]), (r, i)


def test_rolling_mean(spark, odd_log, odd_readings_py):
    got = {(r.topic, r.log_partition, r.log_offset): r for r in ts.rolling_mean(rd.readings(odd_log)).collect()}
    groups = _by_id(odd_readings_py)
    n_checked = 0
    for i, g in groups.items():
        for r in g:
            t = _utc(r["timestamp"])
            vals = [x["value"] for x in g
                    if x["value"] is not None and math.isfinite(x["value"])
                    and t - dt.timedelta(hours=1) < _utc(x["timestamp"]) <= t]
            row = got[(r["topic"], r["log_partition"], r["log_offset"])]
            assert row.rolling_count == len(vals)
            if vals:
                assert math.isclose(row.rolling_mean, sum(vals) / len(vals), rel_tol=1e-9)
            else:
                assert row.rolling_mean is None
            n_checked += 1
    assert n_checked == len(got)


def test_reading_features(spark, odd_log, odd_readings_py):
    got = {(r.topic, r.log_partition, r.log_offset): r for r in fe.reading_features(rd.readings(odd_log)).collect()}
    usable = [r for r in odd_readings_py if r["id"] is not None and r["sensor_type"] is not None
              and r["value"] is not None and math.isfinite(r["value"])]
    want = {}
    for i, g in _by_id(usable).items():
        for j in range(1, len(g)):
            prev = [g[j - k]["value"] for k in (1, 2, 3) if j - k >= 0]
            want[(g[j]["topic"], g[j]["log_partition"], g[j]["log_offset"])] = (
                prev[0], sum(prev) / len(prev), _utc(g[j]["timestamp"]).hour)
    assert set(got) == set(want)
    for k, (p1, p3, h) in want.items():
        r = got[k]
        assert same(p1, r.prev_value) and math.isclose(r.prev3_mean, p3, rel_tol=1e-9) and r.hour_of_day == h


def test_hourly_buckets_add_up_and_are_end_inclusive(spark):
    from sensorlake.schemas import READING_COLUMNS

    base = dt.datetime(2025, 3, 3, 10, tzinfo=UTC)
    rows = [(None, base, "s", None, "T", 1.0, "t", 0, 0, base.date()),
            (None, base + dt.timedelta(microseconds=1), "s", None, "T", 2.0, "t", 0, 1, base.date())]
    df = spark.createDataFrame(rows, "key string, timestamp timestamp, id string, name string, sensor_type string, "
                                     "value float, topic string, log_partition int, log_offset long, "
                                     "reading_date date").select(*READING_COLUMNS)
    out = sorted(ts.hourly_sensor_stats(df).collect(), key=lambda r: r.bucket_end)
    assert [_utc(r.bucket_end) for r in out] == [base, base + dt.timedelta(hours=1)]
    assert [r.n_readings for r in out] == [1, 1]


def test_ordered_windows_are_partitioned_by_key_and_chunk(spark, odd_log):
    """The readings are exchanged by (sensor, day), so a heavy sensor spreads
    over many partitions; only the small per-chunk carry table is exchanged
    by sensor alone."""
    for df in (act.reading_gaps(rd.decode_readings(odd_log)), fe.reading_features(rd.decode_readings(odd_log))):
        plan = df._jdf.queryExecution().executedPlan().toString()
        by_key_and_chunk = [ln for ln in plan.splitlines()
                            if "Exchange hashpartitioning(id#" in ln and "_chunk" in ln]
        assert by_key_and_chunk
