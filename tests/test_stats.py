import datetime as dt
import math
from collections import defaultdict

import pytest

from sensorlake.operators import readings as rd
from sensorlake.operators import stats as st
from tests.plain_python import same, stats_of

UTC = dt.timezone.utc


def _utc(ts):
    return ts.replace(tzinfo=UTC) if ts.tzinfo is None else ts.astimezone(UTC)


def _expected(rows, key, lo, hi):
    groups = defaultdict(list)
    for r in rows:
        t = _utc(r["timestamp"])
        if r[key] is not None and lo < t <= hi:
            groups[r[key]].append(r["value"])
    return {k: stats_of(v) for k, v in groups.items()}


def _check_median(exp, got_median):
    n = exp["n_readings"]
    if n == 0:
        assert got_median is None
        return
    if any(math.isnan(v) for v in exp["sorted"]):
        return
    want_rank = math.ceil(n / 2)
    err = math.ceil(n / 10000)
    ranks = [i + 1 for i, v in enumerate(exp["sorted"]) if v == got_median]
    assert ranks, got_median
    assert min(abs(r - want_rank) for r in ranks) <= err


@pytest.mark.parametrize("scope,key", [("sensor", "id"), ("family", "sensor_type")])
def test_all_group_stats_match_plain_python(spark, odd_log, odd_readings_py, scope, key):
    lo, hi = dt.datetime(2025, 3, 1, tzinfo=UTC), dt.datetime(2025, 4, 1, tzinfo=UTC)
    got = {r[key]: r for r in st.reading_stats(rd.decode_readings(odd_log), scope, None, lo, hi).collect()}
    want = _expected(odd_readings_py, key, lo, hi)
    assert set(got) == set(want)
    for k, exp in want.items():
        g = got[k]
        assert g.n_readings == exp["n_readings"], k
        for col in ("min_value", "max_value"):
            assert same(exp[col], g[col]), (k, col)
        assert same(exp["avg_value"], g.avg_value, rel=1e-9), k
        _check_median(exp, g.median_value)


def test_exact_median_is_the_lower_median(spark, odd_log, odd_readings_py):
    lo, hi = dt.datetime(2025, 3, 1, tzinfo=UTC), dt.datetime(2025, 4, 1, tzinfo=UTC)
    got = {r.sensor_type: r for r in st.exact_median_stats(rd.decode_readings(odd_log), "family", lo, hi).collect()}
    want = _expected(odd_readings_py, "sensor_type", lo, hi)
    for k, exp in want.items():
        if exp["n_readings"] == 0:
            assert got[k].median_value is None
        else:
            assert same(exp["sorted"][math.ceil(exp["n_readings"] / 2) - 1], got[k].median_value), k


def _edge_log(spark):
    """The hand-written readings log of the boundary cases (made up for the test)."""
    base = dt.datetime(2024, 1, 1, 10, 0, tzinfo=UTC)
    ms = dt.timedelta(milliseconds=1)
    rows = [
        (0, base, '{"id":"t1","sensor_type":"Temperature","value":100.0}'),
        (1, base + ms, '{"id":"t1","sensor_type":"Temperature","value":-4.5}'),
        (2, base + dt.timedelta(minutes=20), '{"id":"t1","sensor_type":"Temperature","value":2}'),
        (3, base + dt.timedelta(minutes=30), '{"id":"t1","sensor_type":"Temperature","value":null}'),
        (4, base + dt.timedelta(minutes=35), '{"id":"t1","sensor_type":"Temperature","value":"1.5"}'),
        (5, base + dt.timedelta(minutes=40),
         '{"id":"t1","sensor_type":"Temperature","value":3.5,"timestamp":"1999-01-01"}'),
        (6, base + dt.timedelta(hours=1), '{"id":"t1","sensor_type":"Temperature","value":9.0}'),
        (7, base + dt.timedelta(hours=1) + ms, '{"id":"t1","sensor_type":"Temperature","value":200.0}'),
        (8, base + dt.timedelta(minutes=10), '{"id":"d1","sensor_type":"Distance","value":10.0}'),
        (9, base + dt.timedelta(minutes=10), '{"id":"d1","sensor_type":"Distance","value":10.0}'),
        (10, base + dt.timedelta(minutes=15), '{"id":"h1","sensor_type":"Distance","value":70.0}'),
        (11, base + dt.timedelta(minutes=15), '{"id":"n1","sensor_type":"Temperature"}'),
        (12, base + dt.timedelta(minutes=15), "not json"),
        (13, base + dt.timedelta(minutes=15), None),
        (14, base + dt.timedelta(minutes=15), '{"id":"f1","sensor_type":"Unlisted","value":21.123}'),
        (15, base + dt.timedelta(minutes=15), '{"id":"o\'k","sensor_type":"Odd","value":1.0}'),
        (16, base + dt.timedelta(minutes=15), '{"id":"x1","sensor_type":"Odd","value":NaN}'),
    ]
    data = [(b"k", None if v is None else v.encode(), "readings", 0, o, t, 0) for o, t, v in rows]
    from sensorlake.schemas import ENVELOPE

    return spark.createDataFrame(data, ENVELOPE)


START, END = "2024-01-01 10:00:00", "2024-01-01 11:00:00"


@pytest.mark.parametrize(
    "scope,target,expected",
    [
        ("sensor", "t1", (4, 2.5, 2.0, -4.5, 9.0)),
        ("sensor", "d1", (2, 10.0, 10.0, 10.0, 10.0)),
        ("sensor", "n1", (0, None, None, None, None)),
        ("sensor", "o'k", (1, 1.0, 1.0, 1.0, 1.0)),
        ("family", "Temperature", (4, 2.5, 2.0, -4.5, 9.0)),
        ("family", "Distance", (3, 30.0, 10.0, 10.0, 70.0)),
    ],
)
def test_boundary_cases(spark, scope, target, expected):
    out = st.reading_stats(rd.decode_readings(_edge_log(spark)), scope, target, START, END).collect()
    assert len(out) == 1
    row = out[0]
    got = (row.n_readings, row.avg_value, row.median_value, row.min_value, row.max_value)
    for g, w in zip(got, expected):
        assert same(w, g)


def test_float_width_and_nan(spark):
    log = rd.decode_readings(_edge_log(spark))
    f1 = st.reading_stats(log, "family", "Unlisted", START, END).first()
    assert f1.avg_value == pytest.approx(21.12299919128418, abs=1e-12)
    odd = st.reading_stats(log, "family", "Odd", START, END).first()
    assert odd.n_readings == 2 and math.isnan(odd.avg_value) and math.isnan(odd.max_value) and odd.min_value == 1.0


@pytest.mark.parametrize("scope,target", [("sensor", "k"), ("sensor", "x' OR '1'='1"), ("family", "distance")])
def test_no_match_gives_no_row(spark, scope, target):
    assert st.reading_stats(rd.decode_readings(_edge_log(spark)), scope, target, START, END).count() == 0


def test_empty_or_reversed_range_gives_no_row(spark):
    log = rd.decode_readings(_edge_log(spark))
    assert st.reading_stats(log, "sensor", "t1", END, START).count() == 0
    assert st.reading_stats(log, "sensor", "t1", START, START).count() == 0


def test_bad_scope_and_bound_raise(spark):
    log = rd.decode_readings(_edge_log(spark))
    with pytest.raises(ValueError):
        st.reading_stats(log, "fleet", "t1", START, END)
    with pytest.raises(ValueError):
        st.reading_stats(log, "sensor", "t1", "soon", END)


def test_adjacent_ranges_add_up(spark, odd_log):
    log = rd.decode_readings(odd_log)
    a = st.reading_stats(log, "family", None, "2025-03-01", "2025-03-15 12:00:00").collect()
    b = st.reading_stats(log, "family", None, "2025-03-15 12:00:00", "2025-04-01").collect()
    whole = st.reading_stats(log, "family", None, "2025-03-01", "2025-04-01").collect()
    parts = defaultdict(int)
    for r in a + b:
        parts[r.sensor_type] += r.n_readings
    assert parts == {r.sensor_type: r.n_readings for r in whole}


def test_trailing_window_is_capped_at_seven_days():
    start, end = st.trailing_window("2025-03-31 00:00:00.750", dt.timedelta(hours=240))
    assert end == dt.datetime(2025, 3, 31, tzinfo=UTC)
    assert end - start == dt.timedelta(days=7)


def test_statistics_plan_has_no_python_and_pushes_time_filter(spark, odd_log):
    log = rd.decode_readings(odd_log)
    for median in ("approx", "exact"):
        df = st.reading_stats(log, "family", "Temperature", "2025-03-10", "2025-03-17", median=median)
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "ArrowEval" not in plan and "BatchEvalPython" not in plan
    approx = st.reading_stats(log, "family", "Temperature", "2025-03-10", "2025-03-17", median="approx")
    assert "GreaterThan(timestamp" in approx._jdf.queryExecution().executedPlan().toString()


def test_default_median_is_exact_for_large_groups(spark):
    values = [((i * 7919) % 30011) / 8 for i in range(30_000)]
    rows = spark.createDataFrame([("a", v) for v in values], "id string, value float").repartition(7)
    found = st.grouped_stats(rows, ["id"]).first()
    assert found.median_value == sorted(values)[(len(values) - 1) // 2]


def test_methods_agree_on_all_but_the_median(spark, odd_log):
    log = rd.decode_readings(odd_log)
    exact = {r.sensor_type: r for r in st.reading_stats(log, "family", None, "2025-03-01", "2025-04-01").collect()}
    approx = {r.sensor_type: r for r in
              st.reading_stats(log, "family", None, "2025-03-01", "2025-04-01", median="approx").collect()}
    assert exact.keys() == approx.keys()
    for k in exact:
        assert exact[k].n_readings == approx[k].n_readings
        assert same(exact[k].min_value, approx[k].min_value) and same(exact[k].max_value, approx[k].max_value)
        assert same(exact[k].avg_value, approx[k].avg_value, rel=1e-9)
