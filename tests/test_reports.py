"""Distribution and log-health reports against plain-Python versions."""

import math
from collections import Counter, defaultdict

from sensorlake.operators import quality as ql
from sensorlake.operators import readings as rd
from sensorlake.operators import timeseries as ts


def _finite(rows, key):
    out = defaultdict(list)
    for r in rows:
        if r[key] is not None and r["value"] is not None and math.isfinite(r["value"]):
            out[r[key]].append(r)
    return out


def test_histogram(spark, odd_log, odd_readings_py):
    got = {(r.sensor_type, r.bin): r.n for r in ts.value_histogram(rd.decode_readings(odd_log)).collect()}
    want = Counter()
    for fam, rows in _finite(odd_readings_py, "sensor_type").items():
        vals = [r["value"] for r in rows]
        lo, hi = min(vals), max(vals)
        w = (hi - lo) / 20
        for v in vals:
            b = 0 if hi == lo else (19 if v == hi else min(int(math.floor((v - lo) / w)), 19))
            want[(fam, b)] += 1
    assert got == dict(want)


def test_outliers(spark, odd_log, odd_readings_py):
    got = {(r.topic, r.log_partition, r.log_offset): r.z for r in ts.value_outliers(rd.decode_readings(odd_log)).collect()}
    want = {}
    for i, rows in _finite(odd_readings_py, "id").items():
        vals = [r["value"] for r in rows]
        if len(vals) < 2:
            continue
        m = sum(vals) / len(vals)
        sd = math.sqrt(sum((v - m) ** 2 for v in vals) / (len(vals) - 1))
        if sd == 0:
            continue
        for r in rows:
            z = (r["value"] - m) / sd
            if abs(z) > 4:
                want[(r["topic"], r["log_partition"], r["log_offset"])] = z
    assert set(got) == set(want)
    for k in want:
        assert math.isclose(got[k], want[k], rel_tol=1e-6)


def test_quantiles_within_rank_error(spark, odd_log, odd_readings_py):
    fams = _finite(odd_readings_py, "sensor_type")
    for r in ts.family_quantiles(rd.decode_readings(odd_log)).collect():
        vals = sorted(x["value"] for x in fams[r.sensor_type])
        n = len(vals)
        assert r.n == n
        target = math.ceil(r.p * n)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.value]
        assert min(abs(k - target) for k in ranks) <= math.ceil(n / 10000)


def test_approx_distinct_within_bound(spark, odd_log, odd_readings_py):
    exact = defaultdict(set)
    for r in odd_readings_py:
        if r["id"] is not None and r["sensor_type"] is not None:
            exact[(r["sensor_type"], r["timestamp"].date() if r["timestamp"].tzinfo is None else
                   r["timestamp"].astimezone(__import__("datetime").timezone.utc).date())].add(r["id"])
    got = {(r.sensor_type, r.day): r.n_sensors for r in ts.distinct_sensors_daily(rd.decode_readings(odd_log)).collect()}
    assert set(got) == set(exact)
    for k, ids in exact.items():
        n = len(ids)
        assert abs(got[k] - n) <= max(0.15 * n, 2)


def test_duplicate_report(spark, odd_log, odd_readings_py):
    rows = odd_log.collect()
    by_pos = defaultdict(list)
    for r in rows:
        by_pos[(r.topic, r.partition, r.offset)].append(r)
    ids = {(r["topic"], r["log_partition"], r["log_offset"]): r["id"] for r in odd_readings_py}
    want = defaultdict(lambda: [0, 0, 0, 0])
    first_offset = {}
    for pos in sorted(by_pos, key=lambda p: p[2]):
        r = by_pos[pos][0]
        sig = (r.topic, r.partition, r.timestamp, None if r.value is None else bytes(r.value))
        retry = sig in first_offset
        first_offset.setdefault(sig, pos[2])
        w = want[ids[pos]]
        w[0] += len(by_pos[pos])
        w[1] += 1
        w[2] += len(by_pos[pos]) - 1
        w[3] += 1 if retry else 0
    got = {r.id: [r.n_rows, r.n_positions, r.n_copies, r.n_retries] for r in ql.duplicate_report(odd_log).collect()}
    assert got == dict(want)
