"""Each job with a DuckDB statement returns the same rows as the statement,
on the odd tables (nulls, copies, repeated keys)."""

import datetime as dt
import math

import pytest

from sensorlake.plans import jobs, oracles

duckdb = pytest.importorskip("duckdb")

KEY_FREE_FLOAT = 1e-6


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _same_row(g, w):
    return len(g) == len(w) and all(_close(a, b) for a, b in zip(g, w))


def _rounded(v):
    if isinstance(v, float):
        return round(v, 3)
    if isinstance(v, tuple):
        return tuple(_rounded(x) for x in v)
    return v


def _sort_key(rec):
    return repr(tuple(_rounded(v) for v in rec))


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _mask(rec, cols):
    """With a NaN among a group's values the median depends on row order,
    so it is not compared; the NaN shows in the mean."""
    if "median_value" in cols and "avg_value" in cols and rec[cols.index("avg_value")] == "NaN":
        rec = list(rec)
        rec[cols.index("median_value")] = None
        rec = tuple(rec)
    return rec


def _mask_payload(rec, cols):
    """DuckDB cannot read bytes that are not UTF-8 as text; the job replaces
    the bad bytes.  Those payloads are compared as absent."""
    if "payload" in cols and rec[cols.index("reason")] == "unparsable":
        text = rec[cols.index("payload")]
        if text is None or "\ufffd" in text:
            rec = list(rec)
            rec[cols.index("payload")] = None
            rec = tuple(rec)
    return rec


def _rows_spark(df, cols):
    return sorted((_mask_payload(_mask(tuple(_norm(r[c]) for c in cols), cols), cols) for r in df.collect()),
                  key=_sort_key)


def _rows_duck(con, sql, cols):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    out = []
    for r in cur.fetchall():
        rec = dict(zip(names, r))
        out.append(_mask_payload(_mask(tuple(_norm(rec[c]) for c in cols), cols), cols))
    return sorted(out, key=_sort_key)


@pytest.fixture(scope="module")
def con(odd_dir):
    c = duckdb.connect()
    oracles.register_tables(c, odd_dir)
    return c


@pytest.mark.parametrize("name", oracles.names())
def test_job_equals_statement(spark, con, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    cols = df.columns
    got = _rows_spark(df, cols)
    want = _rows_duck(con, oracles.statement(name), cols)
    assert len(got) == len(want)
    mismatches = [(g, w) for g, w in zip(got, want) if not _same_row(g, w)]
    assert not mismatches, mismatches[:5]
