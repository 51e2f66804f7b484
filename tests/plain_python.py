"""Plain-Python statements of the reading rules, used to check the Spark jobs
on small inputs.  They favour clarity over speed."""

from __future__ import annotations

import json
import math
import struct

import pandas as pd


def f32(x: float) -> float:
    return struct.unpack("f", struct.pack("f", x))[0]


def decode_payload(raw: bytes | None) -> dict:
    out = {"id": None, "name": None, "sensor_type": None, "value": None, "object": False}
    if raw is None or len(raw) == 0:
        return out
    try:
        text = bytes(raw).decode("utf-8")
        obj = json.loads(text)
    except (UnicodeDecodeError, ValueError):
        return out
    if not isinstance(obj, dict):
        return out
    out["object"] = True
    for field in ("id", "name", "sensor_type"):
        v = obj.get(field)
        out[field] = v if v is None or isinstance(v, str) else json.dumps(v, separators=(",", ":"))
    v = obj.get("value")
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        out["value"] = f32(float(v))
    return out


def reason(raw, dec) -> str | None:
    if raw is None or len(raw) == 0:
        return "empty_payload"
    if not dec["object"]:
        return "unparsable"
    if dec["id"] is None:
        return "missing_id"
    if dec["sensor_type"] is None:
        return "missing_sensor_type"
    if dec["value"] is None:
        return "missing_value"
    return None


def decoded_frame(log: pd.DataFrame, distinct: bool = True) -> pd.DataFrame:
    if distinct:
        log = log.drop_duplicates(subset=["topic", "partition", "offset"])
    rows = []
    for r in log.itertuples(index=False):
        dec = decode_payload(r.value)
        rows.append(
            {
                "key": None if r.key is None else bytes(r.key).decode("utf-8", errors="replace"),
                "timestamp": r.timestamp,
                "id": dec["id"],
                "name": dec["name"],
                "sensor_type": dec["sensor_type"],
                "value": dec["value"],
                "topic": r.topic,
                "log_partition": r.partition,
                "log_offset": r.offset,
                "reason": reason(r.value, dec),
            }
        )
    return pd.DataFrame(rows)


def lower_median_rank(n: int) -> int:
    return math.ceil(n / 2)


def stats_of(values: list[float | None]) -> dict:
    vals = [v for v in values if v is not None]
    n = len(vals)
    if n == 0:
        return {"n_readings": 0, "avg_value": None, "min_value": None, "max_value": None, "sorted": []}
    has_nan = any(math.isnan(v) for v in vals)
    finite_sorted = sorted(v for v in vals if not math.isnan(v))
    ordered = finite_sorted + [math.nan] * (n - len(finite_sorted))
    return {
        "n_readings": n,
        "avg_value": math.nan if has_nan else sum(vals) / n,
        "min_value": ordered[0],
        "max_value": ordered[-1],
        "sorted": ordered,
    }


def same(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b
