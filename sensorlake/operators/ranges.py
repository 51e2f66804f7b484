"""Statistics of many time ranges at once, also as of an earlier moment.

The readings of a target are divided into blocks of neighbouring values.  A block
counts the readings of every range in one pass, so the running counts over a
target's blocks tell which of them holds a wanted rank, and only that block is
searched.  No range is ever joined with its single readings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.session import materialize

BAND_BITS = 16
"""Values whose binary exponents share a band are summed as whole numbers."""
FLOAT_BITS = 24
OPEN_PAIRS = 4_000_000
"""Most pairs of a range and a reading unknown to it that a task holds at once."""
TOTALS = "query long, block int, matched long, n long, total double"
CHOSEN = "query long, stat string, value float"


def range_stats(queries: DataFrame, readings: DataFrame) -> DataFrame:
    """``matched`` readings and the five statistics of each query that has any.

    ``queries`` hold ``query`` (unique), ``key``, ``begin``, ``end`` and ``known``;
    ``readings`` hold ``key``, ``time``, ``arrived`` (never before ``time``) and
    ``value``.  Times are microseconds.  A reading matches when
    ``begin < time <= end`` and ``arrived <= known``."""
    blocks = _value_blocks(readings)
    asked = queries.join(blocks.select("key", "block").distinct(), "key")
    totals = materialize(_per_block(asked, blocks, _totals, TOTALS), "range-totals")
    stats = totals.groupBy("query").agg(
        F.sum("matched").alias("matched"), F.sum("n").alias("n_readings"), F.sum("total").alias("_sum")).where("matched > 0")

    lower = Window.partitionBy("query").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counted = totals.where("n > 0").select(
        "query", "block", "n", F.coalesce(F.sum("n").over(lower), F.lit(0)).alias("_before"),
        F.sum("n").over(Window.partitionBy("query")).alias("_all"))
    ranks = F.expr("map('min_value', 0L, 'median_value', (_all - 1) div 2, 'max_value', _all - 1)")
    wanted = counted.select("query", "block", "n", "_before", F.explode(ranks).alias("stat", "_rank")).withColumn(
        "rank", F.col("_rank") - F.col("_before")).where("rank >= 0 AND rank < n").select("query", "block", "stat", "rank")
    chosen = _per_block(queries.join(wanted, "query"), blocks, _choose, CHOSEN)
    values = chosen.groupBy("query").agg(*[
        F.max(F.when(F.col("stat") == c, F.col("value"))).alias(c) for c in ("median_value", "min_value", "max_value")])
    return stats.join(values, "query", "left").select(
        "query", "matched", "n_readings", F.when(F.col("n_readings") > 0, F.col("_sum") / F.col("n_readings")).alias("avg_value"),
        "median_value", "min_value", "max_value")


def _value_blocks(readings: DataFrame) -> DataFrame:
    """The stored readings with their ``block``: higher blocks of a key hold higher
    values, and readings without a value have negative ones."""
    ranged = readings.repartitionByRange("key", "value", "time")
    number = F.spark_partition_id()
    return materialize(ranged.withColumn("block", F.when(F.col("value").isNull(), -1 - number).otherwise(number)), "value-blocks")


def _per_block(asked: DataFrame, blocks: DataFrame, answer, schema: str) -> DataFrame:
    def answers(asked: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("time") if asked.num_rows else rows.slice(0, 0)
        time, arrived, value = (rows[c].to_numpy() for c in ("time", "arrived", "value"))
        queries = {c: asked[c].to_numpy() for c in asked.column_names}
        late = arrived > time
        parts = [answer(part, value, *_positions(part, time, arrived)) for part in _parts(queries, time[late], arrived[late])]
        return pa.concat_tables([pa.table(part) for part in parts])

    asked = asked.toDF(*asked.columns)  # columns of its own, not those of the blocks it was joined with
    return asked.groupBy("key", "block").cogroup(blocks.groupBy("key", "block")).applyInArrow(answers, schema)


def _parts(queries: dict, time: np.ndarray, arrived: np.ndarray) -> Iterator[dict]:
    """The queries, divided until few enough late readings were on their way at their ``known``."""
    known = np.sort(queries["known"])
    pairs = (np.searchsorted(known, arrived) - np.searchsorted(known, time)).sum()
    if pairs <= OPEN_PAIRS or len(known) < 2:
        yield queries
        return
    half = len(known) // 2
    for part in (slice(None, half), slice(half, None)):
        yield from _parts({c: x[part] for c, x in queries.items()}, time, arrived)


def _positions(queries: dict, time: np.ndarray, arrived: np.ndarray) -> tuple[np.ndarray, ...]:
    """Where each query's readings begin and end in order of time, and which among
    them had not arrived: pairs of a query and a position."""
    known = queries["known"]
    lo = np.searchsorted(time, queries["begin"], "right")
    hi = np.maximum(lo, np.searchsorted(time, np.minimum(queries["end"], known), "right"))
    late = np.flatnonzero(arrived > time)
    order = np.argsort(known)
    first, last = (np.searchsorted(known[order], x[late]) for x in (time, arrived))
    n = last - first
    at = np.repeat(late, n)
    query = order[np.arange(len(at)) + np.repeat(first - np.cumsum(n) + n, n)]
    inside = (lo[query] <= at) & (at < hi[query])
    return lo, hi, query[inside], at[inside]


def _summed(units: np.ndarray, lo: np.ndarray, hi: np.ndarray, query: np.ndarray, at: np.ndarray) -> np.ndarray:
    upto = np.concatenate([[0], np.cumsum(units)])
    out = upto[hi] - upto[lo]
    np.subtract.at(out, query, units[at])
    return out


def _totals(queries: dict, value: np.ndarray, *places: np.ndarray) -> dict:
    """Number and sum of each query's readings in the block.

    Differences of running sums are exact in whole numbers only, so values are
    summed as such, band by band: a huge value leaves the sums of others alone."""
    matched = _summed(np.ones(len(value), "int64"), *places)
    total = np.zeros(len(matched))
    missing = (queries["block"] < 0).any()
    if not missing:
        value = value.astype("float64")
        finite = np.isfinite(value)
        band = np.frexp(np.where(finite, value, 0))[1] // BAND_BITS
        for b in np.unique(band[finite]):
            shift = int(FLOAT_BITS - BAND_BITS * b)
            units = np.ldexp(np.where(finite & (band == b), value, 0), shift).astype("int64")
            total += np.ldexp(_summed(units, *places).astype("float64"), -shift)
        for special in np.unique(value[~finite]):
            same = np.isnan(value) if np.isnan(special) else value == special
            total[_summed(same.astype("int64"), *places) > 0] += special
    return {"query": queries["query"], "block": queries["block"], "matched": matched,
            "n": np.zeros_like(matched) if missing else matched, "total": total}


def _choose(queries: dict, value: np.ndarray, lo: np.ndarray, hi: np.ndarray, query: np.ndarray, at: np.ndarray) -> dict:
    """The value at each query's ``rank``, from 0, among its readings in the block.

    The bits of its place in the order of values are found one by one, from the
    highest: readings with a 0 there come first, each half in order of time."""
    by_value = np.argsort(value, kind="stable")
    place = np.empty(len(value), "int64")
    place[by_value] = np.arange(len(value))
    rank, found, open_place = queries["rank"], np.zeros(len(lo), "int64"), place[at]
    for bit in reversed(range(len(value).bit_length())):
        upper = (place >> bit) & 1 == 1
        below = np.concatenate([[0], np.cumsum(~upper)])
        a, b = below[lo], below[hi]
        open_upper = (open_place >> bit) & 1 == 1
        n = b - a - np.bincount(query[~open_upper], minlength=len(lo))
        up = rank >= n
        rank = np.where(up, rank - n, rank)
        lo, hi = np.where(up, below[-1] + lo - a, a), np.where(up, below[-1] + hi - b, b)
        found |= up.astype("int64") << bit
        place = np.concatenate([place[~upper], place[upper]])
        same = open_upper == up[query]
        query, open_place = query[same], open_place[same]
    return {"query": queries["query"], "stat": pa.array(queries["stat"], "string"), "value": value[by_value[found]] + np.float32(0)}
