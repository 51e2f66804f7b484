"""Ordered computations per key that stay parallel when one key is huge.

A window partitioned by sensor id, or by log partition, puts every row of a
key in one task; a sensor holding a third of all readings would then be one
task.  These helpers cut each key into chunks (a UTC day of record time, or a
block of offsets), run the window inside each (key, chunk) and carry what
crosses a chunk edge from a small table with one row per (key, chunk).  The
results equal those of the unchunked window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.time import MICROS_PER_DAY, floor_bucket_index

CHUNK = "_chunk"


def day_chunk(ts: str = "timestamp", width_micros: int = MICROS_PER_DAY) -> Column:
    """Chunk rows by UTC day (or another width) of a timestamp."""
    return floor_bucket_index(F.col(ts), width_micros)


def offset_chunk(offset: str = "offset", block: int = 1_000_000) -> Column:
    """Chunk rows of a log partition into blocks of offsets."""
    return F.floor(F.col(offset) / F.lit(block)).cast("long")


def with_chunk(df: DataFrame, chunk: Column) -> DataFrame:
    """Add the chunk column once; helpers given the same frame then share
    one partitioning by (key, chunk) instead of each shuffling again."""
    return df.withColumn(CHUNK, chunk)


def _chunked(df: DataFrame, chunk: Column | None) -> DataFrame:
    if chunk is None:
        if CHUNK not in df.columns:
            raise ValueError("pass a chunk expression or add one with with_chunk")
        return df
    return with_chunk(df, chunk)


def previous_values(df: DataFrame, keys: list[str], order: list[str], chunk: Column | None, value: str,
                    k: int = 1, prefix: str = "prev", keep_chunk: bool = False) -> DataFrame:
    """Add ``{prefix}_1 .. {prefix}_k``: ``value`` of the 1st to k-th previous
    row of the same key in ``order`` (null where there is none).

    ``order`` must be a total order within a key, and ``chunk`` must not
    decrease along it (``None`` uses the chunk column already added).
    """
    ordered = [F.col(c) for c in order]
    data = _chunked(df, chunk)
    inside = Window.partitionBy(*keys, CHUNK).orderBy(*ordered)
    newest_first = Window.partitionBy(*keys, CHUNK).orderBy(*[c.desc() for c in ordered])
    data = data.withColumn("_j", F.row_number().over(inside)).withColumn(
        "_from_end", F.row_number().over(newest_first)
    )
    for i in range(1, k + 1):
        data = data.withColumn(f"_lag{i}", F.lag(value, i).over(inside))

    # The last k rows of every (key, chunk): at most k rows each.
    tail_order = Window.partitionBy(*keys).orderBy(CHUNK, *ordered)
    tails = data.where(F.col("_from_end") <= k).select(*keys, CHUNK, *order, value, "_from_end")
    # Values are wrapped in a struct so that nulls keep their place in the list.
    tails = tails.withColumn(
        "_lastk", F.collect_list(F.struct(F.col(value).alias("v"))).over(tail_order.rowsBetween(-(k - 1), 0))
    )
    ends = tails.where(F.col("_from_end") == 1).select(*keys, CHUNK, "_lastk")
    chunk_order = Window.partitionBy(*keys).orderBy(CHUNK)
    carry = ends.select(*keys, CHUNK, F.lag("_lastk").over(chunk_order).alias("_carry"))

    joined = data.join(carry, on=[*keys, CHUNK], how="left")
    size = F.coalesce(F.size("_carry"), F.lit(0))
    for i in range(1, k + 1):
        idx = size - (F.lit(i) - F.col("_j"))
        from_carry = F.when(idx >= 1, F.element_at(F.col("_carry"), idx.cast("int"))["v"])
        joined = joined.withColumn(f"{prefix}_{i}", F.when(F.col("_j") > i, F.col(f"_lag{i}")).otherwise(from_carry))
    drop = ["_j", "_from_end", "_carry"] + [f"_lag{i}" for i in range(1, k + 1)]
    if not keep_chunk:
        drop.append(CHUNK)
    return joined.drop(*drop)


def running_max(df: DataFrame, keys: list[str], order: list[str], chunk: Column | None, value: str,
                out: str, inclusive: bool = False) -> DataFrame:
    """Add ``out``: the greatest ``value`` over the rows of the same key that
    come before this one in ``order`` (and this one too when ``inclusive``)."""
    ordered = [F.col(c) for c in order]
    data = _chunked(df, chunk)
    upto = 0 if inclusive else -1
    inside = Window.partitionBy(*keys, CHUNK).orderBy(*ordered).rowsBetween(Window.unboundedPreceding, upto)
    data = data.withColumn("_within", F.max(value).over(inside))
    per_chunk = data.groupBy(*keys, CHUNK).agg(F.max(value).alias("_chunk_max"))
    before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_chunk.select(*keys, CHUNK, F.max("_chunk_max").over(before).alias("_carry"))
    joined = data.join(carry, on=[*keys, CHUNK], how="left")
    return joined.withColumn(out, F.greatest(F.col("_within"), F.col("_carry"))).drop(
        CHUNK, "_within", "_carry"
    )
