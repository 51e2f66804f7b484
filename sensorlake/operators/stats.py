"""Range statistics of readings: count, mean, approximate median, minimum and
maximum, per sensor or per family.

The range is ``(start, end]``: a reading exactly at the start is out, one
exactly at the end is in, so adjacent ranges share no reading.  Matching on a
sensor id or a family is exact.  Aggregation is partial on every partition and
final after one exchange, so a heavy sensor or family costs no more than a
light one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.time import to_utc, ts_literal
from sensorlake.operators.readings import distinct_positions

SCOPES = {"sensor": "id", "family": "sensor_type"}
MEDIAN_ACCURACY = 10_000
MAX_LOOKBACK = dt.timedelta(days=7)


def grouped_stats(rows: DataFrame, keys: list[str], median: str = "exact", value: str = "value") -> DataFrame:
    """The five statistics per key, with an ``exact`` lower median or, where the
    caller asks for it, an ``approx`` one from a sketch per key."""
    if median not in ("approx", "exact"):
        raise ValueError(f"unknown median method {median!r}")
    if median == "approx":
        return rows.groupBy(*keys).agg(*stat_aggregates(value))
    return exact_stats(rows.select(*keys, value), keys, value)


def scope_column(scope: str) -> str:
    """The column a scope filters and groups on; unknown scopes are an error."""
    if scope not in SCOPES:
        raise ValueError(f"unknown scope {scope!r}; expected one of {sorted(SCOPES)}")
    return SCOPES[scope]


def check_bound(value: str | dt.datetime) -> dt.datetime:
    """A range bound as an aware UTC datetime, or ``ValueError``."""
    try:
        return to_utc(value)
    except (TypeError, ValueError) as exc:
        raise ValueError(f"unparsable time bound {value!r}") from exc


def range_filter(start: str | dt.datetime, end: str | dt.datetime, ts: str = "timestamp",
                 date_col: str | None = None) -> Column:
    """``start < ts <= end``.  With ``date_col`` (a table partitioned by UTC
    date), also bound the date so that only the partitions of the range are
    listed and read."""
    lo, hi = check_bound(start), check_bound(end)
    cond = (F.col(ts) > ts_literal(lo)) & (F.col(ts) <= ts_literal(hi))
    if date_col is not None:
        cond = cond & (F.col(date_col) >= F.lit(lo.date())) & (F.col(date_col) <= F.lit(hi.date()))
    return cond


def in_range(readings: DataFrame, start, end, ts: str = "timestamp") -> DataFrame:
    """Readings with ``start < ts <= end``; adds partition bounds when the
    input has ``reading_date``."""
    date_col = "reading_date" if "reading_date" in readings.columns else None
    return readings.where(range_filter(start, end, ts, date_col))


def stat_aggregates(value: str = "value", accuracy: int = MEDIAN_ACCURACY, median: bool = True) -> list[Column]:
    """The five statistics.  The median is an observed value whose rank is
    within n/accuracy of the lower middle one."""
    v = F.col(value)
    aggs = [F.count(v).alias("n_readings"), F.avg(v).alias("avg_value")]
    if median:
        aggs.append(F.percentile_approx(v, 0.5, accuracy).alias("median_value"))
    return aggs + [F.min(v).alias("min_value"), F.max(v).alias("max_value")]


def reading_stats(readings: DataFrame, scope: str, target: str | None, start, end,
                  dedupe: bool = True, median: str = "exact") -> DataFrame:
    """Statistics of one sensor (scope ``sensor``) or one family (scope
    ``family``) over ``(start, end]``.

    ``readings`` are decoded records; with ``dedupe`` the copies of a log
    position count once (pass ``False`` for a table that is already unique).
    ``target=None`` gives one row per non-null key.  No matching reading gives
    no row; matching readings whose values are all null give count 0 and
    null statistics.  A start at or after the end gives no row.

    ``median="exact"`` gives the exact lower median (``exact_stats``) and
    ``median="approx"`` uses ``percentile_approx`` with a rank error of at
    most n/10000.
    """
    key = scope_column(scope)
    lo, hi = check_bound(start), check_bound(end)
    rows = in_range(readings, lo, hi)
    if target is None:
        rows = rows.where(F.col(key).isNotNull())
    else:
        rows = rows.where(F.col(key) == F.lit(target))
    if lo >= hi:
        rows = rows.where(F.lit(False))
    rows = rows.select(key, "value", "topic", "log_partition", "log_offset")
    if dedupe:
        rows = distinct_positions(rows)
    return grouped_stats(rows.select(key, "value"), [key], median)


def trailing_window(as_of: str | dt.datetime, lookback: dt.timedelta = dt.timedelta(hours=1)):
    """``(start, end]`` of a trailing window: ``end`` is ``as_of`` cut to
    whole seconds and ``start`` is ``end - lookback``, never more than seven
    days back."""
    end = check_bound(as_of).replace(microsecond=0)
    start = end - min(lookback, MAX_LOOKBACK)
    return start, end


def trailing_stats(readings: DataFrame, as_of, lookbacks_hours: list[int], scope: str = "family",
                   target: str | None = None, median: str = "exact") -> DataFrame:
    """Statistics over trailing windows ending at ``as_of``, one set of rows
    per look-back (in hours).  All windows are answered by one aggregation:
    each reading is tagged with the look-backs whose window holds it."""
    key = scope_column(scope)
    windows = []
    for hours in lookbacks_hours:
        start, end = trailing_window(as_of, dt.timedelta(hours=hours))
        windows.append((hours, start, end))
    widest_start = min(w[1] for w in windows)
    end = windows[0][2]
    rows = in_range(readings, widest_start, end)
    rows = rows.where(F.col(key).isNotNull() if target is None else F.col(key) == F.lit(target))
    rows = distinct_positions(rows.select(key, "timestamp", "value", "topic", "log_partition", "log_offset"))
    tags = F.array(*[
        F.when(F.col("timestamp") > ts_literal(start), F.struct(
            F.lit(hours).cast("int").alias("lookback_hours"),
            ts_literal(start).alias("window_start"),
            ts_literal(stop).alias("window_end"),
        ))
        for hours, start, stop in windows
    ])
    tagged = rows.select(key, "value", F.explode(F.filter(tags, lambda t: t.isNotNull())).alias("w")).select(
        F.col("w.lookback_hours").alias("lookback_hours"), key, F.col("w.window_start").alias("window_start"),
        F.col("w.window_end").alias("window_end"), "value",
    )
    out = grouped_stats(tagged, ["lookback_hours", key, "window_start", "window_end"], median)
    return out.select("lookback_hours", key, "window_start", "window_end",
                      "n_readings", "avg_value", "median_value", "min_value", "max_value")


def family_drilldown(stored: DataFrame, start, end) -> DataFrame:
    """Statistics per family (``level`` family) and per family and sensor (``level``
    sensor) over ``(start, end]`` from the stored readings table, which holds each
    position once.  Readings without a family are left out; those without an id
    count for their family only.

    The values are counted per sensor first, so both levels are answered from one
    reading of the range's dates."""
    rows = in_range(stored, start, end).where(F.col("sensor_type").isNotNull())
    counted = rows.groupBy("sensor_type", "id", "value").agg(F.count(F.lit(1)).alias("times"))
    levels = F.array(
        F.struct(F.lit("family").alias("level"), F.lit("").alias("id")),
        F.when(F.col("id").isNotNull(), F.struct(F.lit("sensor").alias("level"), F.col("id").alias("id"))),
    )
    both = counted.select("sensor_type", "value", "times", F.inline(F.filter(levels, lambda x: x.isNotNull())))
    stats = exact_stats(both, ["level", "sensor_type", "id"], times="times")
    return stats.withColumn("id", F.when(F.col("level") == "sensor", F.col("id")))


def value_counts(rows: DataFrame, keys: list[str], value: str = "value", times: str | None = None) -> DataFrame:
    """Distinct (keys, value) pairs with their multiplicity ``_c``, range
    partitioned on (keys, value) and written once to the shared folder, each
    row tagged with its partition ``_pid``.

    Partial aggregation collapses the rows of a hot key before the exchange:
    what crosses it is one row per distinct value, however many readings
    share it.  Null values stay as a group, so a key whose values are all
    null keeps its row.  A row stands for as many readings as its column
    ``times`` says, or for one.
    """
    from sensorlake.session import materialize

    counts = rows.groupBy(*keys, value).agg((F.sum(times) if times else F.count(F.lit(1))).alias("_c"))
    return materialize(counts.repartitionByRange(*keys, value).withColumn("_pid", F.spark_partition_id()),
                       "value-counts")


def stats_from_counts(counts: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """Count, mean, minimum and maximum per key from ``value_counts``."""
    v, c = F.col(value), F.col("_c")
    agg = counts.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(v.isNotNull(), c)), F.lit(0)).cast("long").alias("n_readings"),
        F.sum(v.cast("double") * c).alias("_sum"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
    )
    return agg.select(
        *keys, "n_readings",
        F.when(F.col("n_readings") > 0, F.col("_sum") / F.col("n_readings")).alias("avg_value"),
        "min_value", "max_value",
    )


def select_ranks(counts: DataFrame, keys: list[str], value: str, wanted: DataFrame) -> DataFrame:
    """Exact order statistics from ``value_counts``: for each row of
    ``wanted`` (the keys, a 1-based ``rank`` and any tag columns), the value
    at that ascending rank among the key's non-null values, NaN ranking
    above every number.

    No key is gathered into one task: a small table of per-partition counts
    gives each range partition's starting rank, and only the partition that
    holds a wanted rank is scanned in order.
    """
    values = counts.where(F.col(value).isNotNull())
    sums = values.groupBy(*keys, "_pid").agg(F.sum("_c").alias("_s"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.withColumn("_off", F.coalesce(F.sum("_s").over(before), F.lit(0)))
    hits = offsets.join(wanted, on=keys).where(
        (F.col("rank") > F.col("_off")) & (F.col("rank") <= F.col("_off") + F.col("_s"))
    ).select(*wanted.columns, "_pid", "_off")
    cand = values.join(hits, on=[*keys, "_pid"])
    upto = Window.partitionBy(*wanted.columns, "_pid").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    marked = cand.withColumn("_cum", F.col("_off") + F.sum("_c").over(upto))
    return marked.where(
        (F.col("_cum") >= F.col("rank")) & (F.col("_cum") - F.col("_c") < F.col("rank"))
    ).select(*wanted.columns, value)


def ranked_values(rows: DataFrame, key: str, value: str, wanted: DataFrame) -> DataFrame:
    """``select_ranks`` over raw rows with one key column."""
    return select_ranks(value_counts(rows, [key], value), [key], value, wanted)


def exact_stats(rows: DataFrame, keys: list[str], value: str = "value", times: str | None = None) -> DataFrame:
    """Count, mean, exact lower median (rank ceil(n/2)), minimum and maximum
    per key.  The median is an observed value, and it is null when a key has
    no non-null value.

    This is the scalable way to a median with a bounded rank error: a
    percentile sketch is merged for each key in a single task, one partial
    sketch per input split, which for a hot key and many splits is the
    slowest step of the whole query; counting distinct values is not.
    """
    counts = value_counts(rows, keys, value, times)
    base = stats_from_counts(counts, keys, value)
    wanted = base.where(F.col("n_readings") > 0).select(
        *keys, F.ceil(F.col("n_readings") / 2).cast("long").alias("rank")
    )
    medians = select_ranks(counts, keys, value, wanted).select(*keys, F.col(value).alias("median_value"))
    return base.join(medians, on=keys, how="left").select(
        *keys, "n_readings", "avg_value", "median_value", "min_value", "max_value"
    )


def exact_median_stats(readings: DataFrame, scope: str, start, end) -> DataFrame:
    """Statistics per key with the exact lower median (rank ceil(n/2))."""
    key = scope_column(scope)
    rows = in_range(readings, start, end).where(F.col(key).isNotNull())
    rows = distinct_positions(rows.select(key, "value", "topic", "log_partition", "log_offset"))
    return exact_stats(rows.select(key, "value"), [key])
