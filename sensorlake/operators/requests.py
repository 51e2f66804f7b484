"""Statistics requests: validation of the submitted fields and answering all
valid requests of a request log in one batch.

A request names a target (a sensor id or a family), a scope (``sensor`` or
``family``) and the bounds of the range ``(start, end]`` as text.  Requests
are data here: the target is compared as a value and never pasted into SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.time import MICROS_PER_HOUR
from sensorlake.operators.ranges import range_stats
from sensorlake.operators.readings import distinct_rows
from sensorlake.operators.sequence import offset_chunk, running_max
from sensorlake.schemas import STATS_COLUMNS
from sensorlake.session import materialize

# ISO-8601 bounds: YYYY-MM-DD, then optionally a blank or T and HH:MM or
# HH:MM:SS with an optional fraction, then optionally Z or an offset +HH:MM.
BOUND_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[ T]([0-9]{2}:[0-9]{2})(:[0-9]{2}(?:\.[0-9]+)?)?)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?$"
)


def parse_bound(text: Column) -> Column:
    """The bound as a timestamp, or null when it is not ISO-8601.  A bound
    without an offset is UTC and a bare date means midnight."""
    t = F.trim(text)
    date = F.regexp_extract(t, BOUND_PATTERN, 1)
    hm = F.regexp_extract(t, BOUND_PATTERN, 2)
    sec = F.regexp_extract(t, BOUND_PATTERN, 3)
    zone = F.regexp_extract(t, BOUND_PATTERN, 4)
    normal = F.concat(
        date,
        F.lit(" "),
        F.when(hm == "", F.lit("00:00")).otherwise(hm),
        F.when(sec == "", F.lit(":00")).otherwise(sec),
        F.when(zone == "", F.lit("Z")).otherwise(zone),
    )
    return F.when(t.rlike(BOUND_PATTERN), normal.try_cast("timestamp"))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Every request with its parsed bounds, a validity flag and the first
    reason it is rejected: missing_target, bad_scope, bad_start or bad_end."""
    start = parse_bound(F.col("start_datetime"))
    end = parse_bound(F.col("end_datetime"))
    parsed = requests.select(
        "request_id",
        F.col("sensor_type").alias("scope"),
        F.col("sensor_name").alias("target"),
        start.alias("start_ts"),
        end.alias("end_ts"),
    )
    reason = (
        F.when(F.col("target").isNull(), F.lit("missing_target"))
        .when(~F.coalesce(F.col("scope").isin("sensor", "family"), F.lit(False)), F.lit("bad_scope"))
        .when(F.col("start_ts").isNull(), F.lit("bad_start"))
        .when(F.col("end_ts").isNull(), F.lit("bad_end"))
    )
    return parsed.select(
        "request_id", "scope", "target", "start_ts", "end_ts",
        reason.isNull().alias("valid"), reason.alias("reason"),
    )


def validate_with_arrival(requests: DataFrame) -> DataFrame:
    """``validate_requests`` plus the arrival time of each request."""
    arrivals = requests.select("request_id", "submitted_at")
    return validate_requests(requests).join(arrivals, on="request_id")


def answer_requests(valid: DataFrame, readings: DataFrame) -> DataFrame:
    """Statistics for each valid request with at least one matching reading."""
    rows = distinct_rows(readings, ["id", "sensor_type", "timestamp", "value"]).withColumn("arrived", F.col("timestamp"))
    return _answers(valid, rows, {"now": F.lit(None)}).select("request_id", "scope", "target", *STATS_COLUMNS)


def _answers(valid: DataFrame, readings: DataFrame, versions: dict[str, Column]) -> DataFrame:
    """The answer to each request in each of the ``versions``, which say until when
    readings may have arrived (null: at any time).  ``readings`` hold every log
    position once.  Answers without a matching reading are left out."""
    known = F.create_map(*[x for name, until in versions.items() for x in (F.lit(name), F.unix_micros(until.cast("timestamp")))])
    asked = valid.where(F.col("start_ts") < F.col("end_ts")).select("*", F.explode(known).alias("version", "known"))
    asked = materialize(asked.withColumn("query", F.monotonically_increasing_id()), "asked-ranges")
    targets = asked.select("scope", "target").distinct().withColumn("key", F.monotonically_increasing_id())
    targets = materialize(targets, "asked-targets")
    queries = asked.join(targets, ["scope", "target"]).select(
        "query", "key", F.unix_micros("start_ts").alias("begin"), F.unix_micros("end_ts").alias("end"),
        F.coalesce("known", F.lit(2**63 - 1)).alias("known"))
    # Each reading is reachable under two keys, its sensor and its family.
    reached = F.array(
        F.struct(F.lit("sensor").alias("scope"), F.col("id").alias("target")),
        F.struct(F.lit("family").alias("scope"), F.col("sensor_type").alias("target")),
    )
    keyed = readings.select(F.unix_micros("timestamp").alias("time"), F.unix_micros("arrived").alias("arrived"), "value", F.inline(reached))
    keyed = keyed.join(targets, ["scope", "target"]).select("key", "time", "arrived", "value")
    return asked.join(range_stats(queries, keyed), "query")


def revised_answers(valid: DataFrame, readings: DataFrame) -> DataFrame:
    """Requests with readings that arrived after ``submitted_at``: their number,
    the answer without them (``_then``) and with them (``_now``).

    A record arrived when the latest record up to its own offset in its log
    partition was made."""
    rows = materialize(distinct_rows(readings, ["id", "sensor_type", "timestamp", "value"]), "arrived-readings")
    rows = running_max(rows, ["topic", "log_partition"], ["log_offset"], offset_chunk("log_offset"), "timestamp", "arrived", inclusive=True)
    stats = materialize(_answers(valid, rows, {"then": F.col("submitted_at"), "now": F.lit(None)}), "request-answers")

    def answer(version: str) -> DataFrame:
        return stats.where(F.col("version") == version).select(
            "request_id", F.col("matched").alias(f"matched_{version}"), *[F.col(c).alias(f"{c}_{version}") for c in STATS_COLUMNS])

    requests = valid.select("request_id", "submitted_at", "scope", "target")
    out = requests.join(answer("now"), "request_id").join(answer("then"), "request_id", "left")
    out = out.withColumn("n_late", F.col("matched_now") - F.coalesce("matched_then", F.lit(0))).where("n_late > 0")
    return out.withColumn("n_readings_then", F.coalesce("n_readings_then", F.lit(0))).select(
        "request_id", "submitted_at", "scope", "target", "n_late",
        *[f"{c}_{version}" for version in ("then", "now") for c in STATS_COLUMNS])


def request_load(checked: DataFrame) -> DataFrame:
    """Workload of the statistics service: per UTC hour of arrival and scope
    as submitted, the requests received, accepted and rejected."""
    hour = F.timestamp_micros(
        F.unix_micros("submitted_at") - F.pmod(F.unix_micros("submitted_at"), F.lit(MICROS_PER_HOUR))
    )
    return checked.groupBy(hour.alias("hour_start"), "scope").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(F.col("valid"), 1)).alias("n_valid"),
        F.count(F.when(~F.col("valid"), 1)).alias("n_rejected"),
    )
