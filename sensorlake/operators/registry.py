"""The sensor registry, folded from the announcements log.

Each sensor announces ``{"id", "name"}`` when it starts; the latest
announcement of an id wins.  "Latest" is the log order, highest offset first
and then highest partition, never the record time: a late record at a higher
offset still wins.  Nothing deregisters a sensor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.time import MICROS_PER_DAY, floor_bucket_index
from sensorlake.functions.payload import parse_payload, payload_object, utf8_text
from sensorlake.operators.readings import distinct_positions, parse_once
from sensorlake.operators.sequence import offset_chunk, previous_values
from sensorlake.schemas import ANNOUNCEMENT_PAYLOAD, POSITION


def flat_announcements(log: DataFrame) -> DataFrame:
    """One row per log record, copies kept: id, name, time and position.
    A payload that is not a JSON object gives null id and name."""
    text = log.select("*", utf8_text(F.col("value")).alias("_text"))
    parsed = text.select("*", parse_once(parse_payload(F.col("_text"), ANNOUNCEMENT_PAYLOAD), "_p"))
    obj = payload_object(F.col("_p"))
    return parsed.select(
        obj["id"].alias("id"),
        obj["name"].alias("name"),
        "timestamp",
        "topic",
        F.col("partition").alias("log_partition"),
        F.col("offset").alias("log_offset"),
    )


def decode_announcements(log: DataFrame) -> DataFrame:
    """``flat_announcements`` with one row per distinct log position."""
    return distinct_positions(flat_announcements(log), POSITION)


def _order_key():
    return F.struct(F.col("log_offset"), F.col("log_partition"))


def latest_registry(announcements: DataFrame) -> DataFrame:
    """Registry: each non-null id with the name of its latest announcement,
    kept even when empty or null, plus the winning position."""
    return (
        announcements.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.max_by(F.col("name"), _order_key()).alias("name"),
            F.max(_order_key()).alias("_last"),
        )
        .select("id", "name", F.col("_last.log_offset").alias("last_offset"),
                F.col("_last.log_partition").alias("last_partition"))
    )


def announced_ids(announcements: DataFrame) -> DataFrame:
    """Distinct non-null ids that ever announced."""
    return announcements.where(F.col("id").isNotNull()).select("id").distinct()


def with_labels(rows: DataFrame, registry: DataFrame, id_col: str = "id") -> DataFrame:
    """Add ``label``: the registered name of the id, or the id itself when
    the id is unregistered or its name is null.  A left equi-join; adaptive
    execution broadcasts the registry when its measured size allows."""
    names = registry.select(F.col("id").alias("_rid"), F.col("name").alias("_rname"))
    joined = rows.join(names, rows[id_col] == names["_rid"], "left")
    return joined.withColumn("label", F.coalesce(F.col("_rname"), F.col(id_col))).drop("_rid", "_rname")


def picker_list(registry: DataFrame) -> DataFrame:
    """Every registered sensor with its display label."""
    return registry.select("id", F.coalesce(F.col("name"), F.col("id")).alias("label"))


def registry_history(announcements: DataFrame, block: int = 1_000_000) -> DataFrame:
    """Every announcement with the time it took effect, the time the next
    announcement of the same id replaced it, and whether it is current.

    The next announcement in log order is the previous one in reversed
    order; the chunked helper finds it without putting all announcements of
    an id in one task.
    """
    rows = announcements.where(F.col("id").isNotNull()).select(
        "id", "name", "log_partition", "log_offset", "timestamp",
        (-F.col("log_offset")).alias("_rev_offset"), (-F.col("log_partition")).alias("_rev_partition"),
    )
    with_next = previous_values(rows, ["id"], ["_rev_offset", "_rev_partition"], offset_chunk("_rev_offset", block),
                                "timestamp", k=1, prefix="_next")
    return with_next.select(
        "id", "name", "log_partition", "log_offset",
        F.col("timestamp").alias("announced_at"),
        F.col("_next_1").alias("replaced_at"),
        F.col("_next_1").isNull().alias("is_current"),
    )


def merge_registry(current: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Merge newly decoded announcements into a stored registry (columns id,
    name, last_offset, last_partition): new ids are inserted and an existing
    id takes the new name only if its announcement is later in log order."""
    incoming = latest_registry(arrivals)
    both = current.select("id", "name", "last_offset", "last_partition").unionByName(incoming)
    order = F.struct(F.col("last_offset"), F.col("last_partition"))
    return both.groupBy("id").agg(F.max_by(F.col("name"), order).alias("name"), F.max(order).alias("_o")).select(
        "id", "name", F.col("_o.last_offset").alias("last_offset"), F.col("_o.last_partition").alias("last_partition")
    )


def names_in_force(announcements: DataFrame) -> DataFrame:
    """``(id, name, announced_at, since, until)``: when each announcement is the one that
    counts, ``since`` included and ``until`` not.

    Of the announcements made up to a moment the latest in log order counts, so a
    late record with a low offset never does once a higher one is known."""
    rows = announcements.where(F.col("id").isNotNull()).groupBy("id", "timestamp").agg(F.max(F.struct("log_offset", "log_partition", "name")).alias("said"))
    upto = Window.partitionBy("id").orderBy("timestamp")
    best = F.max(F.struct("said.log_offset", "said.log_partition", "said.name", "timestamp")).over(upto)
    rows = rows.select("id", F.col("timestamp").alias("since"), best.alias("best"), F.lead("timestamp").over(upto).alias("until"))
    return rows.select("id", "best.name", F.col("best.timestamp").alias("announced_at"), "since", "until")


def with_names_at_time(readings: DataFrame, announcements: DataFrame) -> DataFrame:
    """``readings`` with the name that each sensor bore at the time: ``label``, which is
    the id before its first announcement or while its name is null, and
    ``announced_at``.  Readings without an id get neither.

    Names are listed for every day that they are in force, so readings meet them by
    id and day, and a busy sensor's days are spread over several tasks."""
    day = lambda c: floor_bucket_index(F.col(c), MICROS_PER_DAY)
    days = readings.where(F.col("id").isNotNull()).select("id", day("timestamp").alias("_day")).distinct()
    names = names_in_force(announcements).select(
        F.col("id").alias("_id"), "name", "announced_at", "since", "until", day("since").alias("_from"), day("until").alias("_to")
    )
    listed = days.join(names, (F.col("id") == F.col("_id")) & (F.col("_from") <= F.col("_day")) & (F.col("_to").isNull() | (F.col("_to") >= F.col("_day"))))
    of_day = listed.groupBy("id", "_day").agg(F.array_sort(F.collect_list(F.struct("since", "name", "announced_at"))).alias("_names"))
    joined = readings.withColumn("_day", day("timestamp")).join(of_day, ["id", "_day"], "left")
    known = F.filter("_names", lambda x: x["since"] <= F.col("timestamp"))
    now = F.get(known, F.size(known) - 1)
    return joined.select(*readings.columns, F.coalesce(now["name"], "id").alias("label"), now["announced_at"].alias("announced_at"))
