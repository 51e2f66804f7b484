"""Removal of repeated runs of lines, found by ranking the corpus's line
suffixes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.session import materialize


def copied_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, line, width, source)``: for each line that the corpus holds more
    than once, the widest run of lines from there on that also stands earlier,
    in powers of two; width 0 if it is the first.  A blank line alone is no run.

    Lines get ranks in one common order.  Each round then ranks runs twice as
    wide by the ranks of their halves, which sorts the suffixes by ever longer
    beginnings.  Suffixes of equal rank form an interval whose common prefix is
    at least as long as the run; its first member in document order is the
    source of the others.  A run that occurs once is not carried on, so rounds
    end with the longest repeated run and shrink on the way.
    """
    hashes = F.transform(F.split("text", "\n"), lambda x: F.struct(F.xxhash64(x).alias("a"), F.xxhash64(F.lit(1), x).alias("b"), (~x.rlike(r"\S")).alias("blank")))
    lines = docs.where("text IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", F.posexplode(hashes).alias("line", "of"))
    lines = materialize(lines.select("doc_id", "line", "of.*"), "lines")
    ranked = _ranked(lines, ["blank"])
    levels, width = [ranked], 1
    while not ranked.isEmpty():
        following = ranked.select("doc_id", (F.col("line") - width).alias("line"), F.col("rank").alias("b"))
        ranked = _ranked(ranked.select("doc_id", "line", F.col("rank").alias("a")).join(following, ["doc_id", "line"]), [])
        width *= 2
        levels.append(ranked.withColumn("blank", F.lit(False)).withColumn("width", F.lit(width)))
    levels[0] = levels[0].withColumn("width", F.lit(1))
    runs = levels[0]
    for level in levels[1:]:
        runs = runs.unionByName(level)
    is_copy = F.col("source") < F.struct("doc_id", "line")
    wide = F.when(is_copy & ~F.col("blank"), F.col("width"))
    return runs.groupBy("doc_id", "line").agg(F.coalesce(F.max(wide), F.lit(0)).alias("width"), F.max_by("source", wide).alias("source"))


def _ranked(runs: DataFrame, keep: list[str]) -> DataFrame:
    """The runs ``(doc_id, line, a, b)`` whose ``a, b`` occur more than once, with
    their ``rank`` in the order of ``a, b`` and the first of them as ``source``."""
    groups = runs.groupBy("a", "b").agg(F.count("*").alias("times"), F.min(F.struct("doc_id", "line")).alias("source")).where("times > 1")
    # ids rise with the partition and within it, so they follow the sorted order
    groups = groups.repartitionByRange("a", "b").sortWithinPartitions("a", "b").withColumn("rank", F.monotonically_increasing_id())
    groups = materialize(groups.drop("times"), "run-ranks")
    return materialize(runs.join(groups, ["a", "b"]).select("doc_id", "line", "rank", "source", *keep).dropDuplicates(["doc_id", "line"]), "runs")


def remove_copied_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with every later copy of a repeated run of lines cut out of ``text``,
    and ``removed_lines``, how many were.  A run may be one line of any length;
    only a blank line stays unless a neighbouring line is copied with it.

    The first copy, by ``doc_id`` and line, always stays, so no line vanishes
    from the corpus.  A document that only repeats others keeps its row with an
    empty text.  Null texts stay null.  Rows that share an id are cut at the
    same line numbers.  A column named ``removed_lines`` is replaced.
    """
    docs = docs.drop("removed_lines")
    reach = F.max(F.col("line") + F.col("width")).over(Window.partitionBy("doc_id").orderBy("line"))
    copied = copied_runs(docs).withColumn("reach", reach).where("line < reach")
    copied = copied.groupBy("doc_id").agg(F.collect_list("line").alias("removed"))
    rest = F.transform(  # binds the split lines to a name, so that they are split once
        F.array(F.split("text", "\n")),
        lambda lines: F.array_join(F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "removed"), lambda i: F.get(lines, i)), "\n"),
    )[0]
    columns = [F.when(F.col("removed").isNull(), F.col("text")).otherwise(rest).alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns]
    return docs.join(copied, "doc_id", "left").select(*columns, F.coalesce(F.size("removed"), F.lit(0)).alias("removed_lines"))


def documents_without_copied_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without later copies of repeated line runs."""
    return remove_copied_runs(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
