"""Token budgets of a corpus for every context limit, from an exact histogram of
document lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.llm.bpe import encode_texts, vocabulary_path
from sensorlake.session import materialize

BLOCK = 1024
"""Neighbouring lengths that are summed together first."""


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per distinct ``n_tokens``, read as a context limit:

    * ``documents`` of exactly this length and ``longer_documents`` above it,
    * ``total_tokens`` of all documents up to the limit,
    * ``truncated_tokens`` of the whole corpus if every document is cut there,
    * ``quantile``: the share of documents that fit.

    Between two rows, a limit fits the documents of the lower one, and
    ``truncated_tokens`` grows by its ``longer_documents`` per token.  Rows
    whose length is null are left out; no rows give an empty result.

    Lengths are aggregated before anything is ordered.  Their suffix sums are
    taken inside blocks of neighbouring lengths, then over the blocks, whose
    number follows the longest document and not the corpus.
    """
    exact = lengths.where("n_tokens IS NOT NULL").groupBy(F.col("n_tokens").cast("long").alias("n_tokens")).agg(F.count("*").alias("documents"))
    exact = materialize(exact, "token-counts")  # read twice below; the texts are encoded once
    exact = exact.withColumn("block", F.floor(F.col("n_tokens") / BLOCK)).withColumn("tokens", F.col("n_tokens") * F.col("documents"))
    blocks = exact.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    above = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    zero = lambda c: F.coalesce(c, F.lit(0))
    blocks = blocks.select(
        "block", zero(F.sum("d").over(above)).alias("d_above"), zero(F.sum("t").over(above)).alias("t_above"),
        F.sum("d").over(every).alias("all_documents"), F.sum("t").over(every).alias("all_tokens"),
    )
    inside = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    longer = zero(F.sum("documents").over(inside)) + F.col("d_above")
    longer_tokens = zero(F.sum("tokens").over(inside)) + F.col("t_above")
    summed = exact.join(blocks, "block").select("n_tokens", "documents", longer.alias("longer_documents"), (F.col("all_tokens") - longer_tokens).alias("total_tokens"), "all_documents")
    return summed.select(
        "n_tokens", "documents", "longer_documents", "total_tokens",
        (F.col("total_tokens") + F.col("n_tokens") * F.col("longer_documents")).alias("truncated_tokens"),
        (1 - F.col("longer_documents") / F.col("all_documents")).alias("quantile"),
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token budgets of all documents for every context limit."""
    encoded = encode_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), vocabulary_path())
    return length_histogram(encoded.select(F.size("ids").alias("n_tokens")))
