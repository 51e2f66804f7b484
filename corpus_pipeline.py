"""Prepares a document table for language-model training, one stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.bpe import decode_ids, encode_texts, vocabulary_path
from sensorlake.llm.decontamination import leaked_items
from sensorlake.llm.line_runs import remove_copied_runs
from sensorlake.llm.ngram_join import near_duplicates
from sensorlake.llm.toxicity import TOXIC_SCORE, score_toxicity, train
from sensorlake.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the stored labels, does not reject."""
    weights = train(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_toxicity(docs, weights).where(F.col("score") < TOXIC_SCORE).select(*docs.columns)


def cut_copied_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without later copies of repeated line runs; ``n_chars`` follows the text."""
    return remove_copied_runs(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Rows without an id are compared with nothing and stay.  Rows that are equal
    throughout become one; others that share an id stay or go together."""
    repeated = docs.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id")
    once = docs.join(repeated, "doc_id", "left_anti").unionByName(docs.join(repeated, "doc_id", "left_semi").distinct())
    others = near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return once.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaked = leaked_items(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return docs.join(leaked.select("doc_id"), "doc_id", "left_anti")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``(doc_id, ids, decoded)`` of every document."""
    return decode_ids(encode_texts(docs, vocabulary_path()), vocabulary_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_copied_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_leaked),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents in ``tables_dir``; each result is stored
    before the next stage reads it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
