"""Test items that leaked into documents: shared word sequences find the places,
and local alignment scores edited copies."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.shingles import grams, mix, word_hashes
from sensorlake.session import materialize

SEED_WORDS = 3
GAPPED_SEED = (0, 1, 3, 4)
"""A copy is found if it shares with the item three words in a row, or two words on
either side of one that differs."""
MISMATCH, GAP = 0.5, 0.5
MIN_SCORE = 0.5
FILTER_BITS = 24
"""Size of the seed filter that every task holds; it does not grow with the items."""


def _plain(text: Column) -> Column:
    """Lower-cased words without punctuation."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """The Smith-Waterman score of the best local alignment, with 1 for each
    matching word, as a share of the item's words, and where it ends."""
    steps = GAP * np.arange(len(passage) + 1)
    row, best, end = np.zeros(len(passage) + 1), 0.0, 0
    for word in item:
        reached = np.zeros_like(row)
        reached[1:] = np.maximum(row[:-1] + np.where(passage == word, 1.0, -MISMATCH), row[1:] - GAP)
        row = np.maximum(0, np.maximum.accumulate(reached + steps) - steps)
        at = int(row.argmax())
        if row[at] > best:
            best, end = float(row[at]), at
    return best / len(item), end


def leaked_items(docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``(doc_id, item_id, score, first_word, last_word)`` for each document that
    holds an item of ``items(item_id, text)`` whole or edited; the words are
    counted from 0, without punctuation, and bound the best copy.

    An item matches if its alignment scores ``min_score`` of its words or more
    and the copy keeps a seed: ``SEED_WORDS`` of the item's words in a row, or words
    that stand to each other as in ``GAPPED_SEED``.
    Items shorter than a seed are found only as whole documents.  Null and
    empty texts match nothing, and a pair of ids is returned once.  Further
    columns are ignored.

    Every seed of an item, however common, points out passages, which alone are
    aligned.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _plain(F.col("text")).alias("text"))
    items = items.select(F.col("item_id").cast("long").alias("item_id"), _plain(F.col("text")).alias("text"))
    items = materialize(items.mapInArrow(_item_words, "item_id long, words array<long>, seeds array<long>"), "item-words")
    seeds = materialize(items.select("item_id", F.explode("seeds").alias("seed")).distinct(), "item-seeds")

    longest = items.agg(F.max(F.size("words"))).first()[0] or 0
    passages = docs.mapInArrow(_passage_finder(_seed_filter(seeds), 2 * longest), "doc_id long, first_word long, words array<long>, seeds array<long>")
    passages = materialize(passages, "passages")
    pairs = passages.select("doc_id", "first_word", F.explode("seeds").alias("seed")).join(seeds, "seed").select("doc_id", "first_word", "item_id").distinct()
    pairs = pairs.join(passages.select("doc_id", "first_word", "words"), ["doc_id", "first_word"])
    pairs = pairs.join(items.select("item_id", F.col("words").alias("item_words")), "item_id").select("doc_id", "item_id", "first_word", "words", "item_words")
    scored = pairs.mapInArrow(_aligner(min_score), "doc_id long, item_id long, score double, first_word long, last_word long")
    best = F.max_by(F.struct("score", "first_word", "last_word"), F.struct("score", -F.col("first_word"))).alias("best")
    return scored.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int64), *(a.view(np.int64) for a in arrays)]))


def find_seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each seed of a text, and its first word."""
    whole = grams(words, SEED_WORDS)
    gapped = np.zeros(max(len(words) - GAPPED_SEED[-1], 0), np.uint64)
    for k in GAPPED_SEED:
        gapped = mix(gapped + words[k : k + len(gapped)], seed=1)
    return np.concatenate([whole, gapped]), np.concatenate([np.arange(len(whole)), np.arange(len(gapped))])


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = list(word_hashes(batch["text"]))
        seeds = [np.unique(find_seeds(w)[0]) for w in words]
        yield pa.RecordBatch.from_arrays([batch["item_id"], _lists(words), _lists(seeds)], names=["item_id", "words", "seeds"])


def _slots(seeds: np.ndarray) -> np.ndarray:
    return (seeds.view(np.uint64) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _seed_filter(seeds: DataFrame):
    """A broadcast table of ``2 ** FILTER_BITS`` flags that is set for every seed."""
    slot = F.shiftrightunsigned("seed", 64 - FILTER_BITS).alias("slot")
    flags = np.zeros(1 << FILTER_BITS, bool)
    flags[seeds.select(slot).distinct().toPandas()["slot"].to_numpy(np.int64)] = True
    return seeds.sparkSession.sparkContext.broadcast(np.packbits(flags))


def _passage_finder(packed, reach: int):
    """Passages of up to ``reach`` words either side of seeds; near ones are joined."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags = np.unpackbits(packed.value).view(bool)
        for batch in batches:
            ids, firsts, passages, held = [], [], [], []
            for doc_id, words in zip(batch["doc_id"].to_pylist(), word_hashes(batch["text"])):
                seeds, at = find_seeds(words)
                marked = np.flatnonzero(flags[_slots(seeds)])
                if not len(marked):
                    continue
                marked = marked[np.argsort(at[marked], kind="stable")]
                for near in np.split(marked, np.flatnonzero(np.diff(at[marked]) > reach) + 1):
                    first = max(0, int(at[near[0]]) - reach)
                    ids.append(doc_id)
                    firsts.append(first)
                    passages.append(words[first : at[near[-1]] + GAPPED_SEED[-1] + 1 + reach])
                    held.append(np.unique(seeds[near]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(firsts, pa.int64()), _lists(passages), _lists(held)], names=["doc_id", "first_word", "words", "seeds"]
            )

    return find


def _aligner(min_score: float):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, item_id, first, words, item in zip(*(batch[c] for c in ("doc_id", "item_id", "first_word", "words", "item_words"))):
                words, item = words.values.to_numpy(), item.values.to_numpy()
                if np.isin(item, words).mean() < min_score:  # no alignment scores more than this share
                    continue
                share, end = align(item, words)
                if share >= min_score:
                    _, length = align(item[::-1], words[:end][::-1])
                    rows.append((doc_id.as_py(), item_id.as_py(), share, first.as_py() + end - length, first.as_py() + end - 1))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _SCORED.types)], schema=_SCORED)

    return score


_SCORED = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("score", pa.float64()), ("first_word", pa.int64()), ("last_word", pa.int64())])


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return leaked_items(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
