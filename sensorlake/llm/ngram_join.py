"""Near-duplicate documents by an exact similarity join on word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.components import connected_components
from sensorlake.llm.copies import links_in_clusters, prefix_length
from sensorlake.llm.shingles import shingle_sets
from sensorlake.session import materialize

SIMILAR_PERCENT = 75
SHINGLE_WORDS = 5
COMMON_LISTED = 4_000_000
"""Most common shingles that are ordered last, rarest first.  Any order gives the
same result; this one keeps widely shared passages out of the prefixes, which
would chain unrelated texts into one candidate cluster."""
SHINGLES_COUNTED = 1 << 21
"""Shingles, about, of the sets whose common ones are counted in one group."""
PAIRED_RUN = 64
"""Sets sharing a prefix shingle that are paired one by one; larger runs enter
one candidate cluster instead."""


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = SIMILAR_PERCENT, words: int = SHINGLE_WORDS
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``,
    the smallest id reachable through pairs whose shingle sets have
    100 * intersection >= percent * union.

    Null and empty texts have no shingles and stay alone; a text shorter than
    ``words`` is one shingle.  Rows that repeat an id are returned again.
    Other columns are ignored.

    Equal sets are joined first and only one document stands for them.  A set's
    prefix under a global shingle order meets the prefixes of others; pairs
    whose shingle histograms differ too much are dropped, and the clusters that
    remain are compared exactly under further orders.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    sets = materialize(docs.mapInArrow(_profiler(words), _PROFILE), "shingle-sets")
    first = sets.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.first("set_id").alias("set_id"), F.first("sketch").alias("sketch"))
    first = materialize(first, "distinct-sets")
    shares = 1 + (sets.agg(F.sum("n_shingles")).first()[0] or 0) // SHINGLES_COUNTED
    counted = docs.mapInArrow(_early_shingles(words, shares), "share long, tokens array<long>").groupBy("share")
    listed = counted.applyInArrow(_shared_by_more_than(PAIRED_RUN), "token long, count long")
    listed = listed.orderBy(F.desc("count"), "token").limit(COMMON_LISTED).toArrow()
    tokens, counts = listed["token"].to_numpy().view(np.uint64), listed["count"].to_numpy()
    order = np.argsort(tokens)
    common = docs.sparkSession.sparkContext.broadcast((tokens[order], counts[order].clip(max=2**31 - 1).astype(np.int32)))

    prefixes = docs.mapInArrow(_prefixer(words, percent, common), "set_id long, size int, tokens array<long>")
    rows = prefixes.select(F.explode("tokens").alias("token"), "set_id", "size")
    rows = rows.repartition("token").sortWithinPartitions("token", "set_id")
    pairs = rows.mapInArrow(_pairer(percent, PAIRED_RUN), "a long, b long, run boolean").groupBy("a", "b").agg(F.max("run").alias("run"))
    pairs = materialize(pairs, "candidate-pairs")
    sketches = first.select("set_id", "sketch")
    close = (
        pairs.where("NOT run")
        .join(sketches.select(F.col("set_id").alias("a"), F.col("sketch").alias("sketch_a")), "a")
        .join(sketches.select(F.col("set_id").alias("b"), F.col("sketch").alias("sketch_b")), "b")
        .mapInArrow(_sketch_filter(percent), "a long, b long")
    )
    clusters = connected_components(close.unionByName(pairs.where("run").select("a", "b")))
    members = first.join(clusters, first.set_id == clusters.node).select(F.col("component").alias("cluster"), F.col("first_id").alias("doc_id"))
    members = members.join(docs, "doc_id").select("cluster", F.col("doc_id").alias("id"), "text")
    groups = connected_components(links_in_clusters(members, percent, words))

    whole = first.join(groups, first.first_id == groups.node, "left").select("digest", F.coalesce("component", "first_id").alias("component_id"))
    return sets.join(whole, "digest", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


_PROFILE = "doc_id long, n_shingles long, digest binary, set_id long, sketch binary"


def _set_key(tokens: np.ndarray) -> tuple[bytes, int]:
    digest = blake2b(tokens.tobytes(), digest_size=16).digest()
    return digest, int.from_bytes(digest[:8], "little", signed=True)


def _histogram(tokens: np.ndarray) -> bytes:
    """How many tokens fall into each of a power of two of bins, one or two a bin on average."""
    bins = 1 << max(6, (len(tokens) // 2).bit_length())
    return np.minimum(np.bincount((tokens % np.uint64(bins)).astype(np.intp), minlength=bins), 255).astype(np.uint8).tobytes()


def _may_be_similar(a: bytes, b: bytes, percent: int) -> bool:
    """Whether the histograms allow the similarity: two sets differ in at least
    as many tokens as their histograms do."""
    a, b = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    if max(a.max(), b.max()) == 255:
        return True
    bins = min(len(a), len(b))
    a, b = (x.reshape(-1, bins).sum(axis=0, dtype=np.int32) for x in (a, b))
    # with u = union and i = intersection: both = u + i and differ <= u - i
    differ, both = int(np.abs(a - b).sum()), int(a.sum() + b.sum())
    return (100 + percent) * differ <= (100 - percent) * both


def _profiler(words: int):
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for found in shingle_sets(batch["text"], words):
                digest, key = _set_key(found)
                rows.append((len(found), digest if len(found) else None, key, _histogram(found)))
            sizes, digests, keys, sketches = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.int64()),
                 pa.array(sketches, pa.binary())],
                names=["doc_id", "n_shingles", "digest", "set_id", "sketch"],
            )

    return profile


def _early_shingles(words: int, shares: int):
    """The first half of each set by hash, from which nearly all prefixes are
    taken, cut into shares of the hash range."""
    bounds = np.array([i * (1 << 64) // shares for i in range(1, shares)], np.uint64)

    def early(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = {_set_key(found)[1]: found[: len(found) // 2 + 1] for found in shingle_sets(batch["text"], words)}
            tokens = np.sort(np.concatenate([np.empty(0, np.uint64), *sets.values()]))
            ends = np.concatenate([[0], np.searchsorted(tokens, bounds), [len(tokens)]]).astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, tokens.view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(shares)), lists], names=["share", "tokens"])

    return early


def _shared_by_more_than(least: int):
    def count(table: pa.Table) -> pa.Table:
        tokens, counts = np.unique(pc.list_flatten(table["tokens"]).to_numpy(), return_counts=True)
        return pa.table({"token": tokens[counts > least], "count": counts[counts > least]})

    return count


def _prefixer(words: int, percent: int, common):
    def prefix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, times = common.value
        for batch in batches:
            keys, sizes, prefixes, seen = [], [], [], set()
            for found in shingle_sets(batch["text"], words):
                _, key = _set_key(found)
                if not len(found) or key in seen:
                    continue
                seen.add(key)
                if len(last):
                    at = np.minimum(np.searchsorted(last, found), len(last) - 1)
                    ordered = found[np.argsort(np.where(last[at] == found, times[at], 0), kind="stable")]
                else:
                    ordered = found
                keys.append(key)
                sizes.append(len(found))
                prefixes.append(ordered[: prefix_length(len(found), percent)].view(np.int64))
            ends = np.cumsum([0, *map(len, prefixes)]).astype(np.int32)
            tokens = pa.ListArray.from_arrays(ends, np.concatenate(prefixes) if prefixes else np.empty(0, np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(sizes, pa.int32()), tokens], names=["set_id", "size", "tokens"])

    return prefix


def _pairer(percent: int, longest: int):
    """Candidate pairs among rows sorted by token and set: every two sets of a
    run, or links to the run's first set once it is longer than ``longest``."""

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((0, 3), np.int64)  # the end of the last batch, whose run may go on
        head = None  # token and first set of a long run that is still going on
        for batch in batches:
            if not len(batch):
                continue
            rows = np.column_stack([batch["token"], batch["set_id"], batch["size"].to_numpy().astype(np.int64)])
            rows = np.concatenate([held, rows])
            rows = rows[np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1))]
            open_from = int(np.searchsorted(rows[:, 0], rows[-1, 0]))
            keep = rows[open_from:]
            yield _pairs(rows[:open_from], percent, longest, head)
            if len(keep) > longest:
                if head is None or head[0] != keep[0, 0]:
                    head = (keep[0, 0], keep[0, 1])
                yield _pairs(keep, percent, longest, head)
                keep = keep[-1:]
            elif head is not None and head[0] != keep[0, 0]:
                head = None
            held = keep
        yield _pairs(held, percent, longest, head)

    return pair


def _pairs(rows: np.ndarray, percent: int, longest: int, head: tuple | None) -> pa.RecordBatch:
    token, key, size = rows.T
    starts = np.flatnonzero(np.append(True, token[1:] != token[:-1])) if len(token) else np.empty(0, np.intp)
    lengths = np.diff(np.append(starts, len(token)))
    firsts, long = np.repeat(key[starts], lengths), np.repeat(lengths > longest, lengths)
    if head is not None:
        going_on = token == head[0]
        firsts, long = np.where(going_on, head[1], firsts), long | going_on
    found = [np.column_stack([firsts[long], key[long], np.ones(long.sum(), np.int64)])]
    token, key, size = token[~long], key[~long], size[~long]
    for step in range(1, longest):
        same = np.flatnonzero(token[step:] == token[:-step])
        if not len(same):
            break
        a, b = size[same], size[same + step]
        same = same[100 * np.minimum(a, b) >= percent * np.maximum(a, b)]
        found.append(np.column_stack([key[same], key[same + step], np.zeros(len(same), np.int64)]))
    pairs = np.concatenate(found)
    pairs = np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), pa.array(pairs[:, 2] == 1)], names=["a", "b", "run"])


def _sketch_filter(percent: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [_may_be_similar(a.as_py(), b.as_py(), percent) for a, b in zip(batch["sketch_a"], batch["sketch_b"])]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    return keep


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
