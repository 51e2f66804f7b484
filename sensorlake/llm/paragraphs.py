"""Paragraphs that repeat, word for word or edited, found by MinHash bands."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.llm.components import connected_components
from sensorlake.llm.copies import links_in_clusters
from sensorlake.llm.shingles import CHUNK_BYTES, distinct_grams, mix, word_hashes
from sensorlake.session import materialize

SIMILAR_PERCENT = 75
SHINGLE_WORDS = 5
PARAGRAPH_WORDS = 20
"""Shorter lines are joined with their neighbours up to this length at least."""
PIECE_CONTEXT = 5
"""Words on either side that decide where a text is cut into pieces."""
RECALL, MAX_BANDS = 0.99, 16


def tune_bands(percent: int, recall: float = RECALL, most: int = MAX_BANDS) -> tuple[int, int]:
    """``(bands, rows)``: the most selective bands, at most ``most`` of them, that
    find a pair at exactly ``percent`` similarity with probability ``recall``."""
    rows, best = 1, (most, 1)
    while (bands := ceil(log(1 - recall) / log(1 - (percent / 100) ** rows))) <= most:
        best, rows = (bands, rows), rows + 1
    return best


def repeated_paragraphs(docs: DataFrame, percent: int = SIMILAR_PERCENT, words: int = SHINGLE_WORDS, shortest: int = PARAGRAPH_WORDS) -> DataFrame:
    """``(doc_id, paragraph, n_lines, first_word, n_words, group_id, kept)`` for each
    paragraph that stands elsewhere too, whole or with a shingle similarity of
    ``percent``, and for each passage inside other paragraphs that does.

    A line of ``shortest`` words or more is a paragraph.  Shorter lines that
    follow one another, blank ones aside, are joined into paragraphs of at least
    that length, cut where the lines' own words say so; a copy among other short
    lines is thus cut alike, except near its ends.  ``paragraph`` is the first
    line, counted from 0, and ``n_lines`` how many there are; ``first_word`` counts the
    document's words from 0.  Short lines that have fewer words together, null and
    empty texts have no rows.  Neither do rows without a ``doc_id``; rows that share
    one count as one document.

    A group holds all that similar pairs connect; its first one, by document and
    place, is kept and the others can be removed.  Other columns are ignored.

    A passage is a stretch of ``shortest`` words or more, in paragraphs that have no
    row themselves, that stands elsewhere word for word.  Texts are cut into pieces
    of about ten words where the words around say so, so a copied passage is cut
    alike but for its ends, and equal pieces that follow one another make a passage.
    It is kept if all of its pieces are the first of their kind.

    Paragraphs with equal shingles are joined first.  The others meet where a
    band of their MinHash values collides, and only clusters of such
    paragraphs are compared exactly.
    """
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    blocks = materialize(docs.mapInArrow(_hasher(*tune_bands(percent), words, shortest), _HASHED), "paragraphs")
    hashed = blocks.where("bands IS NOT NULL")
    first = F.min(F.struct("doc_id", "paragraph", "n_lines")).alias("first")
    distinct = hashed.groupBy("digest").agg(first, F.count("*").alias("copies"))
    distinct = materialize(distinct.withColumn("id", F.monotonically_increasing_id()), "distinct-paragraphs")

    # one paragraph of each kind goes on with its bands
    kinds = distinct.select("id", "first.*")
    bands = hashed.select("doc_id", "paragraph", "bands").join(kinds, ["doc_id", "paragraph"]).select("id", F.explode("bands").alias("band"))
    bands = materialize(bands, "bands")
    shared = bands.groupBy("band").agg(F.min("id").alias("lowest"), F.max("id").alias("highest")).where("lowest < highest").select("band", "lowest")
    clusters = connected_components(bands.join(shared, "band").select(F.col("id").alias("a"), F.col("lowest").alias("b")))

    wanted = kinds.join(clusters, kinds.id == clusters.node).groupBy("doc_id").agg(F.collect_list(F.struct("paragraph", "n_lines", "id", F.col("component").alias("cluster"))).alias("wanted"))
    lines = docs.join(wanted, "doc_id").select(F.split("text", "\n").alias("lines"), "wanted")
    members = lines.select(F.inline(F.transform(F.array("lines"), lambda x: F.transform("wanted", lambda w: F.struct(w["cluster"].alias("cluster"), w["id"].alias("id"), F.array_join(F.slice(x, w["paragraph"] + 1, w["n_lines"]), "\n").alias("text"))))[0]))
    groups = connected_components(links_in_clusters(members, percent, words))

    grouped = distinct.join(groups, distinct.id == groups.node, "left").select("digest", "first", "copies", F.coalesce("component", "id").alias("group_id"), F.col("component").isNotNull().alias("similar"))
    heads = grouped.where("similar OR copies > 1").groupBy("group_id").agg(F.min("first").alias("head"))
    repeated = grouped.where("similar OR copies > 1").join(heads, "group_id").select("digest", "group_id", "head")
    place = F.struct("doc_id", "paragraph", "n_lines")
    whole = hashed.join(repeated, "digest").select("doc_id", "paragraph", "n_lines", "first_word", "n_words", "group_id", (place == F.col("head")).alias("kept"))
    whole = materialize(whole, "repeated-paragraphs")
    return whole.unionByName(_repeated_passages(blocks.where("bands IS NULL"), whole, shortest))


def _repeated_passages(pieces: DataFrame, whole: DataFrame, shortest: int) -> DataFrame:
    """Passages made of equal pieces, outside the paragraphs that repeat as a whole."""
    place = F.struct("doc_id", "first_word")
    repeated = pieces.groupBy("digest").agg(F.count("*").alias("copies"), F.min(place).alias("head")).where("copies > 1").select("digest", "head")
    found = pieces.join(repeated, "digest").join(whole.select("doc_id", "paragraph"), ["doc_id", "paragraph"], "left_anti")
    in_order = Window.partitionBy("doc_id").orderBy("first_word")
    goes_on = F.col("first_word") == F.lag(F.col("first_word") + F.col("n_words")).over(in_order)
    # negative numbers keep the groups apart from those of whole paragraphs
    group = -F.shiftrightunsigned(F.xxhash64("digest"), 1) - 1
    found = found.select("*", F.when(goes_on, 0).otherwise(1).alias("new"), group.alias("group_id"), (place == F.col("head")).alias("kept"))
    found = found.withColumn("passage", F.sum("new").over(in_order))
    passages = found.groupBy("doc_id", "passage").agg(
        F.min("line").alias("paragraph"), (F.max(F.col("line") + F.col("n_lines")) - F.min("line")).alias("n_lines"), F.min("first_word").alias("first_word"),
        F.sum("n_words").cast("int").alias("n_words"), F.min_by("group_id", "first_word").alias("group_id"), F.every("kept").alias("kept"),
    )
    return passages.where(F.col("n_words") >= shortest).drop("passage")


_HASHED = "doc_id long, paragraph int, line int, n_lines int, first_word int, n_words int, digest binary, bands array<long>"
"""Whole paragraphs, and pieces without bands.  A piece starts in ``line``, in the
paragraph that begins at line ``paragraph``."""


def _hasher(bands: int, rows: int, words: int, shortest: int):
    factors = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)

    def hash_paragraphs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
            cuts = (np.flatnonzero(np.diff(ends // CHUNK_BYTES)) + 1).tolist() if len(ends) else []
            for start, end in zip([0, *cuts], [*cuts, len(batch)]):
                if end > start:
                    yield _hash_block(batch.slice(start, end - start), bands, rows, words, shortest, factors)

    return hash_paragraphs


def _lowest(order: np.ndarray, group: np.ndarray, at: np.ndarray, reach: int) -> np.ndarray:
    """Where ``order`` is lower than anywhere less than ``reach`` away in the same group."""
    lowest = np.ones(len(order), bool)
    for k in range(1, min(reach, len(order))):
        near = (group[k:] == group[:-k]) & (at[k:] - at[:-k] < reach)
        if not near.any():
            break
        earlier = order[:-k] <= order[k:]
        lowest[k:] &= ~(near & earlier)
        lowest[:-k] &= ~(near & ~earlier)
    return lowest


def _paragraph_starts(text: np.ndarray, n_words: np.ndarray, words: np.ndarray, shortest: int) -> np.ndarray:
    """Which lines, none of them blank, begin a paragraph; ``text`` numbers their texts.

    A short line begins one if its first words have the lowest hash among the
    short lines less than ``shortest`` words away, so that two cuts are never
    nearer.  Pieces too short at either end of a run of short lines stay with
    their neighbour.
    """
    short = n_words < shortest
    begins = np.ones(len(text), bool)
    begins[1:] = (text[1:] != text[:-1]) | ~short[1:] | ~short[:-1]
    run, at = np.cumsum(begins) - 1, np.cumsum(n_words) - n_words
    edges = np.append(at[begins], n_words.sum())
    order = np.where(short, mix(words[at] + mix(words[at + (n_words > 1)])), np.uint64(0))
    lowest = _lowest(order, run, at, shortest)
    return begins | (lowest & (at - edges[run] >= shortest) & (edges[run + 1] - at >= shortest))


def _pieces(text: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Start, length and digest of the pieces that the texts are cut into."""
    place = np.arange(len(words))
    begins = _lowest(mix(words + mix(np.roll(words, -1))), text, place, PIECE_CONTEXT + 1)
    begins[1:] |= text[1:] != text[:-1]
    begins[:1] = True
    starts = np.flatnonzero(begins)
    lengths = np.diff(np.append(starts, len(words)))
    inside = mix((place - np.repeat(starts, lengths)).astype(np.uint64) + np.uint64(1))
    sums = [np.add.reduceat(mix(words ^ inside, seed), starts) if len(starts) else words for seed in (1, 2)]
    both = np.column_stack(sums).tobytes()
    return starts, lengths, [both[i : i + 16] for i in range(0, len(both), 16)]


def _hash_block(block: pa.RecordBatch, bands: int, rows: int, size: int, shortest: int, factors: np.ndarray) -> pa.RecordBatch:
    words = np.concatenate([np.empty(0, np.uint64), *word_hashes(block["text"])])
    lines = pc.split_pattern(pc.fill_null(block["text"], ""), "\n")
    many = pc.list_value_length(lines).to_numpy()
    text = np.repeat(np.arange(len(many)), many)
    line = np.arange(len(text)) - np.repeat(np.cumsum(many) - many, many)
    n_words = pc.count_substring_regex(lines.flatten(), r"[^ \t\n\v\f\r]+").to_numpy()
    filled = n_words > 0
    text, line, n_words = text[filled], line[filled], n_words[filled].astype(np.int64)
    at = np.append(0, np.cumsum(n_words))  # each line's first word
    text_at = at[np.searchsorted(text, np.arange(len(many)))]
    bounds = np.append(np.flatnonzero(_paragraph_starts(text, n_words, words, shortest)), len(text))

    long = np.diff(at[bounds]) >= shortest
    first, last = bounds[:-1][long], bounds[1:][long] - 1
    sets = [distinct_grams(words[a:b], size) for a, b in zip(at[first], at[last + 1])]
    starts = np.cumsum([0, *map(len, sets)])
    lowest = np.empty((len(sets), bands * rows), np.uint64)
    if sets:
        tokens = np.concatenate(sets)
        for k, factor in enumerate(factors):
            lowest[:, k] = np.minimum.reduceat(tokens * factor, starts[:-1])
    keys = np.zeros((len(sets), bands), np.uint64)
    for row in range(rows):
        keys = mix(keys + lowest[:, row::rows][:, :bands])
    keys = mix(keys + np.arange(bands, dtype=np.uint64))
    digests = [blake2b(x.tobytes(), digest_size=16).digest() for x in sets]

    begin, length, cut = _pieces(np.repeat(text, n_words), words)
    head = np.searchsorted(at, begin, "right") - 1
    tail = np.searchsorted(at, begin + length - 1, "right") - 1
    owner = bounds[np.searchsorted(bounds, head, "right") - 1]

    ids = block["doc_id"].to_numpy()
    both = lambda x, y, kind=np.int32: pa.array(np.concatenate([x, y]).astype(kind))
    ends = np.append(np.arange(len(sets) + 1), np.full(len(begin), len(sets))) * bands
    listed = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(keys.view(np.int64).ravel()), mask=pa.array(np.arange(len(ends) - 1) >= len(sets)))
    columns = {
        "doc_id": both(ids[text[first]], ids[text[head]], np.int64), "paragraph": both(line[first], line[owner]), "line": both(line[first], line[head]),
        "n_lines": both(line[last] - line[first] + 1, line[tail] - line[head] + 1), "first_word": both(at[first] - text_at[text[first]], begin - text_at[text[head]]),
        "n_words": both(at[last + 1] - at[first], length), "digest": pa.array(digests + cut, pa.binary()), "bands": listed,
    }
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def repeated_document_paragraphs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated paragraphs of all documents."""
    return repeated_paragraphs(spark.read.parquet(f"{tables_dir}/documents.parquet"))
