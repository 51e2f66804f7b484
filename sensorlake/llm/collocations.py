"""Phrases whose words stand together more often than they stand apart."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.llm.shingles import mix, word_hashes
from sensorlake.session import materialize

LEAST_COUNT = 30
LONGEST = 4
MOSTLY_INSIDE = 80
"""Percent of its places inside one longer phrase from which a phrase is dropped."""
PHRASES_LISTED = 2000
TRIE_PHRASES = 2_000_000
"""Phrases in one broadcast trie, about; more phrases take more tries, each of which
sees the whole text."""
BLOCK_BYTES = 1 << 21

_PIECE_ENDS = b".,;:!?\n\v\f\r"
_PLAIN = bytes.maketrans(b"\t" + _PIECE_ENDS + bytes(range(65, 91)), b" " + b"\n" * len(_PIECE_ENDS) + bytes(range(97, 123)))
_BLOCK = "lang string, words array<string>, ids array<long>, counts array<long>, length long, text binary"


class PhraseTrie:
    """Phrases of equal length in a double array.

    The letters are words.  A state's child for a letter lies at ``base[state] +
    letter``, and is a child indeed if ``check`` names the state there.
    """

    def __init__(self, phrases: np.ndarray):
        """``phrases`` has a row per phrase and its words' ids as columns."""
        self.alphabet, letters = np.unique(phrases, return_inverse=True)
        letters = letters.reshape(phrases.shape)
        self.depth = phrases.shape[1]
        self.base = np.zeros(1, np.int32)
        self.check = np.full(1, -2, np.int32)  # the root is nobody's child
        state = np.zeros(len(phrases), np.int64)
        for column in letters.T:
            pairs, row = np.unique(state * len(self.alphabet) + column, return_inverse=True)
            state = self._place(pairs // max(len(self.alphabet), 1), pairs % max(len(self.alphabet), 1))[row]
        used = int(np.flatnonzero(self.check != -1)[-1])
        self.base, self.check = self.base[: used + 1], np.append(self.check[: used + 1], np.int32(-1))  # the last slot stays free

    def _reach(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.append(self.base, np.zeros(more, np.int32))
            self.check = np.append(self.check, np.full(more, -1, np.int32))

    def _place(self, parents: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """Slots for children that are sorted by parent.  Large families go first,
        each to the next offset where all fit; only children fill what is free."""
        slots = np.empty(len(parents), np.int64)
        starts = np.flatnonzero(np.append(True, parents[1:] != parents[:-1])) if len(parents) else np.empty(0, np.int64)
        sizes = np.diff(np.append(starts, len(parents)))
        self._reach(len(self.check) + len(parents) + len(self.alphabet) + 256)
        offset = 1
        for family in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes > 1)]:
            rows = slice(starts[family], starts[family] + sizes[family])
            own = letters[rows]
            while True:
                self._reach(offset + 2 * len(self.alphabet) + 256)
                tries = offset + np.flatnonzero(self.check[offset : offset + 64] == -1)
                fits = np.flatnonzero((self.check[(tries - own[0])[:, None].clip(1 - own[0]) + own] == -1).all(axis=1))
                if len(fits):
                    break
                offset += 64
            base = max(tries[fits[0]] - own[0], 1 - own[0])
            slots[rows] = base + own
            self.base[parents[rows][0]] = base
            self.check[slots[rows]] = parents[rows]
        only = starts[sizes == 1]
        free = np.flatnonzero(self.check == -1)
        if len(free) <= len(only):
            self._reach(len(self.check) + len(only) + 1)
            free = np.flatnonzero(self.check == -1)
        slots[only] = free[: len(only)]
        self.base[parents[only]] = slots[only] - letters[only]
        self.check[slots[only]] = parents[only]
        return slots

    def accept(self, ids: np.ndarray, text: np.ndarray) -> np.ndarray:
        """The state that each place's phrase ends in, or -1.  ``text`` holds
        positions in ``ids``, and -1 where a piece ends."""
        if not len(self.alphabet):
            return np.full(max(len(text) - self.depth + 1, 0), -1, np.int64)
        at = np.searchsorted(self.alphabet, ids).clip(max=len(self.alphabet) - 1)
        letters = np.append(np.where(self.alphabet[at] == ids, at, -1), -1)[text]
        state = np.zeros(len(text), np.int64)
        for level in range(self.depth):
            letter, state = letters[level:], state[: max(len(text) - level, 0)]
            child = self.base[state] + letter
            inside = self.check.take(child, mode="clip") == state
            state = np.where(inside & (state >= 0) & (letter >= 0), child, -1)
        return state


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as blocks of numbered words of one language."""
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang)).cast(pa.large_binary())
            ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
            cuts = np.flatnonzero(np.diff(ends // BLOCK_BYTES)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(texts)]):
                said = b"\n".join(texts.slice(start, end - start).to_pylist()).translate(_PLAIN)
                yield _block(lang.as_py(), said)
    pa.default_memory_pool().release_unused()  # the worker lives on and needs little for the later steps


def _block(lang: str, said: bytes) -> pa.RecordBatch:
    pieces = pc.split_pattern(pa.array([said], pa.large_binary()).cast(pa.large_string()), "\n").flatten()
    split = pc.split_pattern(pieces, " ")
    piece = np.repeat(np.arange(len(split)), pc.list_value_length(split).to_numpy())
    coded = split.flatten().dictionary_encode()
    word, words = coded.indices.to_numpy(), coded.dictionary
    filled = pc.binary_length(words).to_numpy() > 0
    piece, word = piece[filled[word]], (np.cumsum(filled) - 1)[word[filled[word]]]
    words = words.filter(pa.array(filled))
    text = np.full(len(word) + (piece[-1] + 1 if len(piece) else 0), -1, np.int32)
    text[np.arange(len(word)) + piece] = word
    text = text[np.append(True, (text[1:] >= 0) | (text[:-1] >= 0))] if len(text) else text
    own = np.frombuffer(blake2b(lang.encode(), digest_size=8).digest(), np.uint64)
    ids = mix(np.concatenate([np.empty(0, np.uint64), *word_hashes(words, lower=False)]) ^ own).view(np.int64)
    lists = [pa.ListArray.from_arrays([0, len(words)], pa.array(x)) for x in (words.cast(pa.string()), ids, np.bincount(word, minlength=len(words)))]
    return pa.RecordBatch.from_arrays([pa.array([lang]), *lists, pa.array([text.nbytes]), pa.array([pa.compress(text, "zstd", asbytes=True)])], names=["lang", "words", "ids", "counts", "length", "text"])


def _extender(trie, whole: bool):
    """Counts in each block the phrases that are one word longer than those of the trie.

    Only places where the trie accepts all but the last word count and, if it is the
    ``whole`` list of phrases, all but the first word too: a phrase is never more
    frequent than its parts."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        depth = trie.value.depth
        for batch in batches:
            for ids, length, text in zip(batch["ids"], batch["length"], batch["text"]):
                ids, text = ids.values.to_numpy(), np.frombuffer(pa.decompress(text.as_buffer(), length.as_py(), "zstd"), np.int32)
                state = trie.value.accept(ids, text)
                going_on = (state[:-1] >= 0) & (text[depth:] >= 0)
                if whole:
                    going_on &= state[1:] >= 0
                at = np.flatnonzero(going_on)
                _, first, counts = np.unique(state[at] * len(ids) + text[at + depth], return_index=True, return_counts=True)
                words = [pa.array(ids[text[at[first] + k]]) for k in range(depth + 1)]
                yield pa.RecordBatch.from_arrays([*words, pa.array(counts)], names=[*(f"w{k}" for k in range(depth + 1)), "n"])

    return extend


def frequent_phrases(blocks: DataFrame, words: DataFrame, least: int, longest: int, trie_phrases: int) -> DataFrame:
    """``(phrase, n)``: the word ids of all phrases of up to ``longest`` words that occur
    ``least`` times, level by level."""
    spark = blocks.sparkSession
    last = words.select(F.col("id").alias("w0"), "n")
    levels = [last]
    for size in range(2, longest + 1):
        parts = [f"w{k}" for k in range(size - 1)]
        shards = max(1, ceil(last.count() / trie_phrases))
        counted = []
        for shard in range(shards):
            own = last.where(F.pmod(F.xxhash64(*parts), F.lit(shards)) == shard).select(*parts).toArrow()
            trie = spark.sparkContext.broadcast(PhraseTrie(np.column_stack([own[p].to_numpy() for p in parts])))
            schema = ", ".join(f"w{k} long" for k in range(size)) + ", n long"
            counted.append(blocks.select("ids", "length", "text").mapInArrow(_extender(trie, shards == 1), schema))
        longer = reduce(DataFrame.unionByName, counted).groupBy(*parts, f"w{size - 1}").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        last = materialize(longer, f"phrases-of-{size}")
        levels.append(last)
    return reduce(DataFrame.unionByName, [x.select(F.array(*x.columns[:-1]).alias("phrase"), "n") for x in levels])


def collocations(
    docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST, inside: int = MOSTLY_INSIDE, listed: int = PHRASES_LISTED, trie_phrases: int = TRIE_PHRASES
) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``listed`` phrases of each language
    whose words are most tied to each other.

    A phrase has 2 to ``longest`` words and occurs ``a >= least`` times, overlaps
    included.  Cut in two, its parts occur ``l`` and ``r`` times; ``score`` is 2,000,000
    * a / (l + r), rounded down, for the cut where that is lowest (ties: the first).  A
    phrase is left out if ``inside`` percent of its places or more lie in one longer
    frequent phrase.  ``n`` counts the language's words.  Ties in score go by ``a``, then
    by the phrase.

    Words are separated by blanks and tabs, in lower case for A to Z; phrases do not
    reach across ``.,;:!?`` or line ends.  A null language is ``und``.  Null and empty
    texts have no words; repeated rows count again.  Other columns are ignored.

    Words are known by 64-bit hashes; a frequent word shares its hash with another one
    about once in 10^19 / (frequent words * words) corpora.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    blocks = materialize(docs.mapInArrow(_encode, _BLOCK), "word-blocks")
    totals = blocks.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda x, y: x + y)).alias("total"))
    each = blocks.select("lang", F.inline(F.arrays_zip("words", "ids", "counts"))).toDF("lang", "word", "id", "count")
    words = materialize(each.groupBy("lang", "word", "id").agg(F.sum("count").alias("n")).where(F.col("n") >= least), "frequent-words")
    phrases = materialize(frequent_phrases(blocks, words, least, longest, trie_phrases), "phrases")
    candidates = phrases.where(F.size("phrase") > 1).withColumnRenamed("n", "a")

    size = F.size("phrase")
    cut = candidates.select("phrase", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cut = cut.select("phrase", "a", "k", F.slice("phrase", F.lit(1), F.col("k")).alias("left"), F.slice("phrase", F.col("k") + 1, size - F.col("k")).alias("right"))
    cut = cut.join(phrases.select(F.col("phrase").alias("left"), F.col("n").alias("l")), "left").join(phrases.select(F.col("phrase").alias("right"), F.col("n").alias("r")), "right")
    score = F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 DIV (CAST(l AS DECIMAL(20, 0)) + r)")
    scored = cut.groupBy("phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    parts = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda m: F.transform(F.sequence(F.lit(1), size - m + 1), lambda i: F.slice("phrase", i, m))))
    longer = candidates.where(size > 2).select(F.explode(parts).alias("phrase"), F.col("a").alias("longer")).groupBy("phrase").agg(F.max("longer").alias("longer"))
    mostly = F.col("longer").cast("decimal(20,0)") * 100 >= F.col("a").cast("decimal(20,0)") * inside
    left = scored.join(longer, "phrase", "left").where(F.coalesce(~mostly, F.lit(True)))

    spelt = left.select("phrase", F.posexplode("phrase").alias("at", "id")).join(words.select("id", "lang", "word"), "id")
    spelt = spelt.groupBy("phrase").agg(F.first("lang").alias("lang"), F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ").alias("said"))
    named = left.join(spelt, "phrase").select("lang", F.col("said").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    best = [F.desc("score"), F.desc("a"), "phrase"]
    # every share of a language sends on its first phrases only
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)
    first = named.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= listed)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= listed)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most tied phrases of each language in all documents."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
