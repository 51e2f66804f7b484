"""Stretches of a text in which the same words come round again and again."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from sensorlake.llm.shingles import CHUNK_BYTES, word_hashes

EXPONENT, SHORTEST = 4, 6
"""Rounds of its period, and words, that a run has at least."""

_RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])
_FOUND = [StructField("n_words", LongType()), StructField("runs", ArrayType(_RUN)), StructField("collapsed", StringType())]


def lyndon_lengths(letters: np.ndarray) -> np.ndarray:
    """The length of the longest Lyndon word that starts at each place.

    ``letters`` are numbers from 0, where 0 ends a text.  This is the first phase
    of Baier's suffix sorting.  It keeps the places in ordered groups, at first by
    their letter, and takes the groups from the highest down.  Each place of a
    group hands its word to the nearest place on its left that still waits for its
    turn.  Places of one group that were handed equally many copies leave it
    together and form a group right above it.
    """
    n = len(letters)
    by_letter = np.argsort(letters, kind="stable")
    ordered = letters[by_letter]
    cuts = np.flatnonzero(ordered[1:] != ordered[:-1]) + 1
    members = [part.tolist() for part in np.split(by_letter, cuts)] if n else []
    group = np.searchsorted(ordered[np.append(0, cuts)], letters).tolist() if n else []
    ends = 0 if n and ordered[0] == 0 else -1
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    left, right = list(range(-1, n)), list(range(1, n + 1))
    length = [1] * n
    now = len(members) - 1
    while now != ends:
        receivers, copies, size = [], [], 0
        for i in members[now]:
            if group[i] != now:  # it has moved up since
                continue
            size, j, k = length[i], left[i], right[i]
            left[k] = j
            if j < 0:
                continue
            right[j] = k
            if group[j] == ends:
                continue
            if receivers and receivers[-1] == j:
                copies[-1] += 1
            else:
                receivers.append(j)
                copies.append(1)
        members[now] = None
        dealt = zip(copies, receivers)
        if len(copies) < sum(copies):
            dealt = sorted(dealt, key=itemgetter(0), reverse=True)
        moved: dict[tuple[int, int], int] = {}
        for times, j in dealt:
            old = group[j]
            new = moved.get((old, times))
            if new is None:
                new = moved[old, times] = len(members)
                members.append([])
                below.append(old)
                above.append(above[old])
                below[above[old]] = above[old] = new
            members[new].append(j)
            group[j] = new
            length[j] += times * size
        now = below[now]
    return np.array(length, np.int64)


class Extensions:
    """Answers how far two places of a text agree, by the ranks of all its
    stretches whose lengths are powers of two."""

    def __init__(self, letters: np.ndarray, longest: int):
        self.ranks = [letters]
        while 2 << len(self.ranks) <= 2 * longest:
            last, step = self.ranks[-1], 1 << (len(self.ranks) - 1)
            pairs = last[:-step].astype(np.int64) * (int(last.max()) + 1) + last[step:]
            self.ranks.append(np.unique(pairs, return_inverse=True)[1].astype(np.int32))

    def forward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many letters from ``a`` on equal those from ``b`` on, for each ``a < b``."""
        length = np.zeros(len(a), np.int64)
        for level in reversed(range(len(self.ranks))):
            rank = self.ranks[level]
            inside = np.flatnonzero(b + length < len(rank))
            at = length[inside]
            length[inside] += (rank[a[inside] + at] == rank[b[inside] + at]) * (1 << level)
        return length

    def backward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many letters before ``a`` equal those before ``b``, for each ``a < b``."""
        length = np.zeros(len(a), np.int64)
        for level in reversed(range(len(self.ranks))):
            rank, step = self.ranks[level], 1 << level
            inside = np.flatnonzero(a - length >= step)
            at = length[inside] + step
            length[inside] += (rank[a[inside] - at] == rank[b[inside] - at]) * step
        return length


def find_runs(words: np.ndarray, text: np.ndarray, exponent: int = EXPONENT, shortest: int = SHORTEST) -> np.ndarray:
    """``(start, length, period)`` rows of all runs, by start and period.

    ``words`` are numbers, and ``text`` numbers the text that each belongs to;
    starts count from the first word of the first text.  A word that occurs less
    than ``exponent`` times in its stretch cannot be in a run, so the texts are cut
    there until nothing changes.  What is left goes through ``lyndon_lengths``
    under both orders of the words: every run holds a Lyndon word of its period's
    length under one of them, and grows from there as far as words agree.
    """
    place = np.arange(len(words))
    while True:
        begins = np.append(True, (np.diff(place) != 1) | (np.diff(text[place]) != 0))[: len(place)]
        stretch = np.cumsum(begins) - 1
        long = np.bincount(stretch)[stretch] >= max(shortest, exponent) if len(place) else begins
        letters = np.unique(words[place], return_inverse=True)[1]
        _, which, times = np.unique(stretch * (len(place) + 1) + letters, return_inverse=True, return_counts=True)
        kept = long & (times[which] >= exponent)
        if kept.all():
            break
        place = place[kept]
    if not len(place):
        return np.empty((0, 3), np.int64)

    # one line of letters with a gap after each stretch
    at = np.arange(len(place)) + stretch
    line = np.zeros(at[-1] + 2, np.int64)
    line[at] = letters + 1
    sizes = np.bincount(stretch)
    unlike = line.copy()
    unlike[line == 0] = line.max() + 1 + np.arange(len(sizes))
    roots = [lyndon_lengths(line), lyndon_lengths(np.where(line > 0, line.max() + 1 - line, 0))]
    found = np.unique(np.concatenate([np.column_stack([at, r[at]]) for r in roots]), axis=0)
    found = found[found[:, 1] * exponent <= sizes[stretch[np.searchsorted(at, found[:, 0])]]]
    first, period = found.T
    extensions = Extensions(unlike, int(sizes.max()))
    start = first - extensions.backward(first, first + period)
    length = first + period + extensions.forward(first, first + period) - start
    runs = np.column_stack([start, length, period])[length >= np.maximum(shortest, exponent * period)]
    runs = np.unique(runs, axis=0)
    runs[:, 0] = place[np.searchsorted(at, runs[:, 0])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def periodic_runs(docs: DataFrame, exponent: int = EXPONENT, shortest: int = SHORTEST) -> DataFrame:
    """``docs`` with ``n_words``, ``runs`` and ``collapsed``.

    A run is a stretch of words with a smallest period (words that far apart are
    the same), at least ``exponent`` periods and ``shortest`` words long, that no
    neighbouring word continues.  ``runs`` lists each run's first word, counted
    from 0, its length and its period, in that order.  ``collapsed`` is the text
    with one round left of every run, its words joined by single spaces.

    Words are separated by ASCII white space and compared as written.  A null or
    empty text has no words, no runs and an empty collapsed text.  Rows are
    treated one by one, so ids may be null or repeated.  Columns of the new names
    are replaced.
    """
    docs = docs.drop(*(f.name for f in _FOUND))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
            cuts = (np.flatnonzero(np.diff(ends // CHUNK_BYTES)) + 1).tolist() if len(ends) else []
            for start, end in zip([0, *cuts], [*cuts, len(batch)]):
                part = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays([*part.columns, *_search_texts(part["text"], exponent, shortest)], names=[*part.schema.names, *(f.name for f in _FOUND)])

    return docs.mapInArrow(search, StructType([*docs.schema, *_FOUND]))


def _search_texts(texts: pa.Array, exponent: int, shortest: int) -> list[pa.Array]:
    hashes = list(word_hashes(texts, lower=False))
    sizes = np.array([len(x) for x in hashes], np.int64)
    begins = np.cumsum(np.append(0, sizes))
    words = np.concatenate([np.empty(0, np.uint64), *hashes])
    runs = find_runs(words, np.repeat(np.arange(len(sizes)), sizes), exponent, shortest)
    owner = np.searchsorted(begins, runs[:, 0], "right") - 1

    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change) == 0
    repeats = np.zeros(len(sizes), bool)
    repeats[owner] = True
    collapsed = []
    for i, text in enumerate(texts.cast(pa.binary()).fill_null(b"").to_pylist()):
        said = text.split()  # bytes split at ASCII white space only
        if repeats[i]:
            said = compress(said, kept[begins[i] : begins[i + 1]].tolist())
        collapsed.append(b" ".join(said))

    start, length, period = runs.T
    rows = pa.StructArray.from_arrays([pa.array(start - begins[owner]), pa.array(length), pa.array(period)], names=_RUN.names)
    bounds = np.append(0, np.cumsum(np.bincount(owner, minlength=len(sizes)))).astype(np.int32)
    return [pa.array(sizes), pa.ListArray.from_arrays(pa.array(bounds), rows), pa.array(collapsed, pa.binary()).cast(pa.string())]


def run_digests(found: DataFrame) -> DataFrame:
    """Each document's longest run (ties: the first, then the shorter period), and
    digests of all its runs and of its collapsed text."""
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r.alias("run"))))["run"]
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"), best["length"].alias("length"), best["period"].alias("period"),
        F.floor(1000 * best["length"] / best["period"]).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
