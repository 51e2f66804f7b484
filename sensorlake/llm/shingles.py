"""Word shingles of whole texts as 64-bit hashes, computed with numpy on Arrow
buffers.  A word is a run of bytes other than ASCII white space, with A-Z
lower-cased unless asked otherwise."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 21
"""Text bytes hashed at once; bounds the memory of the temporary arrays."""

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_AS_WRITTEN = np.arange(256, dtype=np.uint8)
_LOWER = _AS_WRITTEN.copy()
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A bijective scrambling of 64-bit values; each seed gives another order."""
    x = x ^ np.uint64(seed)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def word_hashes(texts: pa.Array, lower: bool = True) -> Iterator[np.ndarray]:
    """The hashes of each text's words in order; a null text has none."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + CHUNK_BYTES, "right")) - 1)
        yield from _chunk_hashes(data[ends[first] : ends[last]], ends[first : last + 1] - ends[first], _LOWER if lower else _AS_WRITTEN)
        first = last


def _chunk_hashes(data: np.ndarray, ends: np.ndarray, letters: np.ndarray) -> Iterator[np.ndarray]:
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    turns = inside[1:] != inside[:-1]
    starts, stops = turns[:-1] & inside[1:-1], turns[1:] & inside[1:-1]
    edges = ends[(ends > 0) & (ends < len(data))]  # a word never crosses two texts
    starts[edges] |= inside[1:-1][edges]
    stops[edges - 1] |= inside[1:-1][edges - 1]
    starts, stops = np.flatnonzero(starts), np.flatnonzero(stops) + 1
    n = len(data) + 1
    sums = np.zeros(n, np.uint64)
    np.cumsum((letters[data].astype(np.uint64) + np.uint64(1)) * _powers(_BASE, n)[:-1], out=sums[1:])
    hashes = mix((sums[stops] - sums[starts]) * _powers(_INVERSE, n)[starts])
    bounds = np.searchsorted(starts, ends)
    for i in range(len(ends) - 1):
        yield hashes[bounds[i] : bounds[i + 1]]


def grams(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` words; a shorter text is one run."""
    n = len(words)
    if n == 0:
        return words
    width = min(n, size)
    out = np.zeros(n - width + 1, np.uint64)
    for j in range(width):
        out = out * np.uint64(_BASE) + words[j : j + len(out)]
    return mix(out)


def shingle_sets(texts: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """Each text's distinct shingles, sorted by hash."""
    for words in word_hashes(texts):
        yield distinct_grams(words, size)


def distinct_grams(words: np.ndarray, size: int) -> np.ndarray:
    found = np.sort(grams(words, size))
    return found[np.append(True, found[1:] != found[:-1])] if len(found) else found
