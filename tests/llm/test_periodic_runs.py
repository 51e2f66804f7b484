import random

import numpy as np
import pytest

from sensorlake.llm.periodic_runs import find_runs, lyndon_lengths, periodic_runs, run_digests


def plain_lyndon_lengths(word):
    out = []
    for i in range(len(word)):
        later = [j for j in range(i + 1, len(word) + 1) if word[j:] < word[i:]]
        out.append(later[0] - i)
    return out


def plain_runs(word, exponent, shortest):
    """All stretches with their smallest period that cannot grow on either side."""
    found = []
    for start in range(len(word)):
        for end in range(start + shortest, len(word) + 1):
            part = word[start:end]
            period = next(p for p in range(1, len(part) + 1) if part[p:] == part[: len(part) - p])
            if len(part) < exponent * period:
                continue
            before = start > 0 and word[start - 1] == word[start - 1 + period]
            after = end < len(word) and word[end] == word[end - period]
            if not before and not after:
                found.append((start, end - start, period))
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_words(rng, size):
    letters = "ab" if rng.random() < 0.5 else "abc"
    word = "".join(rng.choice(letters) for _ in range(size))
    if rng.random() < 0.5:
        cut = rng.randrange(size)
        word = (word[:cut] + word[cut : cut + rng.randrange(1, 5)] * size)[:size]
    return word


def test_lyndon_lengths_match_the_definition():
    rng = random.Random(5)
    for _ in range(300):
        word = made_up_words(rng, rng.randrange(1, 30))
        letters = np.array([ord(c) - 96 for c in word])
        assert lyndon_lengths(letters).tolist() == plain_lyndon_lengths(word), word
        apart = np.concatenate([letters, [0], letters])
        assert lyndon_lengths(apart)[len(word) + 1 :].tolist() == plain_lyndon_lengths(word)


@pytest.mark.parametrize("exponent,shortest", [(4, 6), (2, 2), (3, 5)])
def test_runs_match_the_definition(exponent, shortest):
    rng = random.Random(exponent)
    words = [made_up_words(rng, rng.randrange(1, 40)) for _ in range(150)]
    numbers = np.array([ord(c) for w in words for c in w], np.uint64)
    text = np.repeat(np.arange(len(words)), [len(w) for w in words])
    first, want = 0, []
    for word in words:
        want += [(start + first, length, period) for start, length, period in plain_runs(word, exponent, shortest)]
        first += len(word)
    assert [tuple(r) for r in find_runs(numbers, text, exponent, shortest).tolist()] == want


def test_texts_of_all_kinds(spark):
    # texts made up for the test
    long = "x " + "p q r " * 40_000
    texts = [None, "", " \n", "a a a a a a b", "A a A a A a A a", "one  two\tthree", long, "a a a a a a b"]
    docs = spark.createDataFrame([(i if i else None, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    rows = {r.doc_id: r for r in periodic_runs(docs).collect()}
    assert len(rows) == len(texts)
    assert [tuple(r) for r in rows[3].runs] == [(0, 6, 1)] and rows[3].collapsed == "a b" and rows[7].collapsed == "a b"
    assert [tuple(r) for r in rows[4].runs] == [(0, 8, 2)] and rows[4].collapsed == "A a"
    assert rows[5].collapsed == "one two three" and rows[5].runs == []
    assert [tuple(r) for r in rows[6].runs] == [(1, 120_000, 3)] and rows[6].collapsed == "x p q r"
    for i in (None, 1, 2):
        assert (rows[i].n_words, rows[i].runs, rows[i].collapsed) == (0, [], "")
    digests = {r.doc_id: r for r in run_digests(periodic_runs(docs)).collect()}
    assert (digests[6].n_runs, digests[6].start, digests[6].length, digests[6].period, digests[6].exponent_milli) == (1, 1, 120_000, 3, 40_000_000)
    assert digests[1].start is None and digests[1].runs_sha256 == digests[1].collapsed_sha256
    assert periodic_runs(docs.limit(0)).count() == 0
