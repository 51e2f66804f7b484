"""Leaked test items in made-up documents."""

import random

import numpy as np

from sensorlake.llm.decontamination import align, leaked_items


def plain_alignment(a, b):
    table = [[0.0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            table[i][j] = max(0, table[i - 1][j - 1] + (1 if a[i - 1] == b[j - 1] else -0.5), table[i - 1][j] - 0.5, table[i][j - 1] - 0.5)
    return max(map(max, table)) / len(a)


def test_alignment_equals_the_plain_table():
    rng = np.random.default_rng(1)
    for _ in range(60):
        a, b = rng.integers(0, 5, rng.integers(1, 15)), rng.integers(0, 5, rng.integers(1, 30))
        assert abs(align(a, b)[0] - plain_alignment(a, b)) < 1e-9


def test_whole_and_edited_copies_are_found(spark):
    rng = random.Random(8)
    words = lambda n: [f"w{rng.randrange(600)}" for _ in range(n)]
    items = [words(rng.randrange(12, 50)) for _ in range(20)]
    docs, expected, places = [], set(), {}
    for i in range(300):
        text = words(rng.randrange(10, 300))
        if i % 3 == 0:
            copy = list(items[i % 20])
            for k in rng.sample(range(len(copy)), len(copy) // 6):
                copy[k] = "edited"
            if i % 2:
                copy = [w.upper() + "," for w in copy]
            at = rng.randrange(len(text))
            text[at:at] = copy
            expected.add((i, i % 20))
            places[i] = at
        elif i % 3 == 1:
            text[5:5] = items[0][:4]
        docs.append((i, " ".join(text), "x"))
    docs += [(400, None, "x"), (401, "", "x"), (402, "Two Words.", "x"), (403, "two words more", "x")]
    tests = [(i, " ".join(t), 1) for i, t in enumerate(items)] + [(50, None, 1), (51, "", 1), (52, "two words", 1), (0, " ".join(items[0]), 1)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, item_id string").repartition(3)
    items_table = spark.createDataFrame(tests, "item_id long, text string, doc_id int")
    found = leaked_items(docs, items_table).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected | {(402, 52)} and len(found) == len(expected) + 1
    for r in found:
        if r.item_id < 50:  # edited words at a copy's ends are not part of the alignment
            length = len(items[r.item_id])
            assert places[r.doc_id] - 2 <= r.first_word and r.last_word <= places[r.doc_id] + length + 1
            assert r.last_word - r.first_word + 1 >= r.score * length
    assert leaked_items(docs.limit(0), items_table).collect() == leaked_items(docs, items_table.limit(0)).collect() == []


def test_an_exact_copy_does_not_hide_an_edited_one(spark):
    item = [f"w{i}" for i in range(30)]
    edited = [f"other{i}" if i % 4 == 3 else w for i, w in enumerate(item)]
    docs = spark.createDataFrame([(i, " ".join(["before", *text, "after"])) for i, text in enumerate([item, edited])], "doc_id long, text string")
    found = leaked_items(docs, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert {r.doc_id: round(r.score, 2) for r in found} == {0: 1.0, 1: 0.65}


def test_every_document_against_every_item(spark):
    """The join finds what aligning all pairs finds, down to every third word replaced."""
    rng = random.Random(12)
    words = lambda n: [f"w{rng.randrange(300)}" for _ in range(n)]
    items, texts = [words(rng.randrange(15, 40)) for _ in range(12)], []
    for i in range(120):
        text = words(rng.randrange(5, 120))
        if i % 2:
            step = rng.randrange(3, 8)
            start = rng.randrange(step)
            text[3:3] = [f"new{k}" if k % step == start else w for k, w in enumerate(items[i % 12])]
        texts.append(text)
    want = {(i, k) for i, text in enumerate(texts) for k, item in enumerate(items) if plain_alignment(item, text) >= 0.5}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = leaked_items(docs, spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want and len(want) > 40
