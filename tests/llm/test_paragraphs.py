"""Repeated paragraphs against a comparison of all pairs."""

import random

from sensorlake.llm.paragraphs import repeated_paragraphs, tune_bands


def shingles(line):
    words = line.lower().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_bands_reach_the_recall():
    bands, rows = tune_bands(75)
    assert rows > 1 and 1 - (1 - 0.75**rows) ** bands >= 0.99


def test_repeats_are_grouped(spark):
    rng = random.Random(9)
    words = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    passages = [words(rng.randrange(20, 90)) for _ in range(12)]
    docs = []
    for i in range(120):
        lines = [" ".join(words(rng.randrange(1, 60))) for _ in range(rng.randrange(1, 6))] + ["short line"]
        if i % 2:
            passage = list(passages[rng.randrange(12)])
            if i % 4 == 1:
                passage[-1] = f"edited{i}"
            lines.insert(rng.randrange(len(lines)), " ".join(passage))
        docs.append((i, "\n".join(lines), "x"))
    docs += [(500, None, "x"), (501, "", "x"), (502, "\n\n", "x")]
    parts = [(i, n, shingles(p)) for i, t, _ in docs if t for n, p in enumerate(t.split("\n")) if len(p.split()) >= 20]
    group = {(i, n): (i, n) for i, n, _ in parts}
    partners = set()
    for a, x, s in parts:
        for b, y, t in parts:
            if (a, x) < (b, y) and 100 * len(s & t) >= 75 * len(s | t):
                partners |= {(a, x), (b, y)}
                low, high = sorted((group[a, x], group[b, y]))
                group = {k: low if g == high else g for k, g in group.items()}
    table = spark.createDataFrame(docs, "doc_id long, text string, paragraph string").repartition(3)
    found = repeated_paragraphs(table).collect()
    assert {(r.doc_id, r.paragraph) for r in found} == partners and len(found) == len(partners)
    heads = {r.group_id: (r.doc_id, r.paragraph) for r in found if r.kept}
    assert {(r.doc_id, r.paragraph): heads[r.group_id] for r in found} == {k: group[k] for k in partners}
    assert repeated_paragraphs(table.limit(0)).collect() == []


def test_passages_of_short_lines_are_found(spark):
    rng = random.Random(4)
    lines = lambda n, width: [" ".join(f"w{rng.randrange(3000)}" for _ in range(width)) for _ in range(n)]
    block, licence = [*lines(2, 14), "", *lines(2, 13)], lines(40, 12)
    docs = [lines(1, 30) + block + lines(1, 40), lines(3, 50) + block, lines(1, 30) + licence, lines(7, 9) + licence + lines(5, 11), lines(30, 12)]
    table = spark.createDataFrame([(i, "\n".join(x)) for i, x in enumerate(docs)], "doc_id long, text string")
    found = repeated_paragraphs(table).collect()
    covered = {i: {n for r in found if r.doc_id == i for n in range(r.paragraph, r.paragraph + r.n_lines)} for i in range(5)}
    assert covered[0] == set(range(1, 6)) and covered[1] == set(range(3, 8)) and not covered[4]
    assert len(covered[2]) >= 30 and len(covered[3] & set(range(7, 47))) >= 30
    assert all(r.n_words >= 20 and r.kept == (r.doc_id in (0, 2)) for r in found)


def test_passages_inside_longer_lines_are_found(spark):
    rng = random.Random(11)
    words = lambda n: " ".join(f"w{rng.randrange(3000)}" for _ in range(n))
    found_in = 0
    docs, passages = [], [words(60) for _ in range(50)]
    for i, passage in enumerate(passages):  # each inside lines of 180 words of four documents
        docs += [(4 * i + k, f"{words(12)}\n{words(20 + 25 * k)} {passage} {words(100 - 25 * k)}") for k in range(4)]
    docs += [(1000 + i, words(180)) for i in range(50)]
    found = repeated_paragraphs(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert len(found) == len({r.doc_id for r in found}) and all(r.doc_id < 1000 for r in found)
    for r in found:
        text = dict(docs)[r.doc_id].split()
        assert " ".join(text[r.first_word : r.first_word + r.n_words]) in passages[r.doc_id // 4]
        assert (r.paragraph, r.n_lines, r.kept) == (1, 1, r.doc_id % 4 == 0)
        found_in += 1
    assert found_in >= 0.95 * 200
