"""Removed line runs against a plain search for earlier copies."""

import random

from sensorlake.llm.line_runs import remove_copied_runs


def expected(rows):
    lines = {i: t.split("\n") for i, t in rows if t is not None}
    seen, cut = set(), {i: set() for i in lines}
    for i in sorted(lines):
        for n, line in enumerate(lines[i]):
            if line in seen and line.strip():
                cut[i].add(n)
            seen.add(line)
    pairs = set()
    for i in sorted(lines):
        for n, pair in enumerate(zip(lines[i], lines[i][1:])):
            if pair in pairs:
                cut[i] |= {n, n + 1}
            pairs.add(pair)
    return {i: ("\n".join(x for n, x in enumerate(lines[i]) if n not in cut[i]), len(cut[i])) for i in lines}


def test_later_copies_are_cut(spark):
    rng = random.Random(6)
    pool = [f"short {i}" for i in range(25)] + [f"a line that is long enough to be removed by itself {i}" for i in range(8)]
    texts = ["\n".join(rng.choice(pool) if rng.random() < 0.5 else f"own {rng.random()}" for _ in range(rng.randrange(1, 30))) for _ in range(80)]
    texts += [texts[0], texts[1] + "\nmore", "", "", "\n\n", "same\n" * 3000, "é\U0001f642\r\nx"]
    rng.shuffle(texts)
    rows = list(enumerate(texts)) + [(500, None)]
    docs = spark.createDataFrame([(i, t, 1, "r") for i, t in rows], "doc_id long, text string, line int, `removed_lines` string").repartition(4)
    found = {r.doc_id: (r.text, r.removed_lines) for r in remove_copied_runs(docs).collect()}
    assert found.pop(500) == (None, 0)
    assert found == expected(rows)
    assert remove_copied_runs(docs.limit(0)).collect() == []


def test_single_short_lines_are_cut_and_blank_ones_stay(spark):
    docs = spark.createDataFrame([(1, "a\nMenu\nb\n\nc"), (2, "d\nMenu\ne\n\nf"), (3, "g\n \t\nMenu"), (4, "h\n \t\ni")], "doc_id long, text string")
    found = {r.doc_id: (r.text, r.removed_lines) for r in remove_copied_runs(docs).collect()}
    assert found == {1: ("a\nMenu\nb\n\nc", 0), 2: ("d\ne\n\nf", 1), 3: ("g\n \t", 1), 4: ("h\n \t\ni", 0)}
