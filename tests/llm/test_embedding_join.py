"""Embedding links against all cosines of a small table."""

import numpy as np
import pytest

from sensorlake.llm import embedding_join


def table():
    rng = np.random.default_rng(3)
    rows = [None, [], [0.0] * 8, [1.0, None] + [0.0] * 6, [float("nan")] * 8, [float("inf")] + [1.0] * 7, [1e300] * 8, [1e-300] * 8, [1.0, 2.0], [2.0, 4.0]]
    for spread, n in ((0.02, 60), (0.12, 80), (0.5, 60)):
        base = rng.normal(size=8)
        rows += [(base + spread * rng.normal(size=8)).tolist() for _ in range(n)]
    rows += rows[-3:] + [[-x for x in rows[-1]], [-0.0, 1.0] + [0.0] * 6, [0.0, 1.0] + [0.0] * 6]
    return list(enumerate(rows, start=3))


def expected(rows):
    unit = {}
    for i, v in rows:
        if v and None not in v and np.isfinite(v).all() and any(v):
            x = np.array(v) / np.abs(v).max()
            unit[i] = x / np.linalg.norm(x)
    links = {i: [j for j in unit if i in unit and j != i and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= 0.9] for i, _ in rows}
    group = {i: i for i in links}
    changed = True
    while changed:
        changed = False
        for i in links:
            low = min([group[i], *(group[j] for j in links[i])])
            changed |= low != group[i]
            group[i] = low
    return sorted((i, len(links[i]), group[i], group[i] == i) for i in links)


@pytest.mark.parametrize("block", [4096, 50])
def test_links_equal_all_cosines(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_join, "BLOCK_VECTORS", block)
    rows = table()
    vectors = spark.createDataFrame([(i, v, 1, 2) for i, v in rows], "vec_id long, embedding array<double>, n_links int, component int")
    assert sorted(map(tuple, embedding_join.embedding_groups(vectors).collect())) == expected(rows)


def test_empty_table(spark):
    assert embedding_join.embedding_groups(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []


def test_vectors_that_share_an_id_stay_apart(spark):
    rows = [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.01]), (None, [0.0, -1.0]), (None, None)]  # made up
    found = embedding_join.embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id or 0) for r in found) == [(0, 0, 0), (0, 0, 0), (1, 0, 1), (1, 1, 1), (2, 1, 1)]
