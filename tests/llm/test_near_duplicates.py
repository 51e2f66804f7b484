"""Near-duplicate groups against a brute-force comparison of all texts."""

import random

import pytest

from sensorlake.llm import copies, ngram_join


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected_groups(rows):
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return " ".join(words)


def corpus():
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(4000)}"
    texts = [None, "", " \n\t", "One", "one ", "a b c", "A  b\nc", "a b c d", "É é", "é É"]
    passage = [word() for _ in range(60)]
    texts += [" ".join([*(word() for _ in range(rng.randrange(20, 90))), *passage]) for _ in range(90)]
    for copies_of, size in ((100, 130), (12, 60), (3, 300)):
        base = [word() for _ in range(size)]
        texts += [edited(rng, base, rng.randrange(0, size // 12)) for _ in range(copies_of)]
    texts += texts[-4:] + ["the same line\n" * 400]
    rng.shuffle(texts)
    return list(enumerate(texts, start=7))


@pytest.mark.parametrize("paired, block", [(64, 2048), (4, 16)])
def test_groups_equal_brute_force(spark, monkeypatch, paired, block):
    monkeypatch.setattr(ngram_join, "PAIRED_RUN", paired)
    monkeypatch.setattr(copies, "BLOCK_MEMBERS", block)
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, component_id string, size int").repartition(3)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(docs).collect()}
    assert found == expected_groups(rows)


def test_empty_table(spark):
    assert ngram_join.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_shared_sentences_do_not_chain_unrelated_texts(spark, monkeypatch):
    clustered = []

    def links(members, percent, words):
        clustered.append(members.count())
        return copies.links_in_clusters(members, percent, words)

    monkeypatch.setattr(ngram_join, "PAIRED_RUN", 4)
    monkeypatch.setattr(ngram_join, "links_in_clusters", links)
    sentences = [" ".join(f"s{k}-{j}" for j in range(8)) for k in range(40)]
    # each sentence stands in ten texts or more, but in no partition more than twice
    rows = [(i, " ".join([*(f"w{i}-{j}" for j in range(60)), sentences[i % 30], sentences[30 + i % 10]])) for i in range(300)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 20), "doc_id long, text string")
    assert all(r.doc_id == r.component_id for r in ngram_join.near_duplicates(docs).collect())
    assert clustered == [0]
