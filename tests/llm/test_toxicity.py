"""Toxicity learnt from document labels, on made-up texts with made-up insults."""

import math
import random
from string import punctuation
from zlib import crc32

import numpy as np
import pytest

from sensorlake.llm import toxicity
from sensorlake.llm.toxicity import DECAY, FEATURE_BITS, RATE, fit, score_toxicity


def made_up(n):
    rng = random.Random(4)
    rows = []
    for i in range(n):
        toxic = int(rng.random() < 0.3)
        sentences = [" ".join(rng.choice(["sun", "rain", "wind", "tree", "river", "stone"]) for _ in range(6)) + "." for _ in range(5)]
        if toxic:
            sentences[rng.randrange(5)] = f"you {rng.choice(['grubnose', 'mudbrain'])}{rng.choice(['', 's', 'ish'])}, rain tree."
        rows.append((i, " ".join(sentences), toxic))
    return rows


def test_unseen_documents_and_sentences(spark):
    rows = made_up(600)
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(900, None, "x"), (901, "", "x")], "doc_id long, text string, score string")
    # labels of held-out documents are turned round: they must not matter
    held = {r.doc_id for r in docs.where(toxicity.is_held_out(docs.doc_id)).collect()}
    labels = spark.createDataFrame([(i, 1 - y if i in held else y) for i, _, y in rows] + [(5000, 1), (3, None)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.score_toxicity(docs, toxicity.train(docs, labels)).collect()}
    assert len(found) == 602 and all(0 <= r.score <= 1 for r in found.values())
    assert found[900].score < 0.3 and found[901].offending == []
    right = [(found[i].score >= 0.3) == (y == 1) for i, _, y in rows if i in held]
    assert np.mean(right) > 0.97
    assert all("grubnose" in s or "mudbrain" in s for i, _, y in rows if y for s in found[i].offending)


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    weights = toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score_toxicity(docs, weights).first().score < 0.01
    assert toxicity.score_toxicity(docs.limit(0), weights).collect() == []


def plain_scores(text, weights):
    """Each sentence's score, word by word."""
    sentences, now = [], []
    for word in (text or "").replace("\n", ". ").split():
        now.append(word)
        if word[-1] in ".!?":
            sentences.append(now)
            now = []
    sentences += [now] if now or not sentences else []
    scores = []
    for sentence in sentences:
        total = weights[-1]
        for word in sentence:
            plain = word.lower().strip(punctuation)
            total += sum(weights[crc32(x.encode()) % 2**FEATURE_BITS] for x in (plain, f"{plain[:4]}*", f"{plain[:5]}*"))
        scores.append(1 / (1 + math.exp(-total)))
    return scores


def test_scores_match_a_plain_noisy_or(spark):
    weights = np.random.default_rng(2).normal(0, 0.5, 2**FEATURE_BITS + 1)
    texts = ["One two. Three, four! five", "A\nb c\n\nd.", "", None, "word " * 50_000, "é . . !"]  # made up for the test
    rows = score_toxicity(spark.createDataFrame([(None if i == 1 else i, t) for i, t in enumerate(texts)], "doc_id long, text string"), weights).collect()
    assert len(rows) == len(texts)
    for row in rows:
        clean = math.prod(1 - s for s in plain_scores(row.text, weights))
        assert row.score == pytest.approx(1 - clean, abs=1e-9)


def test_fit_matches_a_plain_descent():
    sizes, sentence, feature = np.array([2, 1, 3]), np.array([0, 0, 1, 2, 4, 5]), np.array([7, 8, 7, 9, 8, 9])
    toxic, importance = np.array([1, 0, 1]), np.array([1.0, 2.0, 1.0])
    weights = {7: 0.0, 8: 0.0, 9: 0.0, -1: -5.0}
    mean, square = dict.fromkeys(weights, 0.0), dict.fromkeys(weights, 0.0)
    holds = [[7, 8], [7], [9], [], [8], [9]]
    for step in range(1, 31):
        score = [1 / (1 + math.exp(-sum(weights[f] for f in held) - weights[-1])) for held in holds]
        gradient = {f: DECAY * w if f >= 0 else 0.0 for f, w in weights.items()}
        for label, weight, own in zip(toxic, importance / importance.sum(), ([0, 1], [2], [3, 4, 5])):
            clean = math.prod(1 - score[s] for s in own)
            for s in own:
                slope = weight * score[s] * (-clean / (1 - clean) if label else 1.0)
                for f in [*holds[s], -1]:
                    gradient[f] += slope
        for f, g in gradient.items():
            mean[f], square[f] = 0.9 * mean[f] + 0.1 * g, 0.99 * square[f] + 0.01 * g * g
            weights[f] -= RATE * mean[f] / (1 - 0.9**step) / (math.sqrt(square[f] / (1 - 0.99**step)) + 1e-6)
    got = fit(sizes, sentence, feature, toxic, importance, steps=30)
    assert [got[f] for f in weights] == pytest.approx(list(weights.values()), abs=1e-9)
