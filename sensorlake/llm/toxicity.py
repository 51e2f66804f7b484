"""Document toxicity learnt from document labels: sentences are the instances,
and a document is toxic if any of them is."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from string import punctuation
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from sensorlake.session import materialize

TRAINING_DOCUMENTS = 3000
"""Labelled documents of each class that the model is fitted on, at most."""
FEATURE_BITS = 18
ASSOCIATION = 3.0
"""Standard deviations by which a feature must occur more often in toxic
documents than chance gives, to get a weight."""
STEPS, RATE, DECAY = 200, 0.1, 1e-5
TOXIC_SCORE = 0.3
BLOCK_CHARACTERS = 4_000_000
_SCORED = (StructField("score", DoubleType()), StructField("offending", ArrayType(StringType())))


def is_held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


class Words:
    """Texts as numbered distinct words, each with hashed features: the word
    itself and its beginnings of four and five letters."""

    def __init__(self, texts: list[str | None]):
        number: dict[str, int] = defaultdict(lambda: len(number))
        self.split = [(t or "").replace("\n", ". ").split() for t in texts]
        self.texts = [np.fromiter(map(number.__getitem__, words), np.int32, len(words)) for words in self.split]
        plain = [w.lower().strip(punctuation) for w in number]
        mask = (1 << FEATURE_BITS) - 1
        self.features = np.array([[crc32(x.encode("utf-8", "surrogatepass")) & mask for x in (w, f"{w[:4]}*", f"{w[:5]}*")] for w in plain], np.int32).reshape(-1, 3)
        self.ends = np.array([w[-1] in ".!?" for w in number], bool)

    def sentences(self, text: np.ndarray) -> np.ndarray:
        """The number of each word's sentence."""
        ends = self.ends[text]
        return np.cumsum(ends) - ends


def sentence_scores(weights: np.ndarray, words: Words, word_weights: np.ndarray, text: np.ndarray) -> np.ndarray:
    """How likely each sentence of a text is to be toxic; no words count as one sentence."""
    sums = np.bincount(words.sentences(text), weights=word_weights[text]) if len(text) else np.zeros(1)
    return 1 / (1 + np.exp(-np.clip(sums + weights[-1], -30, 30)))


def fit(sizes: np.ndarray, sentence: np.ndarray, feature: np.ndarray, toxic: np.ndarray, importance: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """Feature weights and a final bias that make the noisy-or of the sentence
    scores fit the documents' labels, by gradient descent with momentum.

    ``sizes`` counts each document's sentences, and ``sentence`` and ``feature`` list
    where the features stand, with sentences numbered through all documents."""
    weights = np.zeros((1 << FEATURE_BITS) + 1)
    weights[-1] = -5.0
    if not len(sizes):
        weights[-1] = -30.0
        return weights
    document = np.repeat(np.arange(len(sizes)), sizes)
    known = np.unique(feature)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    importance = importance / importance.sum()
    for step in range(1, steps + 1):
        sums = np.bincount(sentence, weights=weights[feature], minlength=len(document)) + weights[-1]
        score = 1 / (1 + np.exp(-np.clip(sums, -30, 30)))
        clean = np.exp(np.bincount(document, weights=np.log1p(-score)))
        pull = np.where(toxic == 1, -clean / np.maximum(1 - clean, 1e-9), 1.0) * importance
        slope = score * pull[document]
        gradient = np.append(np.bincount(feature, weights=slope[sentence], minlength=len(weights) - 1), slope.sum())
        gradient[known] += DECAY * weights[known]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        weights -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return weights


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many clean and toxic documents each feature occurs."""
    seen = np.zeros((2, 1 << FEATURE_BITS), np.int64)
    for batch in batches:
        words = Words(batch["text"].to_pylist())
        for text, label in zip(words.texts, batch["toxic"].to_pylist()):
            seen[label, np.unique(words.features[text])] += 1
    found = np.flatnonzero(seen.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(seen[0, found]), pa.array(seen[1, found])], names=["feature", "clean", "toxic"])


def _list_features(telling):
    """Each document's label, number of sentences, and places of telling features."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words(batch["text"].to_pylist())
            sizes, sentences, features = [], [], []
            for text in words.texts:
                number, own = words.sentences(text), words.features[text]
                row, column = np.nonzero(telling.value[own])
                sizes.append(int(number[-1]) + 1 if len(text) else 1)
                sentences.append(number[row])
                features.append(own[row, column])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["toxic"].cast(pa.int32()), pa.array(sizes, pa.int32()), pa.array(sentences, pa.list_(pa.int32())), pa.array(features, pa.list_(pa.int32()))],
                names=["doc_id", "toxic", "sentences", "sentence", "feature"],
            )

    return convert


def train(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Weights fitted on at most ``TRAINING_DOCUMENTS`` labelled documents of each
    class, chosen by a hash of their ids; each class weighs as much as it has
    labels.  Rows without an id, a label or a document, and held-out ones, are not
    used; a document with both labels counts once for each.

    The texts stay on the executors.  The driver gets the number of documents
    with each feature, and then the places of the features that tell the classes
    apart."""
    known = labels.where(F.col("toxic").isin(0, 1) & ~is_held_out(F.col("doc_id"))).select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    counts = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    chosen = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS) for k in (0, 1)]
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
    texts = materialize(texts.select(F.col("doc_id").cast("string").alias("doc_id"), "toxic", "text"), "labelled-texts")
    taken = np.zeros(2, np.int64)
    for r in texts.groupBy("toxic").count().collect():
        taken[r.toxic] = r["count"]
    share = taken[1] / max(taken.sum(), 1)
    expected = (F.col("clean") + F.col("toxic")) * share
    seen = texts.mapInArrow(_count_features, "feature long, clean long, toxic long").groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    marks = seen.where((F.col("toxic") >= 2) & (F.col("toxic") - expected >= ASSOCIATION * F.sqrt(expected * (1 - share)))).select("feature").toArrow()
    telling = np.zeros(1 << FEATURE_BITS, bool)
    telling[marks["feature"].to_numpy()] = True

    listed = texts.mapInArrow(_list_features(docs.sparkSession.sparkContext.broadcast(telling)), "doc_id string, toxic int, sentences int, sentence array<int>, feature array<int>")
    rows = listed.toArrow().sort_by([("doc_id", "ascending"), ("toxic", "ascending")]).combine_chunks()
    toxic, sizes = rows["toxic"].to_numpy(), rows["sentences"].to_numpy().astype(np.int64)
    first = np.repeat(np.cumsum(sizes) - sizes, pc.list_value_length(rows["sentence"]).to_numpy())
    sentence, feature = (pc.list_flatten(rows[name]).to_numpy() for name in ("sentence", "feature"))
    importance = np.array([counts.get(k, 0) / max(taken[k], 1) for k in (0, 1)])
    return fit(sizes, first + sentence, feature, toxic, importance[toxic])


def score_toxicity(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, and ``offending``: the sentences that
    score ``TOXIC_SCORE`` or more, in order.  Null and empty texts score as a
    text without known words.  Columns of these names are replaced."""
    docs = docs.drop("score", "offending")
    model = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.cumsum([len(t.as_buffer() or b"") if t.is_valid else 0 for t in batch["text"]])
            cuts = (np.flatnonzero(np.diff(lengths // BLOCK_CHARACTERS)) + 1).tolist() if len(lengths) else []
            for start, end in zip([0, *cuts], [*cuts, len(batch)]):
                part = batch.slice(start, end - start)
                words = Words(part["text"].to_pylist())
                word_weights = model.value[words.features].sum(axis=1)
                scores, offending = [], []
                for split, text in zip(words.split, words.texts):
                    each = sentence_scores(model.value, words, word_weights, text)
                    scores.append(1 - np.exp(np.log1p(-each).sum()))
                    toxic = np.flatnonzero(each >= TOXIC_SCORE) if len(text) else []
                    bounds = np.searchsorted(words.sentences(text), [toxic, np.add(toxic, 1)]).T if len(toxic) else []
                    offending.append([" ".join(split[a:b]) for a, b in bounds])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores, pa.float64()), pa.array(offending, pa.list_(pa.string()))], names=[*part.schema.names, "score", "offending"])

    return docs.mapInArrow(score, StructType([*docs.schema, *_SCORED]))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, with the model fitted on the stored labels."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    scored = score_toxicity(docs, train(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), "offending")
