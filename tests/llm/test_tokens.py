"""Encoding and decoding against the tokenizers library, and token budgets
against plain sums."""

import random

import pytest

from sensorlake.llm import bpe
from sensorlake.llm.token_counts import length_histogram

PIECES = [*"aabbcdeefghilmnooprsttuw  \n\t'.,!0123ABÉéΣσςİßẞ漢字\U0001f642́\x1c\x85​ ½²٣|<>_-\x00", "'s", "'ll", "<|endoftext|>", "<|startoftext|>", "<|", "the", "ing"]


def test_ids_and_text_equal_the_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(bpe.vocabulary_path())
    rng = random.Random(1)
    texts = ["".join(rng.choice(PIECES) for _ in range(rng.randrange(120))) for _ in range(1500)]
    texts += [None, "", " \n", "a" * 9999, "ha" * 500, "the same words " * 20_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    found = bpe.decode_ids(bpe.encode_texts(docs, bpe.vocabulary_path()), bpe.vocabulary_path()).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert (row.ids, row.decoded) == (ids, library.decode(ids, skip_special_tokens=False))


def test_budgets_equal_plain_sums(spark):
    rng = random.Random(2)
    lengths = [rng.choice([0, 1, 7, 1023, 1024, rng.randrange(9000)]) for _ in range(400)]
    rows = length_histogram(spark.createDataFrame([(n, 1) for n in [*lengths, None]], "n_tokens int, documents int")).collect()
    assert sorted(r.n_tokens for r in rows) == sorted(set(lengths))
    for r in rows:
        fit = [n for n in lengths if n <= r.n_tokens]
        assert (r.documents, r.longer_documents, r.total_tokens) == (lengths.count(r.n_tokens), len(lengths) - len(fit), sum(fit))
        assert r.truncated_tokens == sum(min(n, r.n_tokens) for n in lengths)
        assert r.quantile == pytest.approx(len(fit) / len(lengths))
    assert length_histogram(spark.createDataFrame([], "n_tokens int")).collect() == []
