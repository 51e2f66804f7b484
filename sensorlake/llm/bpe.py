"""Byte-pair encoding and decoding of whole texts with a vocabulary from a file."""

from __future__ import annotations

import json
import os
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOCABULARY = "word_bpe_49k.json"
BLOCK_CHARACTERS = 6_000_000
"""Text encoded at once in a task; its distinct words share one pair index."""


def byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies:
    visible Latin-1 characters stand for themselves, the rest for U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b) if b in visible else chr(256 + hidden.index(b)) for b in range(256)]


class WordBpe:
    """A lower-casing byte-level BPE vocabulary with word ends, as the tokenizers
    library stores it.  Special tokens inside a text are encoded as themselves."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        vocabulary, end = stored["model"]["vocab"], stored["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.tokens = [""] * (max([*vocabulary.values(), *self.special.values()]) + 1)
        for token, i in [*vocabulary.items(), *self.special.items()]:
            self.tokens[i] = token
        self.inner = np.array([vocabulary[c] for c in byte_characters()], np.int32)
        self.last = np.array([vocabulary[c + end] for c in byte_characters()], np.int32)
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in stored["model"]["merges"]]
        self.left, self.right, self.merged = np.array(merges, np.int64).T
        keys = self.left << 32 | self.right
        self.ranks = np.argsort(keys)
        self.keys = keys[self.ranks]
        pattern = stored["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}")
        self.word = regex.compile(pattern)

    def rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of tokens, or -1."""
        keys = a.astype(np.int64) << 32 | b
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (a >= 0) & (b >= 0), self.ranks[at], -1)

    def words(self, text: str) -> list[str]:
        """The text's words, lower-cased, with special tokens kept whole."""
        find = self.word.findall
        if "<|" not in text:
            return find(_normal(text))
        parts = regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text)
        return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else find(_normal(part)))]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of distinct words, one after another, and where each word ends.

        An index maps each pair to all its positions.  The lowest rank that is
        left is applied at all its positions at once, and the pairs around them
        join the lists of their new ranks.
        """
        data = [b"\0" if w in self.special else w.encode("utf-8", "surrogatepass") for w in words]
        ends = np.cumsum([len(x) for x in data])
        data = np.frombuffer(b"".join(data), np.uint8)
        token = self.inner[data]
        token[ends - 1] = self.last[data[ends - 1]]
        for i in (i for i, w in enumerate(words) if w in self.special):
            token[ends[i] - 1] = self.special[words[i]]
        after, before = np.arange(1, len(token) + 1), np.arange(-1, len(token) - 1)
        after[ends - 1] = -1
        before[ends[:-1]] = before[:1] = -1

        index: dict[int, list[np.ndarray]] = defaultdict(list)

        def enter(at: np.ndarray, queue: list[int] | None) -> None:
            rank = self.rank(token[at], token[after[at]])
            at, rank = at[rank >= 0], rank[rank >= 0]
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            starts = np.flatnonzero(np.append(True, rank[1:] != rank[:-1])) if len(rank) else []
            for start, end in zip(starts, [*starts[1:], len(rank)]):
                r = int(rank[start])
                if queue is not None and r not in index:
                    heappush(queue, r)
                index[r].append(at[start:end])

        enter(np.flatnonzero(after >= 0), None)
        queue = list(index)
        heapify(queue)
        while queue:
            r = heappop(queue)
            lists = index.pop(r)
            at = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
            follower = after[at]
            still = (token[at] == self.left[r]) & (follower >= 0) & (token[follower] == self.right[r])
            at = at[still]
            if self.left[r] == self.right[r]:
                at = _every_other(at, after)
            if not len(at):
                continue
            gone = after[at]
            token[at], token[gone] = self.merged[r], -1
            beyond = after[gone]
            after[at] = beyond
            before[beyond[beyond >= 0]] = at[beyond >= 0]
            ahead = before[at]
            enter(np.unique(np.concatenate([ahead[ahead >= 0], at[beyond >= 0]])), queue)
        kept = np.append(0, np.cumsum(token >= 0))
        return token[token >= 0], kept[ends]


def _every_other(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of positions of a doubled token, those that merge: in a row of equal
    tokens the first with the second, the third with the fourth and so on."""
    joined = np.append(False, after[at[:-1]] == at[1:]) if len(at) else np.empty(0, bool)
    place = np.arange(len(at))
    return at[(place - np.maximum.accumulate(np.where(joined, 0, place))) % 2 == 0]


def _normal(text: str) -> str:
    if text.isascii():
        return text.lower()
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()  # lower() would write a final sigma


def encode_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, ids)``: the token ids of each row's whole text; a null or empty
    text has none.  ``vocabulary`` is a file that the driver can read.  Other
    columns are ignored."""
    bpe = docs.sparkSession.sparkContext.broadcast(WordBpe(vocabulary))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            characters = np.cumsum(pc.fill_null(pc.utf8_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
            cuts = np.flatnonzero(np.diff(characters // BLOCK_CHARACTERS)) + 1 if len(characters) else []
            for start, end in zip([0, *cuts], [*cuts, len(batch)]):
                if end > start:
                    yield _encode_block(batch.slice(start, end - start), bpe.value)

    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return docs.mapInArrow(encode, "doc_id long, ids array<int>")


def _encode_block(block: pa.RecordBatch, bpe: WordBpe) -> pa.RecordBatch:
    """No word spans a space, so each distinct piece between spaces is split into
    words once, and each distinct word is encoded once."""
    pieces = pc.split_pattern(pc.fill_null(block["text"], ""), " ")
    coded = pieces.flatten().dictionary_encode()
    places: dict[str, int] = defaultdict(lambda: len(places))
    words = [[places[w] for w in bpe.words(piece)] for piece in coded.dictionary.to_pylist()]
    ids, ends = bpe.encode_words(list(places)) if places else (np.empty(0, np.int32), np.empty(0, np.int64))
    ids, ends = _joined(ids, ends, np.fromiter(chain.from_iterable(words), np.int64), np.cumsum([len(w) for w in words]))
    ids, ends = _joined(ids, ends, coded.indices.to_numpy(), np.cumsum(pc.list_value_length(pieces).to_numpy()))
    found = pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), ids)
    return pa.RecordBatch.from_arrays([block["doc_id"], found], names=["doc_id", "ids"])


def _joined(values: np.ndarray, ends: np.ndarray, parts: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``values``, which end at ``ends``, put together in the order of
    ``parts``; ``groups`` are the ends of the new runs, counted in parts."""
    many = np.diff(ends, prepend=0)[parts]
    after = np.append(0, np.cumsum(many))
    at = np.arange(after[-1]) + np.repeat(ends[parts] - after[1:], many)
    return values[at], after[groups]


def decode_ids(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``(doc_id, ids, decoded)``: the tokens of ``ids`` joined by one space, word
    ends and special tokens included; no ids give an empty text."""
    tokens = encoded.sparkSession.sparkContext.broadcast(WordBpe(vocabulary).tokens)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings = pa.array(tokens.value)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                ids = part["ids"]
                ends = np.append(0, np.cumsum(pc.list_value_length(ids).to_numpy(zero_copy_only=False))).astype(np.int32)
                decoded = pc.binary_join(pa.ListArray.from_arrays(ends, strings.take(ids.flatten())), " ")
                yield pa.RecordBatch.from_arrays([part["doc_id"], ids, decoded], names=["doc_id", "ids", "decoded"])

    return encoded.mapInArrow(decode, "doc_id long, ids array<int>, decoded string")


def vocabulary_path(name: str = VOCABULARY) -> str:
    """A vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoding_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of the ids and the decoded text of all documents."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    decoded = decode_ids(encode_texts(documents, vocabulary_path()), vocabulary_path())
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
