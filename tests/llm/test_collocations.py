import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sensorlake.llm.collocations import PhraseTrie, _encode, collocations


def plain_collocations(rows, least, longest, inside, listed):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for m in range(1, longest + 1):
                counts.update((lang or "und", tuple(words[i : i + m])) for i in range(len(words) - m + 1))
    candidates = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= least}
    out = []
    for lang in total:
        found = []
        for (own, phrase), a in candidates.items():
            if own != lang:
                continue
            longer = [b for (o, p), b in candidates.items() if o == lang and len(p) > len(phrase) and any(p[i : i + len(phrase)] == phrase for i in range(len(p)))]
            if any(100 * b >= inside * a for b in longer):
                continue
            cuts = []
            for k in range(1, len(phrase)):
                left, right = counts[lang, phrase[:k]], counts[lang, phrase[k:]]
                cuts.append((2_000_000 * a // (left + right), k, left, right))
            score, _, left, right = min(cuts)
            found.append((-score, -a, " ".join(phrase).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:listed], 1)]
    return sorted(out)


@pytest.mark.parametrize("trie_phrases,listed", [(2_000_000, 2000), (60, 9)])
def test_matches_a_plain_count(spark, trie_phrases, listed):
    rng = random.Random(3)
    vocabulary = ["a", "B", "b", "ça", "dd", "É", "x-y", "\x00", " ", "the", "THE"]
    breaks = [" "] * 8 + ["  ", "\t", ". ", ",", "\n", " ! ", "\r\n", "\x0b"]
    texts = ["".join(rng.choice(vocabulary) + rng.choice(breaks) for _ in range(rng.randrange(60))) for _ in range(60)]
    rows = [(rng.choice(["en", "fr", None, "und"]), t) for t in texts] + [("en", None), ("de", ""), (None, " . ")]
    docs = spark.createDataFrame([(lang, text, i) for i, (lang, text) in enumerate(rows)], "lang string, text string, phrase int")
    got = sorted(tuple(r) for r in collocations(docs, least=4, listed=listed, trie_phrases=trie_phrases).collect())
    assert got == plain_collocations(rows, 4, 4, 80, listed)
    assert collocations(docs.limit(0)).count() == 0


def test_trie_accepts_its_phrases_only():
    rng = np.random.default_rng(1)
    phrases = np.unique(rng.zipf(1.3, (3000, 3)).clip(max=500) * 7, axis=0)
    trie = PhraseTrie(phrases)
    ids = np.unique(np.append(phrases.ravel(), [1, 2, 10**12]))
    text = np.searchsorted(ids, rng.permutation(phrases).ravel()).astype(np.int32)
    text[rng.random(len(text)) < 0.05] = -1
    known = set(map(tuple, phrases.tolist()))
    said = [None if t < 0 else int(ids[t]) for t in text]
    want = [tuple(said[i : i + 3]) in known for i in range(len(text) - 2)]
    assert (trie.accept(ids, text) >= 0).tolist() == want and any(want)


def test_word_blocks_stay_small_enough_to_work_on_side_by_side():
    texts = pa.RecordBatch.from_pydict({"lang": ["en"] * 80, "text": ["a bc def " * 11_000] * 80})  # 8 MB
    blocks = list(_encode(iter([texts])))
    assert max(b["length"][0].as_py() for b in blocks) < 3_000_000
    assert sum(n for b in blocks for n in b["counts"][0].as_py()) == 80 * 3 * 11_000
