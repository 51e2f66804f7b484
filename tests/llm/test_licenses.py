import re

import pytest

from sensorlake.llm.licenses import BASE_NOTICES, NOTICES, document_licenses, parse_expression, scan_licenses

# notices and texts made up for the test
TEXTS = [
    None,
    "",
    "...",
    "Released under the MIT License.",
    "CC BY-NC 4.0, cc by nc. (C.C.) cc\nby\tnc under the mit license apache license, version 2.0",
    "under the mit licensed; xunder the mit license; under the mit licenseé",
    "Élan CC BY-SA 4.0",
    "code\n# SPDX-License-Identifier: MIT OR (GPL-2.0-only AND Apache-2.0) */ more\nSPDX license identifier",
    "word " * 30_000 + "All rights reserved",
]


def test_places_match_a_plain_search(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string")
    rows = {r.doc_id: r for r in scan_licenses(docs).collect()}
    for i, text in enumerate(TEXTS):
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        want = sorted((k, p) for p in NOTICES for k in range(len(words)) if words[k : k + len(p.split())] == p.split())
        assert rows[i].n_words == len(words)
        assert sorted((x.first_word, x.phrase) for x in rows[i].notices) == want
    assert rows[4].licenses == ["apache-2", "cc-by-nc", "mit"]
    assert rows[6].licenses == ["cc-by-sa"]
    assert rows[7].expressions == ["MIT GPL-2.0-only Apache-2.0 and or"] and rows[7].licenses == ["apache-2", "gpl-2", "mit"] and rows[7].restriction == 0.2
    assert rows[8].restriction == 1.0 and rows[1].restriction == 0.0


@pytest.mark.parametrize("text,postfix,value", [
    (": MIT", "MIT", 0.2),
    ("MIT AND GPL-3.0-only OR CC0-1.0", "MIT GPL-3.0-only and CC0-1.0 or", 0.1),
    ("MIT and (GPL-3.0-only or CC0-1.0)", "MIT GPL-3.0-only CC0-1.0 or and", 0.2),
    ("GPL-2.0-only WITH Classpath-exception-2.0 AND MIT", "GPL-2.0-only Classpath-exception-2.0 with MIT and", 0.7 * 0.8),
    ("MIT OR", "MIT", 0.2),
    ("(MIT OR Unknown-1", "MIT Unknown-1 or", 0.2),
    ("MIT) Apache-2.0", "MIT", 0.2),
    ("MIT OR ()", "MIT", 0.2),
])
def test_expressions(text, postfix, value):
    assert parse_expression(text)[0] == postfix
    assert parse_expression(text)[2] == pytest.approx(value)


def test_no_expression():
    assert parse_expression("") is None and parse_expression(": and MIT") is None and parse_expression("()") is None


def test_report_keeps_base_labels(spark, tmp_path):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, labels string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in document_licenses(spark, str(tmp_path)).collect()}
    # cc by nc 4 0 cc by nc c c cc by nc under the mit license apache license version 2 0
    assert (rows[4].n_base, rows[4].first_word, rows[4].last_word) == (5, 0, 17)
    assert rows[4].base_labels == "apache-2,cc-by-nc,mit" and rows[0].first_word is None and rows[0].base_labels == ""
    for r in rows.values():
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
    assert set(BASE_NOTICES.values()) == {"mit", "apache-2", "cc-by-nc"}
    assert scan_licenses(docs.limit(0)).count() == 0
