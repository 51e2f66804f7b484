"""Licence notices and licence expressions in texts, and how far they restrict reuse."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

BASE_NOTICES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
NOTICES = BASE_NOTICES | {
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "dedicated to the public domain": "cc0",
    "all rights reserved": "proprietary",
}
"""Phrases, in lower case and without punctuation, and the licence each stands for."""
TAGS = ("spdx license identifier", "license expression")
"""What stands before a licence expression such as ``MIT OR (GPL-2.0-only AND CC0-1.0)``."""

RESTRICTIONS = {
    "cc0": 0.1, "unlicense": 0.1, "0bsd": 0.1, "mit": 0.2, "bsd": 0.2, "isc": 0.2, "zlib": 0.2, "apache": 0.2, "cc-by": 0.3,
    "mpl": 0.5, "epl": 0.5, "lgpl": 0.5, "cc-by-sa": 0.6, "gpl": 0.7, "agpl": 0.8, "cc-by-nc": 0.9, "cc-by-nd": 0.9,
}
"""How far a licence restricts reuse, by the beginning of its name; others count as 1."""
EXCEPTION = 0.8
"""What is left of a licence's restriction under an exception (``WITH``)."""

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # in lower-cased text
_TOKEN = re.compile(r"[ \t:\"'=]*([()]|[A-Za-z0-9][A-Za-z0-9.+:-]*)")
_BINDS = {"or": 1, "and": 2, "with": 3}

_NOTICE = StructType([StructField("phrase", StringType()), StructField("license", StringType()), StructField("first_word", LongType())])
_FOUND = [
    StructField("n_words", LongType()), StructField("notices", ArrayType(_NOTICE)), StructField("expressions", ArrayType(StringType())),
    StructField("licenses", ArrayType(StringType())), StructField("restriction", DoubleType()),
]


def restriction(license: str) -> float:
    """From 0, free to use, to 1, not to be used; the longest fitting name counts."""
    names = [n for n in RESTRICTIONS if license == n or license.startswith(f"{n}-")]
    return RESTRICTIONS[max(names, key=len)] if names else 1.0


def license_name(identifier: str) -> str:
    """An identifier as a label: ``Apache-2.0`` is ``apache-2`` and ``GPL-2.0-only`` is ``gpl-2``."""
    name = re.sub(r"(-only|-or-later|\+)$", "", identifier.lower().rstrip(".:"))
    return re.sub(r"(-\d+)\.0$", r"\1", name)


def parse_expression(text: str) -> tuple[str, list[str], float] | None:
    """The licence expression that ``text`` begins with: itself in postfix form, its
    licences, and its restriction.  None if there is none.

    Dijkstra's shunting yard: names go to the output at once, operators wait on a
    stack for those that bind tighter.  ``AND`` is as strict as its stricter side,
    ``OR`` as its freer one, and ``WITH`` adds an exception to a licence.  The
    expression ends where no further token fits; an operator without a right side
    is left out and open parentheses are closed there.
    """
    output: list[str] = []
    waiting: list[str] = []
    at, name_next, operator = 0, True, None
    while token := _TOKEN.match(text, at):
        said = token[1]
        binds = _BINDS.get(said.lower())
        if name_next:
            if said == ")" or binds:
                break
            if operator:  # it has a right side now
                while waiting and waiting[-1] != "(" and _BINDS[waiting[-1]] >= _BINDS[operator]:
                    output.append(waiting.pop())
                waiting.append(operator)
                operator = None
            if said == "(":
                waiting.append(said)
            else:
                output.append(said)
                name_next = False
        elif binds:
            operator, name_next = said.lower(), True
        elif said == ")" and "(" in waiting:
            while (top := waiting.pop()) != "(":
                output.append(top)
        else:
            break
        at = token.end()
    output += [x for x in reversed(waiting) if x != "("]
    return evaluate(output)


def evaluate(postfix: list[str]) -> tuple[str, list[str], float] | None:
    """The licences of a postfix expression and how far they restrict together."""
    used: list[str] = []
    licenses: list[str] = []
    values: list[tuple[str, float]] = []
    for token in postfix:
        if token not in _BINDS:
            used.append(token)
            values.append((token, restriction(license_name(token))))
            licenses.append(license_name(token))
            continue
        if len(values) < 2:  # its right side was an empty parenthesis
            continue
        used.append(token)
        (_, left), (name, right) = values[-2:]
        if token == "with":
            licenses.remove(license_name(name))  # an exception is no licence
            right = left * EXCEPTION
        values[-2:] = [("", right if token == "with" else max(left, right) if token == "and" else min(left, right))]
    return (" ".join(used), licenses, values[-1][1]) if values else None


def phrase_automaton(notices: dict[str, str]) -> ahocorasick.Automaton:
    """Finds all phrases and tags at once in words that single spaces surround."""
    automaton = ahocorasick.Automaton()
    for phrase, name in [*notices.items(), *((tag, None) for tag in TAGS)]:
        automaton.add_word(f" {phrase} ", (phrase, name, phrase.count(" ") + 1))
    automaton.make_automaton()
    return automaton


def scan_text(automaton: ahocorasick.Automaton, text: str, words: str) -> tuple:
    """A text's values of the columns that ``scan_licenses`` adds; ``words`` are its
    words in lower case, each with a space before and after it."""
    notices, tags, spaces, counted = [], [], 0, 0
    for end, (phrase, name, size) in automaton.iter(words):
        spaces += words.count(" ", counted, end + 1)
        counted = end + 1
        first = spaces - 1 - size
        if name is None:
            tags.append(first + size - 1)
        else:
            notices.append((first, -size, phrase, name))
    notices.sort()
    licenses, strictest, covered = set(), 0.0, 0
    for first, size, _, name in notices:
        if first - size > covered:  # not inside a longer phrase
            covered = first - size
            licenses.add(name)
            strictest = max(strictest, restriction(name))
    expressions, passed, places = [], 0, _WORD.finditer(text) if tags else iter(())
    for last in tags:
        tag = next(islice(places, last - passed, None))
        passed = last + 1
        line_end = text.find("\n", tag.end())
        if parsed := parse_expression(text[tag.end() : line_end if line_end >= 0 else len(text)]):
            expressions.append(parsed[0])
            licenses.update(parsed[1])
            strictest = max(strictest, parsed[2])
    found = [{"phrase": phrase, "license": name, "first_word": first} for first, _, phrase, name in notices]
    return words.count(" ") - 1, found, expressions, sorted(licenses), strictest


def scan_licenses(docs: DataFrame, notices: dict[str, str] = NOTICES) -> DataFrame:
    """``docs`` with the licences that each text names.

    ``notices`` lists every place where the words of a phrase stand one after
    another, whatever stands between them, with the phrase's first word counted
    from 0.  ``expressions`` are the licence expressions after a tag, up to the end of
    its line, in postfix form.  ``licenses`` are the labels of both, sorted; a phrase
    inside a longer one adds none.  ``restriction`` tells how far the text may not be
    used, from 0 (no notice) to 1; all of its notices hold together.

    Words consist of ASCII letters and digits and of all characters beyond ASCII;
    case does not count for A to Z.  Null and empty texts have no words and no
    notices.  Each row is scanned by itself, so ids may be null or repeated.  Columns
    of the new names are replaced.
    """
    docs = docs.drop(*(f.name for f in _FOUND))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = phrase_automaton(notices)
        types = [pa.int64(), pa.list_(pa.struct([("phrase", pa.string()), ("license", pa.string()), ("first_word", pa.int64())])), pa.list_(pa.string()), pa.list_(pa.string()), pa.float64()]
        for batch in batches:
            texts = batch["text"].fill_null("")
            words = pc.replace_substring_regex(pc.ascii_lower(texts), _BETWEEN_WORDS, " ")
            rows = [scan_text(automaton, t.as_py(), f" {said} " if (said := w.as_py().strip(" ")) else " ") for t, w in zip(texts, words)]
            columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(types)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, *(f.name for f in _FOUND)])

    return docs.mapInArrow(scan, StructType([*docs.schema, *_FOUND]))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences of every document, with the places of the commonest notices."""
    found = scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    base = F.filter("notices", lambda x: x["phrase"].isin(*BASE_NOTICES))
    firsts = F.transform("base", lambda x: x["first_word"])
    return found.withColumn("base", base).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min(firsts).alias("first_word"), F.array_max(firsts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(F.transform("base", lambda x: x["license"]))), ",").alias("base_labels"),
        F.array_join("licenses", ",").alias("labels"), F.col("restriction").alias("score"),
    )
