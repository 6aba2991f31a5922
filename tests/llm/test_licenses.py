"""License detection on notices made up for the tests, and phrases against a plain search."""

from __future__ import annotations

import re

import pytest

from assayer.llm.license_rules import rules
from assayer.llm.licenses import BLOCK, LONGEST, PHRASES, document_licenses, find_licenses

SCHEMA = "doc_id int, text string, licenses string, n_words string"
LABELLED = {
    "Licensed under the Apache License,\n * Version 2.0.": ["apache-2.0"],
    "under the GNU Lesser General Public License v2.1, or (at your option) any later version": ["lgpl-2.1-or-later"],
    "either version 3 of the License, or (at your option) any later version": ["gpl-3.0-or-later"],
    "SPDX-License-Identifier: GPL-2.0-only": ["gpl-2.0"],
    "The MIT Licence and CC BY-NC-SA 4.0": ["mit", "cc-by-nc-sa-4.0"],
    "released under the Ministry of Silly Walks license": ["other"],
    "released under the terms of the MIT license": ["mit"],
    "mit der Lizenz, apache helicopters, a driving license": [],
    "smith license mit licenses": [],
    "": [],
}


def kept(row) -> list[str]:
    return [d.label for d in row.licenses if d.kept]


def test_labels(spark):
    docs = spark.createDataFrame([(i, t, "old", "old") for i, t in enumerate([*LABELLED, None])], SCHEMA)
    found = find_licenses(docs, ["doc_id", "n_words", "licenses"]).orderBy("doc_id").collect()
    assert [kept(r) for r in found] == [*LABELLED.values(), []]
    assert found[-1].n_words == 0 and found[-1].licenses == []
    assert find_licenses(docs.limit(0), ["doc_id"]).count() == 0


@pytest.mark.parametrize("before", [BLOCK - 30, BLOCK - 5, BLOCK - 1, BLOCK, 2 * BLOCK - LONGEST])
def test_block_edges(spark, before):
    text = "word " * before + "gnu general public license version 2 or any later version " + "word " * BLOCK + "MIT License"
    (row,) = find_licenses(spark.createDataFrame([(text,)], "text string"), []).collect()
    assert [(d.label, d.start, d.end) for d in row.licenses if d.kept] == [
        ("gpl-2.0-or-later", before, before + 10), ("mit", before + 10 + BLOCK, before + 12 + BLOCK)
    ]


def test_phrases_in_the_given_documents(spark, sf001):
    texts = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    found = {r.doc_id: r for r in document_licenses(spark, sf001).collect()}
    assert len(found) == len(texts)
    for doc_id, text in texts:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        places = [
            (i, label) for phrase, label in PHRASES.items() if phrase.split()[0] in words
            for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()
        ]
        r, starts = found[doc_id], [i for i, _ in places]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == (min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_rules_can_be_found():
    """A match always has the rule's keyword and first word, and no more words than are read."""
    assert len(rules()) > 300
    for rule in rules():
        needed = re.sub(r"\(\?:[^()]*(?:\([^()]*\)[^()]*)*\)(?:[?*]|\{\d,\d\})?", "", rule["pattern"])
        assert rule["keyword"] in re.findall(r"\w+", needed), rule
        assert len(rule["pattern"].split()) <= LONGEST
