"""Spelling variants against all pairs of words. The texts are made up for the tests."""

from __future__ import annotations

import collections
import random
import re

from assayer.llm.spelling import rotations, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[at:] == b[at + 1 :] or len(a) == len(b) and a[at + 1 :] == b[at + 1 :])


def brute_force(texts):
    runs = [w.translate({c: c + 32 for c in range(65, 91)}) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    n = {w: k for w, k in collections.Counter(runs).items() if len(w) >= 5 and k >= 3}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v)) if vs else None for w, vs in near.items()}
    form = {w: v if v and n[v] >= 2 * n[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def texts():
    rng = random.Random(5)
    words = ["aaaaa", "aaaaaa", "aaaaab", "baaaaa", "ÉCOLE", "école", "éccole", "eccole", "letter", "leter", "lettter", "×÷×÷×"]
    words += ["".join(rng.choices("abé", k=rng.choice((5, 6)))) for _ in range(150)]
    chain = [w for k, w in enumerate(["chain", "chainz", "chainzz", "chainzzz", "chainzzzz"]) for _ in range(3 * 2**k)]
    rows = [" ".join(rng.choices(words, weights=range(len(words), 0, -1), k=60)) for _ in range(40)]
    return [*rows, rows[0], None, "", "  \n", "1234 ?!", " ".join(chain), "Ordinary-ORDINARY_ordinary", "x" * 3000, " ".join(["x" * 3000] * 3)]


def test_variants_equal_all_pairs(spark):
    rows = [(i, t, "kept", 1) for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id int, text string, word string, n int").repartition(3)
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(docs).collect()}
    assert found == brute_force(texts())
    assert found["chain"][1] == "chainzzzz" and len(found) > 60


def test_no_documents(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0


def test_a_prefix_holds_few_words(spark):
    # every word one edit from a hub shares another prefix, so a hub makes no large group
    words = {"aaaaaaaa"} | {"aaaaaaaa"[:i] + c + "aaaaaaaa"[i + 1 :] for i in range(8) for c in "bcdefgh"}
    groups = rotations(spark.createDataFrame([(w, 3) for w in words], "word string, n long")).groupBy("prefix").count()
    assert groups.agg({"count": "max"}).first()[0] <= 9
