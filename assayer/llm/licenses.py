"""Find license notices in texts with Spark's built-in functions only.

Hundreds of ordered rules (see ``license_rules``) would be slow on every text. So a rule is
tried only on texts that have its keyword, and there only at places where its first word
stands. Detections may overlap. Of two of which one lies within the other, the one of the
weaker rule is set aside, and among equals the shorter one.
"""

from __future__ import annotations

import json
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.llm.license_rules import rules
from assayer.llm.texts import documents

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: No match has more words.
LONGEST = 24
#: Words scanned at once; what is compared with each other lies within one such block.
BLOCK = 2000
#: How sure a detection is, by the level of its rule.
CONFIDENCE = {3: 1.0, 2: 0.8, 1: 0.4}
#: Phrases counted wherever they stand, also within longer names, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_RULE = "array<struct<number: int, level: int, label: string, keyword: string, first: string, pattern: string>>"


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _matches(words: Column, offset: Column, places: Column, active: Column) -> Column:
    """What ``active`` rules find at ``places`` in ``words``, of which the first is word ``offset``."""

    def at(place: Column) -> Column:
        ahead = F.array_join(F.slice(words, place["at"] + 1, F.lit(LONGEST)), " ")

        def tried(text: Column) -> Column:
            fitting = F.filter(active, lambda r: r["first"] == place["word"])
            return F.transform(fitting, lambda r: F.struct(r.alias("rule"), F.regexp_substr(text, r["pattern"]).alias("match")))

        start = offset + place["at"]
        return F.transform(F.filter(with_value(ahead, tried), lambda m: m["match"].isNotNull()), lambda m: F.struct(
            start.cast("long").alias("start"),
            (start + F.size(F.split(m["match"], " "))).cast("long").alias("end"),
            m["rule"]["label"].alias("label"),
            m["rule"]["level"].alias("level"),
            m["match"].alias("match"),
            m["rule"]["number"].alias("number"),
        ))

    return F.flatten(F.transform(places, at))


def _weaker(d: Column, e: Column) -> Column:
    """Whether ``e`` sets ``d`` aside."""
    inside = (e["start"] <= d["start"]) & (d["end"] <= e["end"])
    around = (d["start"] <= e["start"]) & (e["end"] <= d["end"])
    same = inside & around
    return F.when(e["level"] != d["level"], (e["level"] > d["level"]) & (inside | around)).otherwise(
        inside & (~same | (e["number"] < d["number"]))
    )


def _scan(words: Column, active: Column) -> Column:
    """Detections of ``active`` rules in ``words``, block by block, each with whether it is ``kept``."""
    firsts = F.array_distinct(F.transform(active, lambda r: r["first"]))

    def block(number: Column, first_words: Column) -> Column:
        # what lies around a block's edge is seen from both sides, and reported by one
        start, end = number * BLOCK, (number + 1) * BLOCK
        offset = F.greatest(start - LONGEST, F.lit(0))
        piece = F.slice(words, offset + 1, end + 2 * LONGEST - offset)

        def judged(w: Column) -> Column:
            marked = F.transform(w, lambda x, i: F.when(F.array_contains(first_words, x), F.struct(x.alias("word"), i.alias("at"))))
            places = F.filter(marked, lambda p: p.isNotNull() & (offset + p["at"] < end + LONGEST))
            return with_value(_matches(w, offset, places, active), lambda ds: F.transform(
                F.filter(ds, lambda d: (d["start"] >= start) & (d["start"] < end)),
                lambda d: d.withField("kept", ~F.exists(ds, lambda e: _weaker(d, e))).dropFields("number"),
            ))

        return with_value(piece, judged)

    blocks = F.sequence(F.lit(0), F.floor((F.size(words) - 1) / BLOCK).cast("int"))
    return with_value(firsts, lambda f: F.flatten(F.transform(blocks, lambda b: block(b, f))))


def find_licenses(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` plus ``n_words`` and ``licenses``, the detections in text order.

    A detection has ``start`` and ``end`` (words from 0, end exclusive), ``label``, ``level``
    (3: exact, 2: by name, 1: a hint), ``match`` and ``kept``, false if a stronger or longer
    one covers it. A NULL or empty text has no words and no detections; texts of any length
    are read whole. Kept columns named like a new one are replaced.
    """
    known = rules()
    table = F.from_json(F.lit(json.dumps(known)), _RULE)
    keywords = F.array(*map(F.lit, sorted({r["keyword"] for r in known})))
    lower = F.translate(F.coalesce(text_col, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)

    def detections(words: Column) -> Column:
        def tried(present: Column) -> Column:
            active = F.filter(table, lambda r: F.array_contains(present, r["keyword"]))
            return F.when(F.size(present) > 0, with_value(active, lambda a: _scan(words, a)))

        return with_value(F.array_intersect(words, keywords), tried)

    found = with_value(
        F.regexp_extract_all(lower, F.lit(WORD), F.lit(0)),
        lambda w: F.struct(F.size(w).cast("long").alias("n_words"), detections(w).alias("licenses")),
    )
    keep = [c for c in keep if c not in ("n_words", "licenses")]
    result = docs.select(*keep, found.alias("found_here"))
    return result.select(*keep, "found_here.n_words", F.coalesce("found_here.licenses", F.array()).alias("licenses"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document names common licenses, and which licenses it is under."""
    phrases = F.array(*map(F.lit, PHRASES))
    found = find_licenses(documents(spark, data_dir), ["doc_id"])
    found = found.withColumns({
        "base": F.filter("licenses", lambda d: F.array_contains(phrases, d["match"]) & (d["level"] == 2)),
        "kept": F.filter("licenses", lambda d: d["kept"]),
    })
    starts = F.transform("base", lambda d: d["start"])

    def labels(*columns: str) -> Column:
        every = F.concat(*[F.transform(c, lambda d: d["label"]) for c in columns])
        return F.array_join(F.array_sort(F.array_distinct(every)), ",")

    sure = F.transform("kept", lambda d: F.element_at(F.create_map(*[F.lit(x) for p in CONFIDENCE.items() for x in p]), d["level"]))
    return found.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels("base").alias("base_labels"),
        labels("base", "kept").alias("labels"),
        F.coalesce(F.array_max(sure), F.lit(0.0)).alias("score"),
    )
