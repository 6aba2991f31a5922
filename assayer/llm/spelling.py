"""Group the spelling variants of the words of a corpus.

Mark the end of a word and rotate it: what surrounds any one of its characters is then a
prefix. Words that differ in one replaced character share the rotation that stops before
it, and a word that lacks the character is that rotation itself. So all words one edit
apart meet under a common prefix, no two words are compared that aren't, and a prefix has
at most one word for each letter of the alphabet, plus one.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assayer.session import stored

#: Latin letters, lower-case ones of ASCII only.
LETTERS = "a-zÀ-ÿ"
LEAST_LENGTH = 5
LEAST_COUNT = 3
#: Rotations of so many letters or more are told apart by their digests.
LONG = 64
#: Ends a word before it is rotated; no letter.
END = "$"


def word_counts(
    docs: DataFrame, text_col: str = "text", least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT
) -> DataFrame:
    """``word`` and ``n``: runs of Latin letters in whole texts, A to Z in lower case."""
    lower = F.translate(text_col, string.ascii_uppercase, string.ascii_lowercase)
    found = F.regexp_extract_all(lower, F.lit(f"[{LETTERS}]{{{least_length},}}"), F.lit(0))
    counts = docs.select(F.explode(found).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= least_count)


def rotations(words: DataFrame) -> DataFrame:
    """Every word under each prefix where it may meet words one edit apart.

    A ``shorter`` row is a whole rotation. Any other leaves out the last character, the
    edited one; ``counted`` marks the first of equal neighbours, as leaving out another of
    them gives the same shorter word once more.
    """
    word, size = F.col("word"), F.length("word")

    def around(skipped: int):
        def rotation(i):
            key = F.concat(F.substring(word, i + 1 + skipped, size), F.lit(END), F.substring(word, F.lit(1), i))
            # digests of long ones meet just as well, and a word of any length stays small
            key = F.when(size - skipped < LONG, key).otherwise(F.md5(key.cast("binary")))
            again = (i > 0) & (F.substring(word, i, F.lit(1)) == F.substring(word, i + 1, F.lit(1)))
            return F.struct(key.alias("prefix"), F.lit(not skipped).alias("shorter"), (~again).alias("counted"))

        return F.transform(F.sequence(F.lit(0), size - skipped), rotation)

    return words.select("word", "n", F.inline(F.concat(around(0), around(1))))


def near_words(words: DataFrame) -> DataFrame:
    """For each word with words one edit apart, their number ``n_near`` and the ``best`` of them.

    The best is the most frequent one, the first in code-point order among equals.
    """
    group = Window.partitionBy("prefix")
    ranked = group.orderBy(F.desc("n"), "word")
    one = F.struct((-F.col("n")).alias("less"), F.col("word").alias("form"))
    longer = F.count_if(~F.col("shorter")).over(group)
    seen = rotations(words).select(
        "word",
        F.when(F.col("shorter"), F.count_if(~F.col("shorter") & F.col("counted")).over(group))
        .otherwise(longer - 1 + F.when(F.col("counted"), F.count_if("shorter").over(group)).otherwise(0))
        .alias("near"),
        F.when(F.row_number().over(ranked) == 1, F.lead(one).over(ranked))
        .otherwise(F.first(one).over(ranked))
        .alias("best"),
    )
    return seen.where("best IS NOT NULL").groupBy("word").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where following ``form`` from each word ends.

    Each round doubles the steps taken. A form is at least twice as frequent as the word, so
    even the longest chain takes six rounds.
    """
    steps = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        went = steps.join(further, "root", "left")
        went = stored(went.select("word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("moved")), "forms")
        steps = went.select("word", "root")
        if went.where("moved").isEmpty():
            return steps


def spelling_variants(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The frequent words of ``docs`` with the more usual spelling of each, if there is one.

    ``n`` counts the word in all texts and ``n_near`` the words one inserted, deleted or
    replaced character apart. ``form`` is the most frequent of those if it occurs at least
    twice as often as the word, ``form_n`` its count, and ``root`` the end of the chain of
    forms, the word itself if it has none. NULL and empty texts have no words. Only the text
    column is read, repeated rows count again, and no document gives an empty table.
    """
    words = stored(word_counts(docs, text_col), "words")
    usual = -F.col("best.less")
    found = words.join(near_words(words), "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(usual >= 2 * F.col("n"), F.col("best.form")).alias("form"),
        F.when(usual >= 2 * F.col("n"), usual).alias("form_n"),
    )
    found = stored(found, "variants")
    roots = last_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
