"""Find secrets in texts with Spark's built-in functions only.

Known shapes (assignments to password-like names, access key ids, long hexadecimal
runs) are found by pattern. Other tokens are tested for randomness: character counts
against an even spread over the inferred alphabet, runs above and below its middle,
correlation of neighbours, and whether its letters follow each other as in the corpus's
words, which sets long words, names and paths apart from random letters. A token counts as random unless the tests reject that, where
the false-discovery rate over all tokens of the corpus is controlled and longer tokens,
about which the tests know more, weigh more.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayer.llm.texts import documents
from assayer.session import stored

_KEY = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
#: Kind, pattern and least length of the secret itself, in the order in which kinds are listed.
KINDS = {
    "assign": (_KEY + "[A-Za-z0-9+/_.=-]+", 12),
    "access": ("AKIA[A-Z0-9]{14,}", 18),
    "hex": ("[0-9a-f]{16,}", 16),
}
#: Tokens tested for randomness: 20 characters or more.
TOKEN = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
#: What is masked as a whole: tokens with a key id or hexadecimal run in them, or random ones.
MASKED_TOKEN = TOKEN.replace("20", "16")
REPLACEMENT = "[secret]"
#: Share of random tokens among those that the tests set aside as ordinary.
FALSE_DISCOVERY_RATE = 0.01

_DIGITS, _LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
#: Alphabets in the order in which they are tried: hexadecimal, letters of one case, base 32
#: and 36, letters of both cases, base 62 and 64.
ALPHABETS = [
    _DIGITS + "abcdef",
    _DIGITS + "ABCDEF",
    _LOWER,
    _LOWER.upper(),
    _LOWER.upper() + "234567",
    _LOWER + _DIGITS,
    _LOWER.upper() + _DIGITS,
    _LOWER.upper() + _LOWER,
    _LOWER.upper() + _LOWER + _DIGITS,
    _LOWER.upper() + _LOWER + _DIGITS + "+/_-",
]
_CHUNK = 256
_STEPS = 50  # classes of the logarithm of a p-value per unit


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda a, x: a + x)


def _sums_before(lengths: Column) -> Column:
    """For each element the sum of those before it, through sums of chunks."""
    starts = F.sequence(F.lit(0), F.floor(F.size(lengths) / _CHUNK).cast("int"))
    chunks = F.transform(starts, lambda c: _sum(F.slice(lengths, c * _CHUNK + 1, F.lit(_CHUNK))))

    def before(_: Column, i: Column) -> Column:
        chunk = F.floor(i / _CHUNK).cast("int")
        return _sum(F.slice(chunks, F.lit(1), chunk)) + _sum(F.slice(lengths, chunk * _CHUNK + 1, i % _CHUNK))

    return F.transform(lengths, before)


def with_matches(df: DataFrame, text: str, pattern: str, name: str) -> DataFrame:
    """Add ``name``: an array of the pattern's matches with ``start`` and ``end`` in code points."""
    gaps, sizes, found = f"{name}_gaps", f"{name}_sizes", f"{name}_found"
    df = df.withColumn(found, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    df = df.withColumn(
        gaps, F.when(F.size(found) > 0, F.transform(F.split(text, pattern, -1), F.length))
    )
    df = df.withColumn(sizes, F.transform(found, lambda m, i: F.get(F.col(gaps), i) + F.length(m)))
    df = df.withColumn(sizes, F.when(F.size(sizes) > 0, _sums_before(F.col(sizes))))

    def place(m: Column, i: Column) -> Column:
        start = F.get(F.col(sizes), i) + F.get(F.col(gaps), i)
        return F.struct(m.alias("match"), start.alias("start"), (start + F.length(m)).alias("end"))

    return df.withColumn(name, F.transform(found, place)).drop(gaps, sizes, found)


def long_enough(kind: str) -> Callable[[Column], Column]:
    """Whether a match of ``kind`` has a secret of the least length."""
    least = KINDS[kind][1]
    if kind == "assign":
        return lambda m: F.length(F.regexp_replace(m, "^" + _KEY, "")) >= least
    return lambda m: F.length(m) >= least


def _on_match(test: Callable[[Column], Column]) -> Callable[[Column], Column]:
    return lambda m: test(m["match"])


def _tail(x: Column) -> Column:
    """Upper tail of chi-squared with three degrees of freedom, to about 1e-7."""
    root = F.sqrt(x / 2)
    t = 1 / (1 + 0.3275911 * root)
    terms = [0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429]  # of the error function
    erfc = F.lit(0.0)
    for c in reversed(terms):
        erfc = (erfc + c) * t
    return (erfc + 2 * root / math.sqrt(math.pi)) * F.exp(-x / 2)


def _letter_pairs(chars: Column) -> Column:
    """For each character a number for it and the one before: 27 times the letter before plus
    the letter, where a is 1 and all that is no letter is 0."""
    letters = F.transform(chars, lambda c: F.position(F.lower(c), F.lit(_LOWER)))
    before = F.concat(F.array(F.lit(0)), F.slice(letters, F.lit(1), F.size(letters) - 1))
    return F.zip_with(before, letters, lambda a, b: 27 * a + b)


def letter_gains(docs: DataFrame, text_col: str = "text") -> list[float]:
    """By number of a letter pair, the logarithm of how much likelier the second letter is
    after the first in these texts than among random letters.

    Tokens that are tested themselves are left out, or random ones would vouch for each other.
    """
    words = F.regexp_extract_all(F.lower(F.regexp_replace(text_col, TOKEN, "")), F.lit("[a-z]+"), F.lit(0))
    counts = docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    pairs = counts.select(F.explode(_letter_pairs(F.split("word", ""))).alias("pair"), "n")
    times = {r.pair: r.n for r in pairs.groupBy("pair").agg(F.sum("n").alias("n")).collect()}
    gains = [0.0] * 27 * 27
    for before in range(0, 27 * 27, 27):
        total = sum(times.get(before + b, 0) for b in range(1, 27))
        for b in range(1, 27):
            gains[before + b] = math.log(26 * (times.get(before + b, 0) + 0.5) / (total + 13))
    return gains


def evidence(tokens: Column, gains: list[float]) -> Column:
    """For each token ``n`` (its length) and ``weight``: minus the logarithm of its p-value
    under the hypothesis that it is random, divided by its length. Higher is more ordinary.

    Random letters are as much likelier in words as ``gains`` says with a chance of at most
    one in that many, so the ratio is a p-value too. The smaller of the two counts, doubled.
    """

    def alphabet(token: Column) -> Column:
        fits = [F.when(F.length(F.translate(token, a, "")) == 0, F.lit(a)) for a in ALPHABETS[:-1]]
        return F.coalesce(*fits, F.lit(ALPHABETS[-1]))

    one = F.transform(tokens, lambda t: F.struct(
        t.alias("token"), F.length(t).alias("n"), alphabet(t).alias("letters"), F.split(t, "").alias("chars")
    ))
    two = F.transform(one, lambda x: F.struct(
        x["n"].alias("n"),
        F.length(x["letters"]).alias("k"),
        F.aggregate(
            F.array_distinct(x["chars"]), F.lit(0.0),
            lambda a, c: a + F.pow(x["n"] - F.length(F.replace(x["token"], c, F.lit(""))), F.lit(2.0)),
        ).alias("squares"),
        F.transform(x["chars"], lambda c: F.position(c, x["letters"]) - (F.length(x["letters"]) + 1) / 2).alias("values"),
        _letter_pairs(x["chars"]).alias("pairs"),
    ))

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, v: a + v)

    def neighbours(x: Column, f: Callable[[Column, Column], Column]) -> Column:
        v = x["values"]
        return F.zip_with(F.slice(v, F.lit(1), x["n"] - 1), F.slice(v, F.lit(2), x["n"] - 1), f)

    three = F.transform(two, lambda x: F.struct(
        x["n"].alias("n"),
        x["k"].alias("k"),
        (x["squares"] * x["k"] / x["n"] - x["n"]).alias("spread"),
        total(F.transform(x["values"], lambda v: (v > 0).cast("double"))).alias("high"),
        total(neighbours(x, lambda a, b: ((a > 0) != (b > 0)).cast("double"))).alias("turns"),
        total(neighbours(x, lambda a, b: a * b)).alias("product"),
        total(F.transform(x["values"], lambda v: v * v)).alias("power"),
        # hexadecimal letters are not spread over all 26
        F.when(x["k"] > 16, total(F.transform(x["pairs"], lambda i: F.get(F.lit(gains), i)))).otherwise(0.0).alias("gain"),
    ))

    def judge(x: Column) -> Column:
        n, k = x["n"], x["k"]
        uneven = F.greatest((x["spread"] - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n), F.lit(0.0))
        both = 2 * x["high"] * (n - x["high"])
        spread = both * (both - n) / (n * n * (n - 1.0))
        runs = F.when(spread > 0, (x["turns"] - both / n) / F.sqrt(spread)).otherwise(F.sqrt(n))
        serial = F.when(x["power"] > 0, x["product"] / x["power"] * F.sqrt(n)).otherwise(F.sqrt(n))
        p = F.least(_tail(uneven * uneven + runs * runs + serial * serial), F.exp(-x["gain"]))
        p = F.greatest(F.least(2 * p, F.lit(1.0)), F.lit(1e-300))
        return F.struct(n.alias("n"), (F.log(n.cast("double")) - F.log(p)).alias("weight"))

    return F.transform(three, judge)


def ordinary_from(found: DataFrame, column: str, rate: float = FALSE_DISCOVERY_RATE) -> float:
    """The least ``weight`` at which a token is set aside as ordinary.

    Weighted Benjamini-Hochberg over all tokens in ``column``. P-values are first counted
    in classes, of which there is a fixed number, so no more rows than that are ranked.
    """
    classes = (
        found.select(F.explode(column).alias("e"))
        .groupBy(F.floor(F.col("e.weight") * _STEPS).alias("class"))
        .agg(F.count("*").alias("tokens"), F.sum("e.n").alias("chars"))
    )
    higher = Window.orderBy(F.desc("class"))
    every = Window.partitionBy()
    ranked = classes.select(
        "class",
        F.sum("tokens").over(higher).alias("rank"),
        F.sum("tokens").over(every).alias("all"),
        F.sum("chars").over(every).alias("chars"),
    )
    # a weight of length / mean length: p * mean / n <= rate * rank / all
    enough = F.log(F.col("chars") / F.col("all")) - F.col("class") / _STEPS <= F.log(rate * F.col("rank") / F.col("all"))
    least = ranked.where(enough).agg(F.min("class")).first()[0]
    return math.inf if least is None else least / _STEPS


def find_secrets(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` plus ``assign``, ``access``, ``hex`` and ``random``: arrays of spans.

    Each span has ``start`` and ``end`` in code points, end exclusive. A NULL text is
    treated as empty. Kept columns named like a kind are replaced.
    """
    keep = [c for c in keep if c not in (*KINDS, "random")]
    df = docs.select(F.struct(F.lit(0).alias("row"), *[F.col(c).alias(f"kept_{c}") for c in keep]).alias("kept"), F.coalesce(text_col, F.lit("")).alias("whole_text"))
    for kind, (pattern, _) in KINDS.items():
        df = with_matches(df, "whole_text", pattern, kind)
        df = df.withColumn(kind, F.filter(kind, _on_match(long_enough(kind))))
    df = with_matches(df, "whole_text", TOKEN, "random").drop("whole_text")
    df = df.withColumn("evidence", evidence(F.transform("random", lambda m: m["match"]), letter_gains(docs, text_col)))
    df = stored(df, "secrets")
    least = ordinary_from(df, "evidence")
    df = df.withColumn("random", F.filter("random", lambda m, i: F.get("evidence", i)["weight"] < least))
    bare = [F.transform(k, lambda m: F.struct(m["start"], m["end"])).alias(k) for k in (*KINDS, "random")]
    return df.select(*[F.col("kept")[f"kept_{c}"].alias(c) for c in keep], *bare)


def _replaced(text: Column, pattern: str, secret: Callable[[Column], Column]) -> Column:
    """``text`` with every match that is a secret replaced."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    new = F.transform(found, lambda m: F.when(secret(m), F.lit(REPLACEMENT)).otherwise(m))
    pieces = F.zip_with(F.split(text, pattern, -1), new, lambda gap, m: F.concat(gap, F.coalesce(m, F.lit(""))))
    return F.when(text.rlike(pattern), F.array_join(pieces, "")).otherwise(text)


def redact_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every secret in the text replaced by a marker; NULL texts stay NULL.

    A key id or hexadecimal run takes the token around it along, so no part of it is left.
    """
    tokens = docs.select(F.regexp_extract_all(text_col, F.lit(TOKEN), F.lit(0)).alias("tokens"))
    gains = letter_gains(docs, text_col)
    least = ordinary_from(tokens.select(evidence(F.col("tokens"), gains).alias("evidence")), "evidence")
    known = "|".join(KINDS[k][0] for k in ("access", "hex"))

    def secret(token: Column) -> Column:
        random = F.get(evidence(F.array(token), gains), F.lit(0))["weight"] < least
        return F.when(token.rlike(known), True).when(token.rlike(TOKEN), random).otherwise(False)

    out = docs.withColumn(text_col, _replaced(F.col(text_col), KINDS["assign"][0], long_enough("assign")))
    return out.withColumn(text_col, _replaced(F.col(text_col), MASKED_TOKEN, secret))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds secrets, by kind."""
    found = find_secrets(documents(spark, data_dir), ["doc_id"])

    def labelled(kind: int) -> Callable[[Column], Column]:
        return lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end"))

    def listed(kinds: list[str]) -> Column:
        spans = F.concat(*[
            F.transform(k, labelled(i)) for i, k in enumerate(kinds)
        ])
        names = F.array(*map(F.lit, kinds))
        return F.array_join(
            F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
        )

    return found.select(
        "doc_id",
        *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(listed([*KINDS]), 256).alias("base_sha256"),
        listed([*KINDS, "random"]).alias("spans"),
    )
