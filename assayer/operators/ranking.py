"""Global and per-key ranks over two orders of the same pair of columns.

Exact repeats of a (a, b) pair share both ranks, so the table is first reduced
to distinct pairs with a weight (a map-side combined aggregation: a group of
copies, however large, becomes one row per map task before the shuffle). Ranks
are then prefix sums of the weights over range buckets, never a window over
the whole table in one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayer.operators.scan import keyed_prefix_count


def pair_ranks(
    df: DataFrame,
    a: str,
    b: str,
    keys: list[str] | tuple[str, ...] = (),
    rank_ab: str = "rank_ab",
    rank_ba: str = "rank_ba",
    n_buckets: int | None = None,
) -> DataFrame:
    """Distinct (keys, a, b) with ``weight`` (row count) and two ranks within keys:
    ``rank_ab`` ordered by a then b, ``rank_ba`` by b then a, NULLs first.

    A rank is 1 plus the number of rows strictly before, so equal rows share it.
    """
    keys = list(keys)
    source = df.select(*keys, a, b)
    pairs = source.groupBy(*keys, a, b).agg(F.count(F.lit(1)).alias("weight"))
    ranked = keyed_prefix_count(
        pairs, keys, [a, b], weight="weight", out="_before_ab", n_buckets=n_buckets
    )
    ranked = keyed_prefix_count(
        ranked, keys, [b, a], weight="weight", out="_before_ba", n_buckets=n_buckets
    )
    return ranked.select(
        *keys,
        a,
        b,
        "weight",
        (F.col("_before_ab") + 1).alias(rank_ab),
        (F.col("_before_ba") + 1).alias(rank_ba),
    )


def rows_with_ranks(
    df: DataFrame,
    ranks: DataFrame,
    a: str,
    b: str,
    keys: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """Attach pair ranks back to every row (NULL-safe on a and b).

    A shuffle join on the pair; a pair with very many copies is a skewed key
    that adaptive execution splits.
    """
    keys = list(keys)
    join_cols = keys + [a, b]
    extra = [c for c in ranks.columns if c not in join_cols and c != "weight"]
    r = ranks.select(*[F.col(c).alias(f"_r_{c}") for c in join_cols], *extra)
    cond = [df[c].eqNullSafe(r[f"_r_{c}"]) for c in join_cols]
    joined = df.join(r, cond, "inner")
    return joined.select(*[df[c] for c in df.columns], *[r[c] for c in extra])
