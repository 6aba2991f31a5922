"""Dataset checks: distinct-count parity, order agreement, strict one-to-one keys,
per-key id/time order, and array order.

Each check is a handful of aggregations; verdicts are booleans where true means
failed. Checks that share a scan share one aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayer.functions.labels import ONE_TO_ONE_LABEL, ORDER_LABEL, PARITY_LABEL
from assayer.operators.ranking import pair_ranks
from assayer.operators.scan import keyed_max_before, range_slices
from assayer.sources.schemas import INFO_TYPE


def distinct_parity(df: DataFrame, a: str, b: str, label: str = PARITY_LABEL) -> DataFrame:
    """One row: exact distinct non-NULL counts of ``a`` and ``b``; failed when they differ.

    Exact counts (an approximation could flip the verdict). Repeats and an empty
    table pass. Weaker than its label: ``one_to_one_check`` is the strict form.
    """
    agg = df.agg(
        F.count_distinct(a).alias("n_a"),
        F.count_distinct(b).alias("n_b"),
    )
    return agg.select(
        F.lit(label).alias("test_id"),
        F.col("n_a").alias(f"n_{a}s"),
        F.col("n_b").alias(f"n_{b}"),
        (F.col("n_a") != F.col("n_b")).alias("isFailed"),
    )


def order_agreement(
    df: DataFrame,
    a: str,
    b: str,
    label: str = ORDER_LABEL,
    keys: list[str] | tuple[str, ...] = (),
    n_buckets: int | None = None,
) -> DataFrame:
    """Rank rows by a then b and by b then a (NULLs first, shared ranks for ties);
    count rows whose two ranks differ. One row (per key with ``keys``):
    ``test_id``, ``n_differ``, ``isFailed``. An empty table passes."""
    keys = list(keys)
    ranks = pair_ranks(df, a, b, keys=keys, n_buckets=n_buckets)
    differ = F.when(F.col("rank_ab") != F.col("rank_ba"), F.col("weight")).otherwise(0)
    if keys:
        agg = ranks.groupBy(*keys).agg(F.sum(differ).cast("long").alias("n_differ"))
    else:
        agg = ranks.agg(F.coalesce(F.sum(differ), F.lit(0)).cast("long").alias("n_differ"))
    return agg.select(
        *keys,
        F.lit(label).alias("test_id"),
        "n_differ",
        (F.col("n_differ") > 0).alias("isFailed"),
    )


def orders_disagree(
    df: DataFrame,
    ts: str,
    id_col: str,
    keys: list[str] | tuple[str, ...] = (),
    parts: dict[str, Column] | None = None,
) -> DataFrame:
    """The verdict of ``order_agreement`` alone, which needs no ranks.

    The two orders differ if some row has a smaller id but a later time than another one
    (NULLs are smallest). ``parts`` may name several sets of rows by a condition; each gets
    a column of its own, by default ``isFailed`` over all rows. One row, or one per key.
    """
    keys, parts = list(keys), parts or {"isFailed": F.lit(True)}
    least = F.lit(-(2**63))
    us = F.coalesce(F.unix_micros(ts), least)
    # rows that share an id agree with each other, so the first and last time of an id will do
    ids = df.groupBy(*keys, F.coalesce(id_col, least).alias("_id")).agg(
        *[f(F.when(c, us)).alias(f"{f.__name__}_{p}") for p, c in parts.items() for f in (F.min, F.max)]
    )

    def later_before(order: list[str], within: list[str]) -> dict[str, Column]:
        before = Window.partitionBy(*within).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return {p: F.col(f"min_{p}") < F.max(f"max_{p}").over(before) for p in parts}

    rows = range_slices(ids, "_id", "_range")
    ranges = (
        rows.withColumns({f"_{p}": c for p, c in later_before(["_id"], [*keys, "_range"]).items()})
        .groupBy(*keys, "_range")
        .agg(*[
            c for p in parts
            for c in (F.bool_or(f"_{p}").alias(f"_{p}"), F.min(f"min_{p}").alias(f"min_{p}"), F.max(f"max_{p}").alias(f"max_{p}"))
        ])
    )
    # a key has at most as many ranges as there are shuffle partitions
    across = ranges.withColumns({f"_across_{p}": c for p, c in later_before(["_range"], keys).items()})
    failed = [F.coalesce(F.bool_or(F.col(f"_{p}")) | F.bool_or(F.col(f"_across_{p}")), F.bool_or(f"_{p}"), F.bool_or(f"_across_{p}"), F.lit(False)).alias(p) for p in parts]
    return across.groupBy(*keys).agg(*failed)


def one_to_one_keys(df: DataFrame, a: str = "transaction_id", b: str = "created_at") -> DataFrame:
    """Values breaking a strict one-to-one pairing of ``a`` and ``b``.

    side ``a``: each non-NULL ``a`` with more than one row or more than one
    distinct non-NULL ``b`` (so exact repeats show up here). side ``b``: each
    non-NULL ``b`` with more than one distinct non-NULL ``a``.
    """
    by_a = (
        df.where(F.col(a).isNotNull())
        .groupBy(a)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(b).alias("n_other"))
        .where((F.col("n_rows") > 1) | (F.col("n_other") > 1))
        .select(
            F.lit(a).alias("side"),
            F.col(a),
            F.lit(None).cast(df.schema[b].dataType).alias(b),
            "n_rows",
            "n_other",
        )
    )
    by_b = (
        df.where(F.col(b).isNotNull())
        .groupBy(b)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(a).alias("n_other"))
        .where(F.col("n_other") > 1)
        .select(
            F.lit(b).alias("side"),
            F.lit(None).cast(df.schema[a].dataType).alias(a),
            F.col(b),
            "n_rows",
            "n_other",
        )
    )
    return by_a.unionByName(by_b)


def one_to_one_check(
    df: DataFrame, a: str = "transaction_id", b: str = "created_at", label: str = ONE_TO_ONE_LABEL
) -> DataFrame:
    """One row: how many ``a`` and ``b`` values break the pairing; failed if any."""
    bad = one_to_one_keys(df, a, b)
    agg = bad.agg(
        F.count(F.when(F.col("side") == a, 1)).alias("n_bad_ids"),
        F.count(F.when(F.col("side") == b, 1)).alias("n_bad_times"),
    )
    return agg.select(
        F.lit(label).alias("test_id"),
        F.col("n_bad_ids").cast("long").alias("n_bad_ids"),
        F.col("n_bad_times").cast("long").alias("n_bad_times"),
        ((F.col("n_bad_ids") > 0) | (F.col("n_bad_times") > 0)).alias("isFailed"),
    )


def time_descents(
    df: DataFrame,
    keys: list[str],
    id_col: str = "transaction_id",
    ts: str = "created_at",
    out: str = "_descent",
) -> DataFrame:
    """Flag rows whose time is strictly earlier than that of a row before them in
    (id, time) order within the key; rows without a time are never flagged and
    never counted."""
    data = df.withColumn("_tus", F.unix_micros(F.col(ts)))
    res = keyed_max_before(data, keys, [id_col, "_tus"], "_tus", out="_maxb")
    return res.withColumn(
        out, F.coalesce(F.col("_tus") < F.col("_maxb"), F.lit(False))
    ).drop("_tus", "_maxb")


def key_sequence_order(
    df: DataFrame,
    keys: list[str] | tuple[str, ...] = ("user_id", "product_id"),
    id_col: str = "transaction_id",
    ts: str = "created_at",
) -> DataFrame:
    """Per key: rows, and whether taking them in id order breaks time order."""
    keys = list(keys)
    flagged = time_descents(df.select(*keys, id_col, ts), keys, id_col, ts)
    return flagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"), F.bool_or("_descent").alias("isFailed")
    )


def array_sorted(arr: str, field: str = "created_at") -> Column:
    """True when ``field`` is in ascending order (NULLs first) along each row's array."""
    values = F.transform(F.col(arr), lambda x: x[field])
    return values.eqNullSafe(F.sort_array(values, asc=True))


def verdict_rows(checks: list[DataFrame]) -> DataFrame:
    """Stack check results as report rows ``test_id, isFailed, info`` with NULL info."""
    rows = None
    for c in checks:
        r = c.select("test_id", "isFailed", F.lit(None).cast(INFO_TYPE).alias("info"))
        rows = r if rows is None else rows.unionByName(r)
    return rows


def dataset_report(df: DataFrame, checks: list) -> DataFrame:
    """Run several checks on one table: report rows ``test_id, isFailed, info``
    (info NULL), one per check; each check maps ``df`` to verdict rows."""
    return verdict_rows([check(df) for check in checks])


def dataset_checks(
    df: DataFrame,
    a: str = "transaction_id",
    b: str = "created_at",
    parity_label: str = PARITY_LABEL,
    order_label: str = ORDER_LABEL,
) -> DataFrame:
    """Both dataset checks as report rows (parity, then order agreement).

    ``a`` is the id column and ``b`` the time column.
    """
    return dataset_report(
        df,
        [
            lambda t: distinct_parity(t, a, b, parity_label),
            lambda t: orders_disagree(t, b, a).withColumn("test_id", F.lit(order_label)),
        ],
    )


def empty_info() -> Column:
    return F.array().cast(INFO_TYPE)


__all__ = [
    "array_sorted",
    "dataset_checks",
    "dataset_report",
    "distinct_parity",
    "empty_info",
    "key_sequence_order",
    "one_to_one_check",
    "one_to_one_keys",
    "order_agreement",
    "orders_disagree",
    "time_descents",
    "verdict_rows",
]
