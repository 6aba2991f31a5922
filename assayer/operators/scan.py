"""Keyed ordered scans split into range buckets.

Several results here are prefix computations over an ordered sequence per key:
the stacked expiry is a running max-plus value, a rank is a running count.
A plain window puts each key (or, for a global order, the whole table) into one
task. Instead Spark range-partitions the rows over the composite order (key, then
order columns), and the partition becomes the row's bucket. Each (bucket, key)
piece is scanned by an ordinary window in parallel; a key that spans several
buckets is stitched together through a per-bucket summary that has one row per
bucket, so the carry table is bounded by the partition count and is broadcast. A
hot key, or a global order, is therefore spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayer.session import stored


def add_buckets(
    df: DataFrame, keys: list[str], order: list[str], n_buckets: int | None = None
) -> DataFrame:
    """Add ``_b`` (range bucket over keys then order, NULLs first) and ``_key`` (struct of keys).

    There are as many buckets as shuffle partitions unless ``n_buckets`` says otherwise,
    so they grow in number with the cluster. Spark places the boundaries from a sample that
    may differ between runs of a plan, so the rows are stored with their buckets once, and
    all later steps read the same ones.
    """
    n = n_buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by = [F.col(c).asc_nulls_first() for c in [*keys, *order]]
    key = F.struct(*[F.col(k) for k in keys]) if keys else F.struct(F.lit(0).alias("_all"))
    ranged = df.repartitionByRange(n, *by).withColumn("_b", F.spark_partition_id())
    return stored(ranged, "buckets").withColumn("_key", key)


def range_slices(df: DataFrame, column: str, out: str, n: int | None = None) -> DataFrame:
    """Add ``out``: the number of the range that a row's ``column`` lies in, NULLs in the first.

    The ranges hold about as many rows each, so a window over keys and ranges spreads a hot
    key, while the few rows of a small one mostly stay together. Only the bounds reach the
    driver, one for each shuffle partition; they are looked up by binary search.
    """
    n = n or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = F.lit([i / n for i in range(1, n)] or [0.0])
    bounds = sorted(set(df.agg(F.percentile_approx(column, shares)).first()[0] or [])) or [0]
    df = df.withColumn(out, F.lit(0))
    for step in (1 << i for i in reversed(range(len(bounds).bit_length()))):
        above = F.get(F.lit(bounds), F.col(out) + step - 1) <= F.col(column)
        df = df.withColumn(out, F.col(out) + F.when(above, step).otherwise(0))
    return df


def bucket_key_summary(data: DataFrame, totals: dict[str, Column]) -> DataFrame:
    """Per bucket: its first and last key, and ``totals`` of the last key in it.

    Two aggregations with map-side combine: per (bucket, key), then per bucket.
    The result has one row per bucket.
    """
    per_key = data.groupBy("_b", "_key").agg(*[c.alias(n) for n, c in totals.items()])
    per_bucket = per_key.groupBy("_b").agg(
        F.min("_key").alias("first_key"),
        F.max(F.struct(F.col("_key").alias("k"), *[F.col(n) for n in totals])).alias("last"),
    )
    return per_bucket.select(
        "_b",
        "first_key",
        F.col("last.k").alias("last_key"),
        *[F.col(f"last.{n}").alias(n) for n in totals],
    )


def chain_carry(summary: DataFrame, period: int | None = None) -> DataFrame:
    """Carry into each bucket for its first key from the buckets before it.

    ``summary`` has one row per bucket: ``_b``, ``first_key``, ``last_key`` and
    ``cnt`` (the last key's count in the bucket) and, for max-plus scans, ``m``
    (the last key's running maximum of ``t - (i - 1) * period`` at its last row,
    with the local index ``i``). Returns ``_b``, ``carry_key``, ``c_in`` (count of
    the key in earlier buckets) and, with ``period``, ``pm_in`` (its running
    maximum re-based to global indices). The input is bounded by the bucket
    count, so its windows run on a handful of rows.
    """
    chain = Window.partitionBy("last_key").orderBy("_b")
    s = summary.withColumn(
        "c_before",
        F.coalesce(
            F.sum("cnt").over(chain.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0).cast("long"),
        ),
    ).withColumn("c_through", F.col("c_before") + F.col("cnt"))
    if period is not None:
        s = s.withColumn("m_adj", F.col("m") - F.col("c_before") * F.lit(period)).withColumn(
            "pm_through",
            F.max("m_adj").over(chain.rowsBetween(Window.unboundedPreceding, 0)),
        )
    in_order = Window.orderBy("_b")
    s = s.withColumn("prev_last", F.lag("last_key").over(in_order)).withColumn(
        "c_in", F.lag("c_through").over(in_order)
    )
    cols = [F.col("_b"), F.col("first_key").alias("carry_key"), F.col("c_in")]
    if period is not None:
        s = s.withColumn("pm_in", F.lag("pm_through").over(in_order))
        cols.append(F.col("pm_in"))
    return s.where(F.col("first_key") == F.col("prev_last")).select(*cols)


def attach_carry(local: DataFrame, carry: DataFrame) -> DataFrame:
    """Join each row to its bucket's carry when the row's key is the carried key.

    The carry has at most one row per bucket, a bound fixed by the bucket count,
    so it is broadcast and the large side is not shuffled.
    """
    c = carry.withColumnRenamed("_b", "_cb")
    joined = local.join(
        F.broadcast(c),
        (local["_b"] == c["_cb"]) & (local["_key"] == c["carry_key"]),
        "left",
    )
    return joined.drop("_cb", "carry_key")


def keyed_prefix_count(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    weight: str | None = None,
    out: str = "before",
    n_buckets: int | None = None,
) -> DataFrame:
    """Add ``out``: total weight of rows strictly before each row within its key.

    Rows should be distinct on keys + order (pre-aggregate repeats into a weight
    first); the order is ascending with NULLs first.
    """
    w_col = F.col(weight) if weight else F.lit(1).cast("long")
    data = df.withColumn("_w", w_col.cast("long"))
    data = add_buckets(data, keys, order, n_buckets)
    part = ["_b"] + list(keys)
    window = Window.partitionBy(*part).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    local = data.withColumn(
        "_cum", F.sum("_w").over(window.rowsBetween(Window.unboundedPreceding, 0))
    )
    summary = bucket_key_summary(data, {"cnt": F.sum("_w")})
    res = attach_carry(local, chain_carry(summary))
    res = res.withColumn(out, F.coalesce(F.col("c_in"), F.lit(0).cast("long")) + F.col("_cum") - F.col("_w"))
    return res.drop("_b", "_key", "_w", "_cum", "c_in")


def keyed_max_before(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    value: str,
    out: str = "max_before",
    n_buckets: int | None = None,
) -> DataFrame:
    """Add ``out``: the greatest non-NULL ``value`` (a long) among rows strictly
    before each row within its key, in ``order`` (NULLs first); NULL if none.

    Rows tied on the whole order may see each other in either direction, so
    callers order by enough columns to make that irrelevant.
    """
    data = add_buckets(df, keys, order, n_buckets)
    window = Window.partitionBy("_b", *keys).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    local = data.withColumn(
        "_prev", F.max(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    summary = bucket_key_summary(data, {"cnt": F.count(F.lit(1)).cast("long"), "m": F.max(value)})
    res = attach_carry(local, chain_carry(summary, period=0))
    res = res.withColumn(out, F.greatest(F.col("pm_in"), F.col("_prev")))
    return res.drop("_b", "_key", "_prev", "c_in", "pm_in")
