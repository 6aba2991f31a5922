"""Stacked subscription expiry.

Rule, per key, over rows ordered by purchase time then transaction id (rows
without a purchase time get no expiry and are skipped by their neighbours):
the first purchase expires ``period`` after its purchase time truncated to whole
milliseconds; a later purchase made after the previous expiry (a lapse) restarts
the same way; otherwise it extends the previous expiry by ``period``.

With ``t`` the truncated times and ``n`` the 1-based index among timed rows::

    e[n] = max(t[n], e[n-1]) + P = n*P + max_{j<=n} (t[j] - (j-1)*P)

so the expiry is a row number and a running maximum: no loop and no per-row
Python. The scan is split into range buckets (see ``assayer.operators.scan``),
so a key with a very long purchase history is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assayer.functions.timestamps import period_ms
from assayer.operators.fold import Step
from assayer.operators.scan import add_buckets, attach_carry, chain_carry

FIRST, STACKED, RESTART = "first", "stacked", "restart"


def stack_expiry(
    df: DataFrame,
    keys: list[str] | tuple[str, ...] = ("user_id", "product_id"),
    ts: str = "created_at",
    tx: str = "transaction_id",
    out: str = "expire_time_after_purchase",
    days: int = 30,
    ties: list[str] | tuple[str, ...] = (),
    branch: str | None = None,
    n_buckets: int | None = None,
    millis: bool = False,
    copies: bool = True,
) -> DataFrame:
    """Add (or replace) ``out`` with the stacked expiry of every row.

    With ``millis`` it is a number of milliseconds since 1970, which also holds expiries
    beyond the range of timestamps.

    ``keys`` partition the sequences (empty: the whole table is one sequence).
    Rows are ordered by ``ts``, then ``tx``, then ``ties`` (NULLs first); ties
    only decide which of several otherwise equal rows gets which expiry. With
    ``branch``, also add that column: 'first', 'stacked' or 'restart' (NULL for
    rows without a purchase time). All other columns pass through. Set ``copies`` to
    False where no two rows are equal: they are then not grouped to count copies, which
    takes the memory and the shuffle of a whole table.
    """
    keys = list(keys)
    ties = list(ties)
    period = period_ms(days)
    data = df.withColumns(
        {
            "_f": F.col(ts).isNotNull(),
            "_us": F.unix_micros(F.col(ts)),
            "_ms": F.unix_millis(F.col(ts)),
        }
    )
    # Exact copies (equal in every column kept) become one row with a weight ``_w``,
    # counted before anything is shuffled; copies are expanded at the end.
    kept = [c for c in df.columns if c not in (out, branch)]
    if copies:
        counted = data.groupBy(*kept, "_f", "_us", "_ms").agg(F.count(F.lit(1)).alias("_w"))
    else:
        counted = data.select(*kept, "_f", "_us", "_ms", F.lit(1).cast("long").alias("_w"))
    packed = add_buckets(counted, keys, ["_f", "_us", tx] + ties, n_buckets)
    part = ["_b", *keys, "_f"]
    window = Window.partitionBy(*part).orderBy(
        *[F.col(c).asc_nulls_first() for c in ["_us", tx] + ties]
    )
    # _s: local index of a group's first copy; its term t - (s - 1) * P is the
    # largest of the group's, so the running maximum moves once per group.
    local = packed.withColumn(
        "_s",
        F.sum("_w").over(window.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_w") + 1,
    )
    local = local.withColumn("_v", F.col("_ms") - (F.col("_s") - 1) * F.lit(period)).withColumn(
        "_m", F.max("_v").over(window.rowsBetween(Window.unboundedPreceding, 0))
    )
    if branch:
        local = local.withColumn("_mprev", F.lag("_m").over(window))

    res = expand_copies(_with_carry(packed, local, tx, ties, period), "_w", "_k")
    c_in = F.coalesce(F.col("c_in"), F.lit(0).cast("long"))
    n = c_in + F.col("_s") + F.col("_k")
    p = F.lit(period)
    best = F.greatest(F.col("pm_in"), F.col("_m") - c_in * p)
    expiry_ms = n * p + best
    res = res.withColumn(out, F.when(F.col("_f"), expiry_ms if millis else F.timestamp_millis(expiry_ms)))
    if branch:
        prev_ms = (n - 1) * p + F.greatest(F.col("pm_in"), F.col("_mprev") - c_in * p)
        res = res.withColumn(
            branch,
            F.when(~F.col("_f"), F.lit(None).cast("string"))
            .when(n == 1, F.lit(FIRST))
            .when(F.col("_k") > 0, F.lit(STACKED))
            .when(F.col("_us") > prev_ms * 1000, F.lit(RESTART))
            .otherwise(F.lit(STACKED)),
        )
    keep = [c for c in df.columns if c != branch]
    if out not in keep:
        keep.append(out)
    if branch:
        keep.append(branch)
    return res.select(*keep)


def stack_expiry_within_keys(df: DataFrame, keys: list[str], days: int = 30) -> DataFrame:
    """``stack_expiry`` for rows that already lie together by key: one window per key.

    No row is moved or stored on the way, but a key's rows are scanned by a single task.
    """
    period = F.lit(period_ms(days))
    order = [F.col(c).asc_nulls_first() for c in ("created_at", "transaction_id")]
    window = Window.partitionBy(*keys, F.col("created_at").isNotNull()).orderBy(*order)
    numbered = df.withColumn("_n", F.row_number().over(window).cast("long"))
    start = F.max(F.unix_millis("created_at") - (F.col("_n") - 1) * period)
    so_far = window.rowsBetween(Window.unboundedPreceding, 0)
    expiry = F.timestamp_millis(F.col("_n") * period + start.over(so_far))
    return numbered.withColumn("expire_time_after_purchase", expiry).drop("_n")


def expiry_step(ts: str, copies: str | None = None, days: int = 30, stack_days: int | None = None) -> Step:
    """The rule as a step from one expiry to the next, in milliseconds since 1970.

    With ``copies`` a row stands for so many purchases, and the expiry is that of the last
    one. ``stack_days`` changes what a stacked purchase adds; it may not be less than ``days``.
    """
    stacked = period_ms(days if stack_days is None else stack_days)
    if stacked < period_ms(days):
        raise ValueError("a stacked purchase must add at least as much as a first one")
    n, ms = F.col(copies) if copies else F.lit(1), F.unix_millis(ts)
    # an expiry, in whole milliseconds, has lapsed if any part of a millisecond has passed since
    lapsed = ms + (F.unix_micros(ts) % 1000 != 0).cast("long")
    return Step(lapsed, n * F.lit(stacked), ms + period_ms(days) + (n - 1) * F.lit(stacked))


def expand_copies(df: DataFrame, weight: str, number: str) -> DataFrame:
    """Repeat each row ``weight`` times, numbered from 0; arrays hold about the square root of the weight."""
    zero = F.lit(0).cast("long")
    step = F.ceil(F.sqrt(weight)).cast("long")
    first = df.withColumn("_step", step).withColumn(
        "_first", F.explode(F.sequence(zero, F.col(weight) - 1, F.col("_step")))
    )
    last = F.least(F.col("_first") + F.col("_step"), F.col(weight)) - 1
    return first.withColumn(number, F.explode(F.sequence(F.col("_first"), last))).drop("_first", "_step")


def _with_carry(packed: DataFrame, local: DataFrame, tx: str, ties: list[str], period: int) -> DataFrame:
    """Join each row to the state its key carries in from earlier buckets.

    Per bucket: its first and last timed key (an aggregate), then the last key's
    count and maximum of ``t - (i - 1) * P`` from a window over that key's rows
    in the bucket only (found with a semi-join against at most one key per
    bucket). The carry table has one row per bucket and is broadcast.
    """
    timed = packed.where(F.col("_f"))
    ends = timed.groupBy("_b").agg(
        F.min("_key").alias("first_key"), F.max("_key").alias("last_key")
    )
    tail_rows = timed.join(
        F.broadcast(ends.select(F.col("_b").alias("_eb"), "last_key")),
        (F.col("_b") == F.col("_eb")) & (F.col("_key") == F.col("last_key")),
        "left_semi",
    )
    tail_window = Window.partitionBy("_b").orderBy(
        *[F.col(c).asc_nulls_first() for c in ["_us", tx] + ties]
    )
    tail = (
        tail_rows.withColumn(
            "_ti", F.sum("_w").over(tail_window.rowsBetween(Window.unboundedPreceding, 0))
        )
        .groupBy("_b")
        .agg(
            F.max("_ti").alias("cnt"),
            F.max(F.col("_ms") - (F.col("_ti") - F.col("_w")) * F.lit(period)).alias("m"),
        )
    )
    summary = ends.join(tail, "_b")
    return attach_carry(local, chain_carry(summary, period))


# ---------------------------------------------------------------------------
# Per-key arrays: the record-array form of the same rule.


def _fold_step(days_stack: int, days_restart: int):
    stack_p = F.lit(period_ms(days_stack))
    restart_p = F.lit(period_ms(days_restart))

    def step(acc: Column, x: Column) -> Column:
        created = x["created_at"]
        prev = acc["e"]
        t_ms = F.unix_millis(created)
        new = (
            F.when(created.isNull(), F.lit(None).cast("long"))
            .when(prev.isNull(), t_ms + restart_p)
            .when(F.unix_micros(created) > prev * 1000, t_ms + restart_p)
            .otherwise(prev + stack_p)
        )
        return F.struct(
            F.coalesce(new, prev).alias("e"),
            F.concat(acc["out"], F.array(new)).alias("out"),
        )

    return step


def expiry_array(arr: Column, days: int = 30, stack_days: int | None = None) -> Column:
    """The purchase records of ``arr`` with ``expire_time_after_purchase`` set by the rule.

    Applies the rule in array order, skipping records without ``created_at``.
    Every other field passes through unchanged. ``stack_days`` changes only the
    stacking branch (a mutant of the rule used to test the tests). This form
    holds a key's whole sequence in one row; ``stack_expiry`` is the scalable
    form of the same rule.
    """
    stack_days = days if stack_days is None else stack_days
    init = F.struct(
        F.lit(None).cast("long").alias("e"),
        F.array().cast(T.ArrayType(T.LongType())).alias("out"),
    )
    folded = F.aggregate(arr, init, _fold_step(stack_days, days))
    return F.zip_with(
        arr,
        folded["out"],
        lambda x, e: x.withField("expire_time_after_purchase", F.timestamp_millis(e)),
    )


# SQL body of the named function: purchase records in, the same records with the
# stacked expiry out (the array form of ``expiry_array`` for SQL callers).
EXPIRY_FUNCTION_SQL = """
CREATE OR REPLACE {kind} {name}(purchases ARRAY<STRUCT<{record}>>)
RETURNS ARRAY<STRUCT<{record}>>
RETURN zip_with(
  purchases,
  aggregate(
    purchases,
    named_struct('e', CAST(NULL AS BIGINT), 'out', CAST(array() AS ARRAY<BIGINT>)),
    (acc, y) -> named_struct(
      'e', coalesce(
        CASE WHEN y.created_at IS NULL THEN NULL
             WHEN acc.e IS NULL OR unix_micros(y.created_at) > acc.e * 1000
               THEN unix_millis(y.created_at) + {period}L
             ELSE acc.e + {period}L END,
        acc.e),
      'out', concat(acc.out, array(
        CASE WHEN y.created_at IS NULL THEN NULL
             WHEN acc.e IS NULL OR unix_micros(y.created_at) > acc.e * 1000
               THEN unix_millis(y.created_at) + {period}L
             ELSE acc.e + {period}L END)))
  ).out,
  (x, e) -> named_struct({fields}))
"""

#: Fields of a purchase record and their SQL types.
RECORD_FIELDS = {
    "user_id": "BIGINT",
    "product": "BIGINT",
    "expire_time_after_purchase": "TIMESTAMP",
    "transaction_id": "BIGINT",
    "created_at": "TIMESTAMP",
}
FUNCTION_NAME = "stack_purchase_expiry"


def register_expiry_function(
    spark: SparkSession,
    name: str = FUNCTION_NAME,
    days: int = 30,
    further: dict[str, str] | None = None,
    lasting: bool = False,
) -> str:
    """Register the array transform as a SQL function ``name(purchases)``; return the name.

    ``further`` names more fields of the records, with their SQL types, which pass through.
    A ``lasting`` function is stored in the catalog, for as long as the catalog keeps it, and
    replaces an earlier version; otherwise it ends with the session.
    """
    fields = RECORD_FIELDS | (further or {})
    values = {f: f"x.`{f}`" for f in fields} | {"expire_time_after_purchase": "timestamp_millis(e)"}
    spark.sql(
        EXPIRY_FUNCTION_SQL.format(
            kind="FUNCTION" if lasting else "TEMPORARY FUNCTION",
            name=name,
            period=period_ms(days),
            record=", ".join(f"`{f}`: {kind}" for f, kind in fields.items()),
            fields=", ".join(f"'{f}', {value}" for f, value in values.items()),
        )
    )
    return name


def purchase_records(df: DataFrame, keys=("user_id", "product_id")) -> DataFrame:
    """One row per key with ``purchases``: its records ordered by purchase time
    (NULL first), transaction id, then given expiry (NULL first)."""
    sort_key = F.struct(
        F.col("created_at").alias("c"),
        F.col("transaction_id").alias("t"),
        F.col("expire_time_after_purchase").alias("x"),
        F.struct(
            F.col("user_id").alias("user_id"),
            F.col("product_id").alias("product"),
            F.col("expire_time_after_purchase").alias("expire_time_after_purchase"),
            F.col("transaction_id").alias("transaction_id"),
            F.col("created_at").alias("created_at"),
        ).alias("r"),
    )
    grouped = df.groupBy(*keys).agg(F.sort_array(F.collect_list(sort_key)).alias("_s"))
    return grouped.select(*keys, F.transform("_s", lambda s: s["r"]).alias("purchases"))
