"""Jobs that apply other expiry rules than the standing one to purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.functions.timestamps import period_ms
from assayer.operators.fold import Step, fold_steps
from assayer.operators.stacking import expand_copies, expiry_step
from assayer.plans.common import EPOCH_TZ, start
from assayer.sources.tables import read_purchases, read_replays

KEYS = ["user_id", "product_id"]
FILLED_COLUMNS = [*KEYS, "transaction_id", "created_at", "expire_time_after_purchase", "filled"]


def rule_change_impact(purchases: DataFrame, days: int = 30, stack_days: int = 31, n_ranges: int | None = None) -> DataFrame:
    """For each user and product, the subscription's end if stacked purchases add ``days`` and
    if they add ``stack_days``.

    Returns ``n_purchases`` with a time, ``n_changed``, how many of them get another expiry,
    and both ends in milliseconds since 1970, NULL without timed purchases. Purchases made at
    the same time are counted before they are moved, so copies cost nothing.
    """
    times = purchases.groupBy(*KEYS, "created_at").agg(F.count("*").alias("n"))
    rules = {"end_30_ms": expiry_step("created_at", "n", days), "end_31_ms": expiry_step("created_at", "n", days, stack_days)}
    ends = fold_steps(times.where("created_at IS NOT NULL"), KEYS, ["created_at"], rules, n_ranges)
    # of purchases made at once only the first can have the same expiry under both rules
    first = [F.col(c) - (F.col("n") - 1) * F.lit(period_ms(d)) for c, d in zip(rules, (days, stack_days))]
    ends = ends.withColumn("changed", F.col("n") - (first[0] == first[1]).cast("long"))
    untimed = times.where("created_at IS NULL").select(*KEYS, F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("changed"))
    return ends.unionByName(untimed, allowMissingColumns=True).groupBy(*KEYS).agg(
        F.sum("n").alias("n_purchases"), F.sum("changed").alias("n_changed"), *[F.max(c).alias(c) for c in rules]
    )


def filled_expiries(purchases: DataFrame, days: int = 30, n_ranges: int | None = None) -> DataFrame:
    """Purchases with the expiries that they lack, and whether each was ``filled`` in.

    A given expiry stays, and later ones build on it: a missing one is ``days`` after the
    expiry before it, or after the purchase if that had lapsed or there is none. Purchases
    without a time stay as they are and are skipped.
    """
    given = "expire_time_after_purchase"
    rows = purchases.select(*KEYS, "transaction_id", "created_at", given)
    counted = rows.where("created_at IS NOT NULL").groupBy(*rows.columns).agg(F.count("*").alias("n"))
    rule, missing = expiry_step("created_at", "n", days), F.col(given).isNull()
    step = Step(F.when(missing, rule.threshold), F.when(missing, rule.added).otherwise(0), F.when(missing, rule.anew).otherwise(F.unix_millis(given)))
    found = fold_steps(counted, KEYS, ["created_at", "transaction_id", given], {"last": step}, n_ranges)
    own = F.col("last") - (F.col("n") - 1 - F.col("copy")) * F.lit(period_ms(days))
    found = expand_copies(found, "n", "copy").withColumns({"filled": missing, given: F.coalesce(given, F.timestamp_millis(own))})
    return found.unionByName(rows.where("created_at IS NULL").withColumn("filled", F.lit(False)), allowMissingColumns=True).select(*FILLED_COLUMNS)


def expiry_rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every subscription's end would move if stacked purchases added 31 days, not 30."""
    start(spark)
    return rule_change_impact(read_purchases(spark, data_dir).unionByName(read_replays(spark, data_dir)))


def fill_missing_expiries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchases with only their missing expiries computed, each from the one before."""
    start(spark)
    return filled_expiries(read_purchases(spark, data_dir))


# Reference SQL (DuckDB, over views named after the tables): a walk along each sequence.

FILL_MISSING_EXPIRIES_SQL = f"""WITH RECURSIVE seq AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, product_id
    ORDER BY created_at, transaction_id, expire_time_after_purchase NULLS FIRST) AS n
  FROM purchases WHERE created_at IS NOT NULL),
walk AS (
  SELECT user_id, product_id, n, coalesce(epoch_us(expire_time_after_purchase), epoch_us(created_at) // 1000 * 1000 + 2592000000000) AS e
  FROM seq WHERE n = 1
  UNION ALL
  SELECT s.user_id, s.product_id, s.n, coalesce(epoch_us(s.expire_time_after_purchase),
         greatest(epoch_us(s.created_at), w.e) // 1000 * 1000 + 2592000000000)
  FROM walk w JOIN seq s ON s.user_id = w.user_id AND s.product_id = w.product_id AND s.n = w.n + 1)
SELECT user_id, product_id, transaction_id, created_at, {EPOCH_TZ} + to_microseconds(e), expire_time_after_purchase IS NULL
FROM seq JOIN walk USING (user_id, product_id, n)
UNION ALL
SELECT user_id, product_id, transaction_id, created_at, expire_time_after_purchase, false FROM purchases WHERE created_at IS NULL"""

RULE_CHANGE_IMPACT_SQL = """WITH RECURSIVE p AS (
  SELECT user_id, product_id, created_at FROM purchases UNION ALL SELECT user_id, product_id, created_at FROM purchase_replays),
times AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, product_id ORDER BY created_at) AS i
  FROM (SELECT user_id, product_id, created_at, count(*) AS n FROM p WHERE created_at IS NOT NULL GROUP BY ALL)),
walk AS (  -- a and b: the expiries of the first of n purchases made at once
  SELECT user_id, product_id, i, n, epoch_us(created_at) // 1000 + 2592000000 AS a, epoch_us(created_at) // 1000 + 2592000000 AS b
  FROM times WHERE i = 1
  UNION ALL
  SELECT t.user_id, t.product_id, t.i, t.n,
    CASE WHEN epoch_us(created_at) > (a + (w.n - 1) * 2592000000) * 1000::HUGEINT THEN epoch_us(created_at) // 1000 + 2592000000 ELSE a + w.n * 2592000000 END,
    CASE WHEN epoch_us(created_at) > (b + (w.n - 1) * 2678400000) * 1000::HUGEINT THEN epoch_us(created_at) // 1000 + 2592000000 ELSE b + w.n * 2678400000 END
  FROM walk w JOIN times t ON t.user_id = w.user_id AND t.product_id = w.product_id AND t.i = w.i + 1)
SELECT user_id, product_id, coalesce(sum(n), 0)::BIGINT, coalesce(sum(n - (a = b)::BIGINT), 0)::BIGINT,
  max(a + (n - 1) * 2592000000), max(b + (n - 1) * 2678400000)
FROM (SELECT DISTINCT user_id, product_id FROM p) LEFT JOIN walk USING (user_id, product_id) GROUP BY 1, 2"""
