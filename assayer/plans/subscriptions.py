"""Tables about purchases and subscriptions, built from raw deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayer.operators import checks
from assayer.operators.health import require_rows
from assayer.operators.stacking import FIRST, RESTART, STACKED, stack_expiry
from assayer.plans.common import branch_sql, expiry_ts, output_dir, replace_table, stacking_cte, start
from assayer.plans.purchases import purchase_branch_labels
from assayer.session import stored
from assayer.sources import read_purchases


def one_row_per_purchase(purchases: DataFrame) -> DataFrame:
    """Each transaction's latest timed delivery (else its latest one) and how many there were."""
    best = F.struct(
        F.col("created_at").isNotNull().alias("timed"), "load_id", "created_at", "user_id", "product_id"
    )
    return purchases.groupBy("transaction_id").agg(
        F.max(best).alias("best"), F.count("*").alias("n_deliveries")
    ).select("transaction_id", "best.user_id", "best.product_id", "best.created_at", "n_deliveries")


def purchase_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per purchase, however often it was delivered, with its stacked expiry.

    The new version is built and checked beside the earlier one. If it has no rows, the job
    stops with an error and the earlier version stays. Verdicts of the dataset checks are
    stored next to the table; a failed check does not hold it back.
    """
    start(spark)
    rows = one_row_per_purchase(read_purchases(spark, data_dir))
    names = ["transaction_id", "user_id", "product_id", "created_at", "expire_time_after_purchase", "n_deliveries"]
    new = stored(stack_expiry(rows, copies=False).select(*names), "purchase-summary")
    require_rows(new).collect()
    replace_table(checks.dataset_checks(new), output_dir(spark, "purchase_summary_checks", data_dir))
    return replace_table(new, output_dir(spark, "purchase_summary", data_dir))


def daily_active_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and day: subscriptions that started, ended and were active at its end.

    Every purchase ends a subscription at its expiry, and a stacked one takes back the end
    30 days earlier that it extends. So ends are counted without following any customer.
    """
    labels = purchase_branch_labels(spark, data_dir).where(F.col("created_at").isNotNull())
    expiry = F.col("expire_time_after_purchase")

    def change(at, started: int, ended: int):
        return F.struct(F.to_date(at).alias("day"), F.lit(started).alias("started"), F.lit(ended).alias("ended"))

    extended = F.when(F.col("branch") == STACKED, change(expiry - F.expr("INTERVAL '30' DAY"), 0, -1))
    begun = F.when(F.col("branch").isin(FIRST, RESTART), change(F.col("created_at"), 1, 0))
    changes = (
        labels.select("product_id", F.explode(F.array(change(expiry, 0, 1), F.coalesce(extended, begun))).alias("c"))
        .groupBy("product_id", "c.day")
        .agg(F.sum("c.started").alias("n_started"), F.sum("c.ended").alias("n_ended"))
        .where("n_started <> 0 OR n_ended <> 0")
    )
    days = changes.groupBy("product_id").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = days.select("product_id", F.explode(F.sequence("lo", "hi")).alias("day"))
    filled = days.join(changes, ["product_id", "day"], "left").fillna(0, ["n_started", "n_ended"])
    so_far = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return filled.withColumn("n_active", F.sum(F.col("n_started") - F.col("n_ended")).over(so_far))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named after the tables).

_LATEST = """SELECT * FROM (
    SELECT transaction_id, user_id, product_id, created_at,
           count(*) OVER (PARTITION BY transaction_id) AS n_deliveries,
           row_number() OVER (PARTITION BY transaction_id ORDER BY created_at IS NULL, load_id DESC,
             created_at DESC, user_id DESC, product_id DESC) AS nth
    FROM purchases) WHERE nth = 1"""

PURCHASE_SUMMARY_TABLE_SQL = f"""WITH RECURSIVE {stacking_cte(_LATEST, ["user_id", "product_id"])}
SELECT transaction_id, user_id, product_id, created_at,
       {expiry_ts('_e')} AS expire_time_after_purchase, n_deliveries
FROM stacked"""

DAILY_ACTIVE_SUBSCRIPTIONS_SQL = f"""WITH RECURSIVE {stacking_cte(
    "SELECT * FROM purchases", ["user_id", "product_id"], ["expire_time_after_purchase"])},
labelled AS (SELECT *, {branch_sql()} AS branch FROM stacked WHERE created_at IS NOT NULL),
numbered AS (
  SELECT *, count(*) FILTER (WHERE branch <> 'stacked')
              OVER (PARTITION BY user_id, product_id ORDER BY _n) AS period
  FROM labelled),
periods AS (
  SELECT product_id, min(epoch_us(created_at)) // 86400000000 AS first_day, max(_e) // 86400000 AS last_day
  FROM numbered GROUP BY user_id, product_id, period),
days AS (
  SELECT product_id, unnest(range(min(first_day), max(last_day) + 1)) AS d FROM periods GROUP BY product_id),
started AS (SELECT product_id, first_day AS d, count(*) AS n FROM periods GROUP BY ALL),
ended AS (SELECT product_id, last_day AS d, count(*) AS n FROM periods GROUP BY ALL)
SELECT product_id, DATE '1970-01-01' + CAST(d AS INTEGER) AS day,
       coalesce(s.n, 0) AS n_started, coalesce(e.n, 0) AS n_ended,
       CAST(sum(coalesce(s.n, 0) - coalesce(e.n, 0)) OVER (PARTITION BY product_id ORDER BY d) AS BIGINT) AS n_active
FROM days LEFT JOIN started s USING (product_id, d) LEFT JOIN ended e USING (product_id, d)"""
