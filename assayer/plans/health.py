"""Health jobs: row counts, the non-empty guard, and hourly load gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.operators.health import hourly_counts, require_rows, row_counts
from assayer.plans.common import output_dir, replace_table, start
from assayer.plans.purchases import expiry_table
from assayer.sources import read_payments, read_purchases


def health_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the purchase summary and payment tables."""
    start(spark)
    return row_counts(
        {
            "purchases": read_purchases(spark, data_dir),
            "payment_transactions": read_payments(spark, data_dir),
        }
    )


def nonempty_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchase row count; evaluating it fails when the table is empty."""
    start(spark)
    return require_rows(read_purchases(spark, data_dir))


def guarded_expiry_stacking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack expiries only after purchases pass the non-empty guard.

    The guard runs as its own action first, so an empty table fails the job
    before anything is written.
    """
    nonempty_guard(spark, data_dir).collect()
    return replace_table(expiry_table(spark, data_dir), output_dir(spark, "guarded_expiry", data_dir))


def hourly_load_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per load hour over the whole period; hours with no load fail."""
    start(spark)
    return hourly_counts(read_purchases(spark, data_dir), "loaded_at")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named after the tables).

HEALTH_ROW_COUNTS_SQL = """SELECT 'purchases' AS table_name, count(*) AS row_count FROM purchases
UNION ALL SELECT 'payment_transactions', count(*) FROM payment_transactions"""

NONEMPTY_GUARD_SQL = "SELECT count(*) AS row_count FROM purchases HAVING count(*) > 0"

HOURLY_LOAD_HEALTH_SQL = """WITH h AS (
  SELECT time_bucket(INTERVAL 1 HOUR, loaded_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS hour, count(*) AS n
  FROM purchases GROUP BY 1),
cal AS (
  SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM h HAVING count(*) > 0)
SELECT cal.hour, coalesce(h.n, 0) AS row_count, coalesce(h.n, 0) = 0 AS isFailed
FROM cal LEFT JOIN h USING (hour)"""


def reconcile_payments(purchases: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per purchase transaction id, and one per payment id naming no purchase.

    Purchases: ``status`` 'paid' (a completed payment and no refund),
    'refunded' (any refund) or 'unpaid' (no completed payment). Payments whose
    transaction id is NULL or unknown: status 'orphan'. Both sides are reduced
    to one row per transaction id before the join (map-side combined), so a
    purchase with many payment attempts costs one row in the shuffle.
    """
    bought = (
        purchases.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    status = F.lower(F.trim(F.col("status")))
    per_tx = (
        payments.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("n_payments"),
            F.count(F.when(status == "completed", 1)).cast("long").alias("n_completed"),
            F.count(F.when(status == "refunded", 1)).cast("long").alias("n_refunded"),
            F.sum(F.when(status.isin("completed", "refunded"), F.col("amount_micros"))).alias("net_micros"),
        )
    )
    joined = bought.join(per_tx, "transaction_id", "left")
    zero = F.lit(0).cast("long")
    purchase_rows = joined.select(
        "transaction_id",
        F.lit(None).cast("long").alias("payment_id"),
        F.coalesce("n_payments", zero).alias("n_payments"),
        F.coalesce("n_completed", zero).alias("n_completed"),
        F.coalesce("n_refunded", zero).alias("n_refunded"),
        F.coalesce("net_micros", zero).alias("net_micros"),
        F.when(F.coalesce("n_refunded", zero) > 0, F.lit("refunded"))
        .when(F.coalesce("n_completed", zero) > 0, F.lit("paid"))
        .otherwise(F.lit("unpaid"))
        .alias("status"),
    )
    orphans = payments.join(bought, "transaction_id", "left_anti").select(
        "transaction_id",
        "payment_id",
        F.lit(1).cast("long").alias("n_payments"),
        F.when(status == "completed", 1).otherwise(0).cast("long").alias("n_completed"),
        F.when(status == "refunded", 1).otherwise(0).cast("long").alias("n_refunded"),
        F.col("amount_micros").alias("net_micros"),
        F.lit("orphan").alias("status"),
    )
    return purchase_rows.unionByName(orphans)


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which purchases were paid, refunded or never paid, and which payments
    name no purchase."""
    start(spark)
    return reconcile_payments(read_purchases(spark, data_dir), read_payments(spark, data_dir))


PAYMENT_RECONCILIATION_SQL = """WITH bought AS (
  SELECT DISTINCT transaction_id FROM purchases WHERE transaction_id IS NOT NULL),
pay AS (
  SELECT transaction_id, count(*) AS n_payments,
         count(*) FILTER (WHERE lower(trim(status)) = 'completed') AS n_completed,
         count(*) FILTER (WHERE lower(trim(status)) = 'refunded') AS n_refunded,
         sum(amount_micros) FILTER (WHERE lower(trim(status)) IN ('completed', 'refunded')) AS net_micros
  FROM payment_transactions WHERE transaction_id IS NOT NULL GROUP BY transaction_id)
SELECT b.transaction_id, CAST(NULL AS BIGINT) AS payment_id,
       coalesce(n_payments, 0) AS n_payments, coalesce(n_completed, 0) AS n_completed,
       coalesce(n_refunded, 0) AS n_refunded, coalesce(net_micros, 0) AS net_micros,
       CASE WHEN coalesce(n_refunded, 0) > 0 THEN 'refunded'
            WHEN coalesce(n_completed, 0) > 0 THEN 'paid' ELSE 'unpaid' END AS status
FROM bought b LEFT JOIN pay USING (transaction_id)
UNION ALL
SELECT transaction_id, payment_id, 1,
       CASE WHEN lower(trim(status)) = 'completed' THEN 1 ELSE 0 END,
       CASE WHEN lower(trim(status)) = 'refunded' THEN 1 ELSE 0 END,
       amount_micros, 'orphan'
FROM payment_transactions p
WHERE transaction_id IS NULL OR transaction_id NOT IN (SELECT transaction_id FROM bought)"""
