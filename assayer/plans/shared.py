"""The shared orders and event log viewed as subscription purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assayer.operators import checks
from assayer.operators.health import hourly_counts
from assayer.operators.stacking import stack_expiry
from assayer.plans.common import expiry_ts, stacking_cte, start
from assayer.sources.tables import events_as_purchases, events_as_rows, orders_as_purchases

COLUMNS = ["user_id", "transaction_id", "created_at", "expire_time_after_purchase"]


def orders_expiry_stacking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's stacked expiry after each order (orders as purchases of one product)."""
    start(spark)
    return stack_expiry(orders_as_purchases(spark, data_dir), keys=["user_id"]).select(*COLUMNS)


def orders_dataset_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both dataset checks on orders treated as purchases."""
    start(spark)
    return checks.dataset_checks(orders_as_purchases(spark, data_dir))


def events_expiry_stacking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked expiries of the purchase events of the event log, per user."""
    start(spark)
    return stack_expiry(events_as_purchases(spark, data_dir), keys=["user_id"]).select(*COLUMNS)


def events_purchase_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both dataset checks on the purchase events of the event log."""
    start(spark)
    return checks.dataset_checks(events_as_purchases(spark, data_dir))


def events_hourly_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per hour over the log's span; hours without events fail."""
    start(spark)
    return hourly_counts(events_as_rows(spark, data_dir), "ts")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named after the tables). Wall-clock times
# without zone are read as UTC instants.

_UTC = "TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(epoch_us({}))"

_ORDERS = (
    "SELECT o_custkey AS user_id, o_orderkey AS transaction_id, "
    f"{_UTC.format('o_orderdate')} AS created_at FROM orders"
)
_EVENTS = (
    "SELECT user_id, event_id AS transaction_id, "
    f"{_UTC.format('ts')} AS created_at FROM events WHERE event_type = 'purchase'"
)

ORDERS_EXPIRY_STACKING_SQL = f"""WITH RECURSIVE {stacking_cte(_ORDERS, ['user_id'])}
SELECT user_id, transaction_id, created_at, {expiry_ts('_e')} AS expire_time_after_purchase
FROM stacked"""

EVENTS_EXPIRY_STACKING_SQL = f"""WITH RECURSIVE {stacking_cte(_EVENTS, ['user_id'])}
SELECT user_id, transaction_id, created_at, {expiry_ts('_e')} AS expire_time_after_purchase
FROM stacked"""


def _checks_sql(source: str) -> str:
    return f"""WITH p AS ({source})
SELECT 'For every (transaction_id) there is one and only one (created_at): ' AS test_id,
       count(DISTINCT transaction_id) <> count(DISTINCT created_at) AS isFailed, NULL AS info
FROM p
UNION ALL
SELECT 'Transaction_ids are consecutive: ', count(*) FILTER (WHERE r1 <> r2) > 0, NULL
FROM (SELECT rank() OVER (ORDER BY created_at NULLS FIRST, transaction_id NULLS FIRST) AS r1,
             rank() OVER (ORDER BY transaction_id NULLS FIRST, created_at NULLS FIRST) AS r2
      FROM p)"""


ORDERS_DATASET_CHECKS_SQL = _checks_sql(_ORDERS)
EVENTS_PURCHASE_CHECKS_SQL = _checks_sql(_EVENTS)

EVENTS_HOURLY_HEALTH_SQL = f"""WITH e AS (SELECT {_UTC.format('ts')} AS ts FROM events WHERE ts IS NOT NULL),
h AS (SELECT time_bucket(INTERVAL 1 HOUR, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS hour, count(*) AS n
      FROM e GROUP BY 1),
cal AS (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM h HAVING count(*) > 0)
SELECT cal.hour, coalesce(h.n, 0) AS row_count, coalesce(h.n, 0) = 0 AS isFailed
FROM cal LEFT JOIN h USING (hour)"""
