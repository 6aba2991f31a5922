"""Jobs over the purchase summary table: stacked expiries and dataset checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.functions.labels import PAYMENT_ORDER_LABEL, PAYMENT_PARITY_LABEL
from assayer.functions.timestamps import LAST_MS, timestamp_within_range
from assayer.operators import checks
from assayer.operators.cases import failed
from assayer.operators.health import hourly_counts
from assayer.operators.ranking import pair_ranks, rows_with_ranks
from assayer.operators.report import text_report
from assayer.operators.stacking import (
    expand_copies,
    purchase_records,
    register_expiry_function,
    stack_expiry,
)
from assayer.plans.common import (
    branch_sql,
    expiry_ts,
    one_row,
    output_dir,
    rank_sql,
    replace_table,
    stacking_cte,
    start,
)
from assayer.sources import read_payments, read_purchases

EXPIRY_COLUMNS = [
    "user_id",
    "product_id",
    "transaction_id",
    "created_at",
    "expire_time_after_purchase",
]
PURCHASE_COLUMNS = [
    "user_id",
    "product_id",
    "expire_time_after_purchase",
    "transaction_id",
    "created_at",
    "load_id",
    "loaded_at",
]


def stacked_purchases(purchases: DataFrame, branch: str | None = None) -> DataFrame:
    """The stacking rule per user and product; the given expiry is replaced.

    Rows tied on time and id are taken in order of their given expiry, which
    pairs given and computed expiries deterministically for audits.
    """
    return stack_expiry(
        purchases.withColumn("_given", F.col("expire_time_after_purchase")),
        ties=["_given"],
        branch=branch,
    ).drop("_given")


def expiry_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase with its stacked expiry, per user and product."""
    start(spark)
    purchases = read_purchases(spark, data_dir).select(*EXPIRY_COLUMNS)
    return stacked_purchases(purchases).select(*EXPIRY_COLUMNS)


def expiry_stacking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expiry table and store it as Parquet, replacing the previous one."""
    return replace_table(expiry_table(spark, data_dir), output_dir(spark, "expiry", data_dir))


def expiry_stacking_single_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule over the whole table as one sequence, ignoring user and product.

    Still distributed: the single sequence is cut into range buckets. Each purchase may add
    30 days, so a few million of them lead beyond the range of timestamps. ``expiry_ms`` has
    every expiry, in milliseconds since 1970; ``expire_time_after_purchase`` is NULL beyond it.
    """
    start(spark)
    given = "expire_time_after_purchase"
    p = read_purchases(spark, data_dir).select(*EXPIRY_COLUMNS)
    s = stack_expiry(p, keys=[], ties=[given], out="expiry_ms", millis=True)
    return s.withColumn(given, timestamp_within_range(F.col("expiry_ms"))).select(*EXPIRY_COLUMNS, "expiry_ms")


def stacking_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked expiries of purchases that a stuck sender repeated, each copy counting."""
    start(spark)
    names = ["user_id", "product_id", "transaction_id", "created_at"]
    replays = read_purchases(spark, f"{data_dir}/purchase_replays.parquet").select(*names)
    return stack_expiry(replays, out="expiry_ms", millis=True).select(*names, "expiry_ms")


def expiry_stacking_ties_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases delivered with contradicting expiries, with the range of computed ones.

    Stacking leaves open which of the tied rows gets which computed expiry.
    """
    start(spark)
    feeds = [read_purchases(spark, f"{data_dir}/{t}.parquet") for t in ("purchases", "purchase_deliveries")]
    rows = feeds[0].unionByName(feeds[1]).select(*EXPIRY_COLUMNS)
    given = F.col("expire_time_after_purchase")
    return (
        stack_expiry(rows.withColumn("given", given), ties=["given"])
        .where(F.col("created_at").isNotNull())
        .groupBy("user_id", "product_id", "transaction_id", "created_at")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(F.struct("given")).alias("n_given"),
            F.min("given").alias("least_given"),
            F.max("given").alias("greatest_given"),
            F.min(given).alias("first_expiry"),
            F.max(given).alias("last_expiry"),
        )
        .where("n_given > 1")
    )


def purchase_branch_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase labelled first, stacked or restart, with its expiry."""
    start(spark)
    s = stacked_purchases(read_purchases(spark, data_dir).select(*EXPIRY_COLUMNS), branch="branch")
    return s.select(*EXPIRY_COLUMNS, "branch")


def stacking_branch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: purchases in each branch of the rule, and untimed ones."""
    labels = purchase_branch_labels(spark, data_dir)
    return labels.groupBy("product_id").agg(
        *[
            F.count(F.when(F.col("branch") == b, 1)).cast("long").alias(f"n_{b}")
            for b in ("first", "stacked", "restart")
        ],
        F.count(F.when(F.col("branch").isNull(), 1)).cast("long").alias("n_untimed"),
    )


def expiry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that arrived with an expiry, against the expiry the rule gives."""
    start(spark)
    p = read_purchases(spark, data_dir).withColumn("given_expiry", F.col("expire_time_after_purchase"))
    s = stack_expiry(p, ties=["given_expiry"], out="computed_expiry")
    s = s.where(F.col("given_expiry").isNotNull())
    return s.select(
        "user_id",
        "product_id",
        "transaction_id",
        "created_at",
        "given_expiry",
        "computed_expiry",
        failed(F.col("computed_expiry"), F.col("given_expiry")).alias("isFailed"),
    )


def current_expiry_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and product: purchases so far and when the subscription runs out."""
    s = expiry_table(spark, data_dir)
    return s.groupBy("user_id", "product_id").agg(
        F.count("created_at").cast("long").alias("n_purchases"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
        F.max("expire_time_after_purchase").alias("current_expiry"),
    )


def purchase_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user and product's purchases as one ordered array of records."""
    start(spark)
    return purchase_records(read_purchases(spark, data_dir))


def expiry_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and product: the purchase records before and after the rule, same order."""
    start(spark)
    p = read_purchases(spark, data_dir).withColumn("_given", F.col("expire_time_after_purchase"))
    s = stack_expiry(p, ties=["_given"], out="_computed")

    def record(expiry: str):
        return F.struct(
            F.col("user_id").alias("user_id"),
            F.col("product_id").alias("product"),
            F.col(expiry).alias("expire_time_after_purchase"),
            F.col("transaction_id").alias("transaction_id"),
            F.col("created_at").alias("created_at"),
        )

    key = F.struct(
        F.col("created_at").alias("c"),
        F.col("transaction_id").alias("t"),
        F.col("_given").alias("x"),
        F.col("_computed").alias("e"),
        record("_given").alias("o"),
        record("_computed").alias("p"),
    )
    g = s.groupBy("user_id", "product_id").agg(F.sort_array(F.collect_list(key)).alias("_s"))
    return g.select(
        "user_id",
        "product_id",
        F.transform("_s", lambda r: r["o"]).alias("original"),
        F.transform("_s", lambda r: r["p"]).alias("processed"),
    )


def expiry_sql_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the rule as a SQL function and apply it, from SQL, to every
    user and product's purchase array; unpacked back to one row per purchase."""
    name = register_expiry_function(spark)
    purchase_arrays(spark, data_dir).createOrReplaceTempView("purchase_arrays")
    return spark.sql(
        f"""
        SELECT r.user_id, r.product AS product_id, r.transaction_id, r.created_at,
               r.expire_time_after_purchase
        FROM (SELECT {name}(purchases) AS processed FROM purchase_arrays)
        LATERAL VIEW inline(processed) r AS user_id, product, expire_time_after_purchase,
                                          transaction_id, created_at
        """
    )


# ---------------------------------------------------------------------------
# Dataset checks


def distinct_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct transaction ids against distinct purchase times."""
    start(spark)
    r = checks.distinct_parity(read_purchases(spark, data_dir), "transaction_id", "created_at")
    return r.select("test_id", "n_transaction_ids", "n_created_at", "isFailed")


def order_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether ordering by time and by transaction id agree, row by row."""
    start(spark)
    return checks.order_agreement(read_purchases(spark, data_dir), "created_at", "transaction_id")


def global_rank_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase with its global rank by time and by transaction id."""
    start(spark)
    p = read_purchases(spark, data_dir).select("user_id", "product_id", "transaction_id", "created_at")
    ranks = pair_ranks(p, "created_at", "transaction_id", rank_ab="time_rank", rank_ba="id_rank")
    return rows_with_ranks(p, ranks, "created_at", "transaction_id")


def order_agreement_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases whose position by time differs from their position by id."""
    start(spark)
    p = read_purchases(spark, data_dir).select("user_id", "product_id", "transaction_id", "created_at")
    ranks = pair_ranks(p, "created_at", "transaction_id", rank_ab="time_rank", rank_ba="id_rank")
    differing = ranks.where(F.col("time_rank") != F.col("id_rank"))
    return rows_with_ranks(p, differing, "created_at", "transaction_id")


def one_to_one_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids and purchase times that break a strict one-to-one pairing."""
    start(spark)
    return checks.one_to_one_keys(read_purchases(spark, data_dir)).select(
        "side", "transaction_id", "created_at", "n_rows", "n_other"
    )


def one_to_one_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the strict one-to-one check."""
    start(spark)
    return checks.one_to_one_check(read_purchases(spark, data_dir))


def dataset_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both dataset checks on purchases as report rows without detail."""
    start(spark)
    return checks.dataset_checks(read_purchases(spark, data_dir))


def dataset_checks_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both dataset checks on purchases as readable lines."""
    return text_report(dataset_checks(spark, data_dir))


def key_sequence_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and product: does id order already agree with time order?"""
    start(spark)
    return checks.key_sequence_order(read_purchases(spark, data_dir)).select(
        "user_id", "product_id", F.col("n_rows").cast("long"), "isFailed"
    )


def payment_dataset_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two dataset checks on payment records (payment id against payment time)."""
    start(spark)
    pay = read_payments(spark, data_dir)
    return checks.verdict_rows(
        [
            checks.distinct_parity(pay, "payment_id", "paid_at", PAYMENT_PARITY_LABEL),
            checks.order_agreement(pay, "paid_at", "payment_id", PAYMENT_ORDER_LABEL),
        ]
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ distinct counts (about 1% standard error) as a cheap pre-check."""
    start(spark)
    p = read_purchases(spark, data_dir)
    return p.agg(
        *[
            F.approx_count_distinct(c, rsd=0.01).cast("double").alias(name)
            for c, name in (
                ("transaction_id", "transaction_ids"),
                ("created_at", "created_ats"),
                ("user_id", "users"),
            )
        ]
    )


# ---------------------------------------------------------------------------
# Row validation and health


def flag_rows(purchases: DataFrame) -> DataFrame:
    """Every purchase row with ``null_created_at``, ``repeated_row`` and
    ``reused_transaction_id``.

    Copies are collapsed into one row with a count before the shuffle (map-side
    combine), flagged, and expanded back, so a large group of copies costs one
    row in the aggregation.
    """
    distinct_rows = purchases.groupBy(*PURCHASE_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    reused = (
        distinct_rows.where(F.col("created_at").isNotNull())
        .groupBy("transaction_id")
        .agg(F.count_distinct("created_at").alias("_times"))
        .where(F.col("_times") > 1)
        .select("transaction_id", F.lit(True).alias("reused_transaction_id"))
    )
    flagged = distinct_rows.join(reused, "transaction_id", "left")
    expanded = expand_copies(flagged, "_n", "_copy")
    return expanded.select(
        *PURCHASE_COLUMNS,
        F.col("created_at").isNull().alias("null_created_at"),
        (F.col("_n") > 1).alias("repeated_row"),
        F.coalesce(F.col("reused_transaction_id"), F.lit(False)).alias("reused_transaction_id"),
    )


def purchase_row_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read purchases with their declared schema (refusing a mismatch), flag every
    row, and write the flagged rows to a quarantine folder."""
    start(spark)
    flagged = flag_rows(read_purchases(spark, data_dir, exact=True))
    bad = flagged.where(
        F.col("null_created_at") | F.col("repeated_row") | F.col("reused_transaction_id")
    )
    bad.write.mode("overwrite").parquet(output_dir(spark, "purchase_quarantine", data_dir))
    return flagged


def purchase_health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: count, untimed rows, copies, reused ids, empty load hours, verdict."""
    start(spark)
    p = read_purchases(spark, data_dir)
    basic = p.agg(
        F.count(F.lit(1)).cast("long").alias("row_count"),
        F.count(F.when(F.col("created_at").isNull(), 1)).cast("long").alias("null_created_at"),
    )
    copies = (
        p.groupBy(*PURCHASE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("repeated_rows"))
    )
    reused = (
        p.where(F.col("created_at").isNotNull())
        .groupBy("transaction_id")
        .agg(F.count_distinct("created_at").alias("_t"))
        .agg(F.count(F.when(F.col("_t") > 1, 1)).cast("long").alias("reused_transaction_ids"))
    )
    gaps = hourly_counts(p, "loaded_at").agg(
        F.count(F.when(F.col("isFailed"), 1)).cast("long").alias("empty_load_hours")
    )
    row = one_row([basic, copies, reused, gaps])
    return row.withColumn(
        "isFailed",
        (F.col("row_count") == 0)
        | (F.col("null_created_at") > 0)
        | (F.col("repeated_rows") > 0)
        | (F.col("reused_transaction_ids") > 0)
        | (F.col("empty_load_hours") > 0),
    )


def load_checks(purchases: DataFrame, late: Column | None = None) -> DataFrame:
    """Both dataset checks on each load (rows sharing ``load_id``) on its own.

    Two rows per load: ``load_id``, ``test_id``, ``row_count``, ``isFailed``. Given which rows
    came ``late``, also ``late_rows``, their number, and ``first_failed``, the verdict without
    them (NULL if there are no others).
    """
    parts = {"isFailed": F.lit(True)} | ({} if late is None else {"first_failed": ~late})

    def unequal(part: Column) -> Column:
        counts = [F.count_distinct(F.when(part, F.col(c))) for c in ("transaction_id", "created_at")]
        return counts[0] != counts[1]

    parity = purchases.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.lit(False) if late is None else late).alias("late_rows"),
        F.struct(F.lit(checks.PARITY_LABEL).alias("test_id"), *[unequal(c).alias(p) for p, c in parts.items()]).alias("parity"),
    )
    order = checks.orders_disagree(purchases, "created_at", "transaction_id", ["load_id"], parts).select(
        "load_id", F.struct(F.lit(checks.ORDER_LABEL).alias("test_id"), *parts).alias("order")
    )
    both = parity.join(order, "load_id").select("load_id", "row_count", "late_rows", F.inline(F.array("parity", "order")))
    if late is None:
        return both.select("load_id", "test_id", "row_count", "isFailed")
    first = F.when(F.col("late_rows") < F.col("row_count"), F.col("first_failed"))
    return both.select("load_id", "test_id", "row_count", "late_rows", first.alias("first_failed"), "isFailed")


def per_load_dataset_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch backfill of the load monitor: both checks on every load."""
    start(spark)
    return load_checks(read_purchases(spark, data_dir))


def clean_rows(purchases: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Rows of loads whose checks all passed."""
    failing = verdicts.where(F.col("isFailed")).select("load_id").distinct()
    return purchases.join(failing, "load_id", "left_anti").select(*PURCHASE_COLUMNS)


def monitored_load_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean purchase table: every row of every load that passed its checks."""
    start(spark)
    p = read_purchases(spark, data_dir)
    return clean_rows(p, load_checks(p))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named after the tables) stating what the
# jobs above return; the tests compare each job with it.

_PURCHASE_STACK = stacking_cte(
    "SELECT * FROM purchases", ["user_id", "product_id"], ["expire_time_after_purchase"]
)

EXPIRY_STACKING_SQL = f"""WITH RECURSIVE {_PURCHASE_STACK}
SELECT user_id, product_id, transaction_id, created_at,
       {expiry_ts('_e')} AS expire_time_after_purchase
FROM stacked"""

EXPIRY_STACKING_SINGLE_SEQUENCE_SQL = f"""WITH RECURSIVE {stacking_cte(
    "SELECT * FROM purchases", [], ["expire_time_after_purchase"])}
SELECT user_id, product_id, transaction_id, created_at,
       {expiry_ts(f'(CASE WHEN _e <= {LAST_MS} THEN _e END)')} AS expire_time_after_purchase, _e AS expiry_ms
FROM stacked"""

EXPIRY_STACKING_TIES_REPORT_SQL = f"""WITH RECURSIVE {stacking_cte(
    "SELECT * FROM purchases UNION ALL SELECT * EXCLUDE (delivery_id) FROM purchase_deliveries",
    ["user_id", "product_id"])}
SELECT user_id, product_id, transaction_id, created_at, count(*) AS n_rows,
       count(DISTINCT coalesce(epoch_us(expire_time_after_purchase), -1)) AS n_given,
       min(expire_time_after_purchase) AS least_given, max(expire_time_after_purchase) AS greatest_given,
       {expiry_ts('min(_e)')} AS first_expiry, {expiry_ts('max(_e)')} AS last_expiry
FROM stacked WHERE created_at IS NOT NULL
GROUP BY ALL HAVING n_given > 1"""

PURCHASE_BRANCH_LABELS_SQL = f"""WITH RECURSIVE {_PURCHASE_STACK}
SELECT user_id, product_id, transaction_id, created_at,
       {expiry_ts('_e')} AS expire_time_after_purchase, {branch_sql()} AS branch
FROM stacked"""

STACKING_BRANCH_SUMMARY_SQL = f"""WITH RECURSIVE {_PURCHASE_STACK},
labelled AS (SELECT product_id, {branch_sql()} AS branch FROM stacked)
SELECT product_id,
       count(*) FILTER (WHERE branch = 'first') AS n_first,
       count(*) FILTER (WHERE branch = 'stacked') AS n_stacked,
       count(*) FILTER (WHERE branch = 'restart') AS n_restart,
       count(*) FILTER (WHERE branch IS NULL) AS n_untimed
FROM labelled GROUP BY product_id"""

EXPIRY_AUDIT_SQL = f"""WITH RECURSIVE {_PURCHASE_STACK}
SELECT user_id, product_id, transaction_id, created_at,
       expire_time_after_purchase AS given_expiry,
       {expiry_ts('_e')} AS computed_expiry,
       coalesce({expiry_ts('_e')} <> expire_time_after_purchase, false) AS isFailed
FROM stacked WHERE expire_time_after_purchase IS NOT NULL"""

CURRENT_EXPIRY_PER_KEY_SQL = f"""WITH RECURSIVE {_PURCHASE_STACK}
SELECT user_id, product_id, count(created_at) AS n_purchases,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at,
       {expiry_ts('max(_e)')} AS current_expiry
FROM stacked GROUP BY user_id, product_id"""

DISTINCT_PARITY_SQL = """SELECT 'For every (transaction_id) there is one and only one (created_at): ' AS test_id,
       count(DISTINCT transaction_id) AS n_transaction_ids,
       count(DISTINCT created_at) AS n_created_at,
       count(DISTINCT transaction_id) <> count(DISTINCT created_at) AS isFailed
FROM purchases"""

_RANKED = f"""SELECT user_id, product_id, transaction_id, created_at,
       {rank_sql('created_at', 'transaction_id')} AS time_rank,
       {rank_sql('transaction_id', 'created_at')} AS id_rank
FROM purchases"""

ORDER_AGREEMENT_SQL = f"""SELECT 'Transaction_ids are consecutive: ' AS test_id,
       count(*) FILTER (WHERE time_rank <> id_rank) AS n_differ,
       count(*) FILTER (WHERE time_rank <> id_rank) > 0 AS isFailed
FROM ({_RANKED})"""

GLOBAL_RANK_PAIR_SQL = _RANKED

ORDER_AGREEMENT_ROWS_SQL = f"SELECT * FROM ({_RANKED}) WHERE time_rank <> id_rank"

ONE_TO_ONE_KEYS_SQL = """SELECT 'transaction_id' AS side, transaction_id, CAST(NULL AS TIMESTAMPTZ) AS created_at,
       count(*) AS n_rows, count(DISTINCT created_at) AS n_other
FROM purchases WHERE transaction_id IS NOT NULL GROUP BY transaction_id
HAVING count(*) > 1 OR count(DISTINCT created_at) > 1
UNION ALL
SELECT 'created_at', CAST(NULL AS BIGINT), created_at, count(*), count(DISTINCT transaction_id)
FROM purchases WHERE created_at IS NOT NULL GROUP BY created_at
HAVING count(DISTINCT transaction_id) > 1"""

ONE_TO_ONE_CHECK_SQL = f"""SELECT 'Every transaction_id has exactly one row and one created_at: ' AS test_id,
       count(*) FILTER (WHERE side = 'transaction_id') AS n_bad_ids,
       count(*) FILTER (WHERE side = 'created_at') AS n_bad_times,
       count(*) > 0 AS isFailed
FROM ({ONE_TO_ONE_KEYS_SQL})"""

DATASET_CHECKS_SQL = f"""SELECT test_id, isFailed, NULL AS info FROM ({DISTINCT_PARITY_SQL})
UNION ALL
SELECT test_id, isFailed, NULL AS info FROM ({ORDER_AGREEMENT_SQL})"""

DATASET_CHECKS_TEXT_SQL = f"""SELECT test_id || CASE WHEN isFailed THEN 'failed' ELSE 'passed' END AS Test_results
FROM ({DATASET_CHECKS_SQL})"""

KEY_SEQUENCE_ORDER_CHECK_SQL = """SELECT user_id, product_id, count(*) AS n_rows,
       coalesce(bool_or(created_at < prev_max), false) AS isFailed
FROM (
  SELECT user_id, product_id, created_at,
         max(created_at) OVER (PARTITION BY user_id, product_id
                               ORDER BY transaction_id NULLS FIRST, created_at NULLS FIRST
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM purchases)
GROUP BY user_id, product_id"""

PAYMENT_DATASET_CHECKS_SQL = """SELECT 'For every (payment_id) there is one and only one (paid_at): ' AS test_id,
       count(DISTINCT payment_id) <> count(DISTINCT paid_at) AS isFailed, NULL AS info
FROM payment_transactions
UNION ALL
SELECT 'Payment_ids are consecutive: ', count(*) FILTER (WHERE r1 <> r2) > 0, NULL
FROM (SELECT rank() OVER (ORDER BY paid_at NULLS FIRST, payment_id NULLS FIRST) AS r1,
             rank() OVER (ORDER BY payment_id NULLS FIRST, paid_at NULLS FIRST) AS r2
      FROM payment_transactions)"""

_FLAGGED = """SELECT p.*,
       created_at IS NULL AS null_created_at,
       count(*) OVER (PARTITION BY user_id, product_id, expire_time_after_purchase, transaction_id,
                      created_at, load_id, loaded_at) > 1 AS repeated_row,
       coalesce(transaction_id IN (SELECT transaction_id FROM purchases WHERE created_at IS NOT NULL
                                   GROUP BY transaction_id HAVING count(DISTINCT created_at) > 1),
                false) AS reused_transaction_id
FROM purchases p"""

PURCHASE_ROW_VALIDATION_SQL = _FLAGGED

_LOAD_HOURS = """WITH h AS (
  SELECT time_bucket(INTERVAL 1 HOUR, loaded_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS hour, count(*) AS n
  FROM purchases GROUP BY 1),
cal AS (
  SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM h HAVING count(*) > 0)
SELECT cal.hour, coalesce(h.n, 0) AS row_count, coalesce(h.n, 0) = 0 AS isFailed
FROM cal LEFT JOIN h USING (hour)"""

PURCHASE_HEALTH_SUMMARY_SQL = f"""SELECT *,
  row_count = 0 OR null_created_at > 0 OR repeated_rows > 0 OR reused_transaction_ids > 0
    OR empty_load_hours > 0 AS isFailed
FROM (SELECT
  (SELECT count(*) FROM purchases) AS row_count,
  (SELECT count(*) FROM purchases WHERE created_at IS NULL) AS null_created_at,
  (SELECT coalesce(sum(n - 1), 0) FROM (
     SELECT count(*) AS n FROM purchases
     GROUP BY user_id, product_id, expire_time_after_purchase, transaction_id, created_at, load_id, loaded_at)
  ) AS repeated_rows,
  (SELECT count(*) FROM (SELECT transaction_id FROM purchases WHERE created_at IS NOT NULL
                         GROUP BY transaction_id HAVING count(DISTINCT created_at) > 1)) AS reused_transaction_ids,
  (SELECT count(*) FROM ({_LOAD_HOURS}) WHERE isFailed) AS empty_load_hours)"""

_LOAD_VERDICTS = """WITH ranked AS (
  SELECT load_id,
         rank() OVER (PARTITION BY load_id ORDER BY created_at NULLS FIRST, transaction_id NULLS FIRST) AS r1,
         rank() OVER (PARTITION BY load_id ORDER BY transaction_id NULLS FIRST, created_at NULLS FIRST) AS r2
  FROM purchases),
ord AS (SELECT load_id, bool_or(r1 <> r2) AS failed FROM ranked GROUP BY load_id),
par AS (SELECT load_id, count(*) AS row_count,
               count(DISTINCT transaction_id) <> count(DISTINCT created_at) AS failed
        FROM purchases GROUP BY load_id)
SELECT load_id, 'For every (transaction_id) there is one and only one (created_at): ' AS test_id,
       row_count, failed AS isFailed FROM par
UNION ALL
SELECT par.load_id, 'Transaction_ids are consecutive: ', row_count, ord.failed
FROM par JOIN ord USING (load_id)"""

PER_LOAD_DATASET_CHECKS_SQL = _LOAD_VERDICTS

MONITORED_LOAD_SINK_SQL = f"""SELECT * FROM purchases WHERE load_id NOT IN (
  SELECT load_id FROM ({_LOAD_VERDICTS}) WHERE isFailed)"""
