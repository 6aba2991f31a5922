"""Jobs over the named test cases of the stacking rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.operators import cases as case_ops
from assayer.operators.checks import time_descents
from assayer.operators.report import flat_json
from assayer.operators.stacking import register_expiry_function
from assayer.plans.common import (
    branch_sql,
    expiry_ts,
    output_dir,
    replace_table,
    stacking_cte,
    start,
)
from assayer.sources import read_cases


def flat_report(spark: SparkSession, data_dir: str, null_safe: bool = False) -> DataFrame:
    start(spark)
    return case_ops.run_cases(read_cases(spark, data_dir), null_safe=null_safe)


def case_tests_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every case row with computed and expected expiry and its verdict; stored as
    the flat report table."""
    return replace_table(flat_report(spark, data_dir), output_dir(spark, "case_report", data_dir))


def case_tests_flat_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat report where a NULL on exactly one side fails."""
    return flat_report(spark, data_dir, null_safe=True)


def case_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One verdict per case ('UDF ' + name) with every row's detail."""
    return case_ops.summarize_cases(flat_report(spark, data_dir))


def case_tests_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat report as one JSON array string."""
    return flat_json(flat_report(spark, data_dir))


def case_expiry_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the rule as a lasting SQL function over purchase records that also hold the
    expected expiry, and call it for the records of every case, user and product."""
    start(spark)
    name = register_expiry_function(spark, "stack_case_expiry", further={"expected": "TIMESTAMP"}, lasting=True)
    record = F.struct(
        "user_id", F.col("product_id").alias("product"), "expire_time_after_purchase",
        "transaction_id", "created_at", "expected",
    )
    placed = F.struct("created_at", "transaction_id", "expected", record.alias("record"))
    cases = read_cases(spark, data_dir).groupBy("test_id", "user_id", "product_id")
    arrays = cases.agg(F.sort_array(F.collect_list(placed)).alias("placed"))
    done = arrays.select(
        "test_id", "user_id", "product_id", F.expr(f"{name}(transform(placed, p -> p.record))").alias("processed")
    )
    differs = F.exists("processed", lambda p: p["expire_time_after_purchase"] != p["expected"])
    return done.withColumn("isFailed", F.coalesce(differs, F.lit(False)))


def compare_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preset expiry against expected expiry, without running the rule."""
    start(spark)
    c = read_cases(spark, data_dir)
    return c.select(
        "test_id",
        "transaction_id",
        F.col("expire_time_after_purchase").alias("actual"),
        "expected",
        case_ops.failed(F.col("expire_time_after_purchase"), F.col("expected")).alias("isFailed"),
    )


def failing_case_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing case rows and how far the expectation is off, in microseconds."""
    flat = flat_report(spark, data_dir)
    return flat.where(F.col("isFailed")).select(
        "test_id",
        "transaction_id",
        "created_at",
        "expire_time_after_purchase",
        "expected",
        (F.unix_micros("expected") - F.unix_micros("expire_time_after_purchase")).alias("delta_us"),
    )


def case_branch_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per case: rows in each branch of the rule, and whether both stacking and
    restart are exercised."""
    start(spark)
    labelled = case_ops.run_cases(read_cases(spark, data_dir), branch="branch")
    g = labelled.groupBy("test_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        *[
            F.count(F.when(F.col("branch") == b, 1)).cast("long").alias(f"n_{b}")
            for b in ("first", "stacked", "restart")
        ],
        F.count(F.when(F.col("branch").isNull(), 1)).cast("long").alias("n_untimed"),
    )
    return g.withColumn("covers_both", (F.col("n_stacked") > 0) & (F.col("n_restart") > 0))


def case_fixture_lint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per case: repeats, missing values, keys, and ids out of time order."""
    start(spark)
    c = read_cases(spark, data_dir)
    cols = c.columns
    copies = (
        c.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("test_id")
        .agg(F.sum(F.col("_n") - 1).cast("long").alias("n_repeated"))
    )
    counts = c.groupBy("test_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count(F.when(F.col("created_at").isNull(), 1)).cast("long").alias("n_null_created"),
        F.count(F.when(F.col("expected").isNull(), 1)).cast("long").alias("n_null_expected"),
        F.count_distinct("user_id", "product_id").cast("long").alias("n_keys"),
    )
    order = (
        time_descents(c.where(F.col("created_at").isNotNull()), ["test_id", "user_id", "product_id"])
        .groupBy("test_id")
        .agg(F.bool_or("_descent").alias("ids_out_of_order"))
    )
    out = counts.join(copies, "test_id").join(order, "test_id", "left")
    return out.select(
        "test_id",
        "n_rows",
        "n_repeated",
        "n_null_created",
        "n_null_expected",
        "n_keys",
        F.coalesce(F.col("ids_out_of_order"), F.lit(False)).alias("ids_out_of_order"),
    )


def case_mutation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each case row under the rule and under the 31-day stacking mutant."""
    start(spark)
    return case_ops.mutation_report(read_cases(spark, data_dir))


def mutation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many cases the 31-day mutant makes fail, against the correct rule."""
    return case_ops.mutation_summary(case_mutation_report(spark, data_dir))





# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named after the tables) stating what the
# jobs above return; the tests compare each job with it.

_CASE_STACK = stacking_cte(
    "SELECT * FROM purchase_cases", ["test_id", "user_id", "product_id"], ["expected"]
)

_FLAT = f"""SELECT test_id, transaction_id, created_at, {expiry_ts('_e')} AS expire_time_after_purchase,
       expected, coalesce({expiry_ts('_e')} <> expected, false) AS isFailed
FROM stacked"""

CASE_TESTS_FLAT_SQL = f"WITH RECURSIVE {_CASE_STACK}\n{_FLAT}"

CASE_TESTS_FLAT_NULL_SAFE_SQL = f"""WITH RECURSIVE {_CASE_STACK}
SELECT test_id, transaction_id, created_at, {expiry_ts('_e')} AS expire_time_after_purchase,
       expected, {expiry_ts('_e')} IS DISTINCT FROM expected AS isFailed
FROM stacked"""

FAILING_CASE_ROWS_SQL = f"""WITH RECURSIVE {_CASE_STACK}
SELECT test_id, transaction_id, created_at, expire_time_after_purchase, expected,
       epoch_us(expected) - epoch_us(expire_time_after_purchase) AS delta_us
FROM ({_FLAT}) WHERE isFailed"""

COMPARE_EXPECTED_SQL = """SELECT test_id, transaction_id, expire_time_after_purchase AS actual, expected,
       coalesce(expire_time_after_purchase <> expected, false) AS isFailed
FROM purchase_cases"""

CASE_BRANCH_COVERAGE_SQL = f"""WITH RECURSIVE {_CASE_STACK},
labelled AS (SELECT test_id, {branch_sql()} AS branch FROM stacked)
SELECT test_id, count(*) AS n_rows,
       count(*) FILTER (WHERE branch = 'first') AS n_first,
       count(*) FILTER (WHERE branch = 'stacked') AS n_stacked,
       count(*) FILTER (WHERE branch = 'restart') AS n_restart,
       count(*) FILTER (WHERE branch IS NULL) AS n_untimed,
       count(*) FILTER (WHERE branch = 'stacked') > 0
         AND count(*) FILTER (WHERE branch = 'restart') > 0 AS covers_both
FROM labelled GROUP BY test_id"""

CASE_FIXTURE_LINT_SQL = """WITH copies AS (
  SELECT test_id, sum(n - 1) AS n_repeated FROM (
    SELECT test_id, count(*) AS n FROM purchase_cases
    GROUP BY test_id, user_id, product_id, expire_time_after_purchase, transaction_id, created_at, expected)
  GROUP BY test_id),
pairs AS (
  SELECT DISTINCT a.test_id FROM purchase_cases a JOIN purchase_cases b
    ON a.test_id = b.test_id AND a.user_id = b.user_id AND a.product_id = b.product_id
   AND a.created_at < b.created_at AND a.transaction_id > b.transaction_id)
SELECT c.test_id, count(*) AS n_rows, any_value(copies.n_repeated) AS n_repeated,
       count(*) FILTER (WHERE created_at IS NULL) AS n_null_created,
       count(*) FILTER (WHERE expected IS NULL) AS n_null_expected,
       count(DISTINCT (user_id, product_id)) AS n_keys,
       any_value(pairs.test_id) IS NOT NULL AS ids_out_of_order
FROM purchase_cases c JOIN copies USING (test_id) LEFT JOIN pairs USING (test_id)
GROUP BY c.test_id"""

_MUTATION = f"""WITH RECURSIVE {_CASE_STACK},
{stacking_cte(
    "SELECT * FROM purchase_cases", ["test_id", "user_id", "product_id"], ["expected"],
    stack_days=31, suffix="31")}
SELECT a.test_id, a.transaction_id, a.created_at, a.expected,
       {expiry_ts('a._e')} AS expiry_30, {expiry_ts('b._e')} AS expiry_31,
       coalesce({expiry_ts('a._e')} <> a.expected, false) AS failed_30,
       coalesce({expiry_ts('b._e')} <> b.expected, false) AS failed_31
FROM stacked a JOIN stacked31 b
  ON a.test_id = b.test_id AND a.user_id = b.user_id AND a.product_id = b.product_id
 AND a._n = b._n AND a.created_at IS NOT NULL
UNION ALL
SELECT test_id, transaction_id, created_at, expected, NULL, NULL, false, false
FROM purchase_cases WHERE created_at IS NULL"""

CASE_MUTATION_REPORT_SQL = _MUTATION

MUTATION_SUMMARY_SQL = f"""SELECT count(*) AS n_cases,
       count(*) FILTER (WHERE f30) AS n_failed_30,
       count(*) FILTER (WHERE f31) AS n_failed_31,
       count(*) FILTER (WHERE f31 AND NOT f30) AS n_caught
FROM (SELECT test_id, bool_or(failed_30) AS f30, bool_or(failed_31) AS f31
      FROM ({_MUTATION}) GROUP BY test_id)"""
