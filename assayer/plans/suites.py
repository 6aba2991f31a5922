"""Chained test reports, stored suites and report exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assayer.functions.labels import guard_label
from assayer.operators import checks
from assayer.operators.cases import run_cases, summarize_cases
from assayer.operators.health import ISOLATED_SCHEMA, error_message, require_rows, run_isolated
from assayer.operators.report import (
    chain_reports,
    failed_digest,
    flatten_report,
    nested_json,
    nested_json_lines,
    run_suite,
)
from assayer.plans.common import expiry_ts, output_dir, replace_table, stacking_cte, start
from assayer.sources import read_cases, read_payments, read_purchases, read_suites
from assayer.sources.schemas import INFO_TYPE

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("test_id", T.StringType()),
        T.StructField("isFailed", T.BooleanType()),
        T.StructField("info", INFO_TYPE),
    ]
)


def chained_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case verdicts with details, then both dataset checks on purchases (lazy)."""
    start(spark)
    return run_suite(
        read_cases(spark, data_dir),
        run_cases,
        read_purchases(spark, data_dir),
        [
            lambda p: checks.distinct_parity(p, "transaction_id", "created_at"),
            lambda p: checks.order_agreement(p, "created_at", "transaction_id"),
        ],
    )


def error_report(spark: SparkSession, exc: BaseException) -> DataFrame:
    """The one-row report returned instead of a partial report when a run fails."""
    return spark.createDataFrame(
        [("ERROR: " + error_message(exc), True, [])], REPORT_SCHEMA
    )


def chained_suite_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole chained suite and store its report, replacing the previous run's.

    A failure anywhere returns a single error row instead of a partial report.
    """
    try:
        report = chained_report(spark, data_dir)
        return replace_table(report, output_dir(spark, "chained_report", data_dir))
    except Exception as exc:  # any failure becomes the report's error row
        return error_report(spark, exc)


def chained_suite_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chained report as one JSON array string."""
    return nested_json(chained_report(spark, data_dir))


def report_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chained report as one JSON object per row, also written as JSON lines files."""
    lines = nested_json_lines(chained_report(spark, data_dir))
    path = output_dir(spark, "report_json_lines", data_dir)
    lines.select(F.col("json").alias("value")).write.mode("overwrite").text(path)
    return lines


def nested_report_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chained report unpacked to one row per tested case row."""
    return flatten_report(chained_report(spark, data_dir))


def failed_test_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line naming the failing tests of the chained report."""
    return failed_digest(chained_report(spark, data_dir))


def report_history_append(
    spark: SparkSession, data_dir: str, run_id: str = "manual"
) -> DataFrame:
    """Add this run's verdicts to the stored history; a rerun of ``run_id`` replaces its rows.

    The history is partitioned by run, and only this run's partition is
    overwritten, so other runs stay untouched.
    """
    rows = chained_report(spark, data_dir).select(
        F.lit(run_id).alias("run_id"),
        "test_id",
        "isFailed",
        F.size("info").cast("long").alias("n_rows"),
    )
    path = output_dir(spark, "report_history", data_dir)
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(path)
    )
    # a declared schema, or Spark would read a run named like a number or date as one
    history = spark.read.schema(rows.schema).parquet(path)
    return history.where(F.col("run_id") == F.lit(run_id)).select(*rows.columns)


def case_stats(flat: DataFrame) -> DataFrame:
    """Per case name: verdict and row count."""
    return flat.groupBy("test_id").agg(
        F.bool_or("isFailed").alias("isFailed"), F.count(F.lit(1)).cast("long").alias("n_rows")
    )


def suite_runs_of(suites: DataFrame, flat: DataFrame) -> DataFrame:
    listed = suites.select("suite_id", F.explode(F.array_distinct("test_ids")).alias("test_id"))
    stats = case_stats(flat).withColumn("found", F.lit(True))
    joined = listed.join(stats, "test_id", "left")
    return joined.select(
        "suite_id",
        "test_id",
        F.coalesce(F.col("found"), F.lit(False)).alias("found"),
        "isFailed",
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
    )


def suite_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored suite's listed cases with their verdicts (missing ones flagged)."""
    start(spark)
    return suite_runs_of(read_suites(spark, data_dir), run_cases(read_cases(spark, data_dir)))


def suite_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One verdict per stored suite, counting missing and failing cases."""
    start(spark)
    suites = read_suites(spark, data_dir)
    runs = suite_runs_of(suites, run_cases(read_cases(spark, data_dir)))
    per_suite = runs.groupBy("suite_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_listed"),
        F.count(F.when(~F.col("found"), 1)).cast("long").alias("n_missing"),
        F.count(F.when(F.col("found") & F.col("isFailed"), 1)).cast("long").alias("n_failed"),
    )
    out = suites.select("suite_id", "suite_name").join(per_suite, "suite_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "suite_id",
        "suite_name",
        F.coalesce("n_listed", zero).alias("n_listed"),
        F.coalesce("n_missing", zero).alias("n_missing"),
        F.coalesce("n_failed", zero).alias("n_failed"),
        ((F.coalesce("n_missing", zero) > 0) | (F.coalesce("n_failed", zero) > 0)).alias("isFailed"),
    )


def suite_report(
    suites: DataFrame, cases: DataFrame, purchases: DataFrame, suite_id
) -> DataFrame:
    """One stored suite run as the chained report: its listed cases (missing ones
    fail with an empty detail), then the dataset checks on purchases."""
    names = (
        suites.where(F.col("suite_id") == F.lit(suite_id))
        .select(F.explode(F.array_distinct("test_ids")).alias("test_id"))
        .distinct()
    )
    listed_cases = cases.join(names, "test_id", "left_semi")
    summary = summarize_cases(run_cases(listed_cases))
    missing = names.join(cases.select("test_id").distinct(), "test_id", "left_anti").select(
        F.concat(F.lit("UDF "), F.col("test_id")).alias("test_id"),
        F.lit(True).alias("isFailed"),
        F.array().cast(INFO_TYPE).alias("info"),
    )
    return chain_reports(summary.unionByName(missing), checks.dataset_checks(purchases))


def suite_chained_report(
    spark: SparkSession, data_dir: str, suite_id: int | None = None
) -> DataFrame:
    """Run one stored suite (by default the one with the smallest id) and store its report."""
    start(spark)
    suites = read_suites(spark, data_dir)
    if suite_id is None:
        first = suites.agg(F.min("suite_id").alias("s")).first()
        suite_id = first["s"] if first else None
    report = suite_report(
        suites, read_cases(spark, data_dir), read_purchases(spark, data_dir), suite_id
    )
    tag = "none" if suite_id is None else str(suite_id)
    return replace_table(report, output_dir(spark, f"suite_report/{tag}", data_dir))


def isolated_suite_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every check and case evaluated on its own; one that raises becomes a row
    with its error instead of stopping the others.

    Cases are evaluated together and stored; only if that job fails are they
    split in halves until each failing case stands alone, so a healthy suite
    costs one job rather than one per case.
    """
    start(spark)
    readers = {
        "purchases": read_purchases,
        "payment_transactions": read_payments,
        "purchase_cases": read_cases,
        "suites": read_suites,
    }

    def verdict(check, *columns: str):
        return lambda: bool(check(read_purchases(spark, data_dir), *columns).first()["isFailed"])

    def guard(read):
        return lambda: require_rows(read(spark, data_dir)).count() == 0

    items = [
        (checks.PARITY_LABEL, verdict(checks.distinct_parity, "transaction_id", "created_at")),
        (checks.ORDER_LABEL, verdict(checks.order_agreement, "created_at", "transaction_id")),
    ] + [(guard_label(name), guard(read)) for name, read in readers.items()]
    path = output_dir(spark, "isolated_cases", data_dir)
    try:
        case_rows = _isolated_cases(spark, read_cases(spark, data_dir), path)
    except Exception as exc:  # without their table no case has a name, so one row stands for all
        case_rows = spark.createDataFrame([("UDF", True, error_message(exc))], ISOLATED_SCHEMA)
    return case_rows.unionByName(run_isolated(spark, items))


def _isolated_cases(spark: SparkSession, cases: DataFrame, path: str) -> DataFrame:
    """Case verdicts, evaluated together; on failure, split by bits of a hash of
    the case name until each failing case stands alone. Names stay on Spark."""

    def attempt(subset: DataFrame, part: str) -> DataFrame:
        summary = summarize_cases(run_cases(subset)).select(
            "test_id", "isFailed", F.lit(None).cast("string").alias("error")
        )
        summary.write.mode("overwrite").parquet(f"{path}/{part}")
        return spark.read.parquet(f"{path}/{part}")

    parts: list[DataFrame] = []
    name_hash = F.xxhash64("test_id")

    def split(cond, label: str, depth: int) -> None:
        subset = cases.where(cond)
        try:
            parts.append(attempt(subset, label))
            return
        except Exception as exc:  # narrowed further, or recorded as the case's error
            names = subset.select("test_id").distinct()
            if depth >= 64 or names.limit(2).count() <= 1:
                label_of = F.concat(F.lit("UDF "), "test_id").alias("test_id")
                message = F.lit(error_message(exc)).alias("error")
                parts.append(names.select(label_of, F.lit(True).alias("isFailed"), message))
                return
            bit = F.shiftright(name_hash, depth).bitwiseAND(F.lit(1))
            split(cond & (bit == 0), label + "0", depth + 1)
            split(cond & (bit == 1), label + "1", depth + 1)

    split(F.lit(True), "p", 0)
    out = spark.createDataFrame([], ISOLATED_SCHEMA)
    for p in parts:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named after the tables).

_CASE_FLAT = f"""WITH RECURSIVE {stacking_cte(
    "SELECT * FROM purchase_cases", ["test_id", "user_id", "product_id"], ["expected"])},
flat AS (
  SELECT test_id, transaction_id, created_at, {expiry_ts('_e')} AS expire_time_after_purchase,
         expected, coalesce({expiry_ts('_e')} <> expected, false) AS isFailed
  FROM stacked),
stats AS (SELECT test_id, bool_or(isFailed) AS failed, count(*) AS n FROM flat GROUP BY test_id),
listed AS (SELECT DISTINCT suite_id, unnest(test_ids) AS test_id FROM suites)"""

SUITE_RUNS_SQL = f"""{_CASE_FLAT}
SELECT l.suite_id, l.test_id, s.test_id IS NOT NULL AS found, s.failed AS isFailed,
       coalesce(s.n, 0) AS n_rows
FROM listed l LEFT JOIN stats s USING (test_id)"""

SUITE_VERDICTS_SQL = f"""{_CASE_FLAT},
runs AS (
  SELECT l.suite_id, s.test_id IS NOT NULL AS found, s.failed
  FROM listed l LEFT JOIN stats s USING (test_id)),
per AS (
  SELECT suite_id, count(*) AS n_listed, count(*) FILTER (WHERE NOT found) AS n_missing,
         count(*) FILTER (WHERE found AND failed) AS n_failed
  FROM runs GROUP BY suite_id)
SELECT suite_id, suite_name, coalesce(n_listed, 0) AS n_listed, coalesce(n_missing, 0) AS n_missing,
       coalesce(n_failed, 0) AS n_failed,
       coalesce(n_missing, 0) > 0 OR coalesce(n_failed, 0) > 0 AS isFailed
FROM suites LEFT JOIN per USING (suite_id)"""

NESTED_REPORT_FLATTEN_SQL = f"""{_CASE_FLAT}
SELECT 'UDF ' || test_id AS test_id, transaction_id, created_at, expire_time_after_purchase,
       expected, isFailed
FROM flat"""

_CHECK_VERDICTS = """SELECT 'For every (transaction_id) there is one and only one (created_at): ' AS test_id,
       count(DISTINCT transaction_id) <> count(DISTINCT created_at) AS failed
FROM purchases
UNION ALL
SELECT 'Transaction_ids are consecutive: ', count(*) FILTER (WHERE r1 <> r2) > 0
FROM (SELECT rank() OVER (ORDER BY created_at NULLS FIRST, transaction_id NULLS FIRST) AS r1,
             rank() OVER (ORDER BY transaction_id NULLS FIRST, created_at NULLS FIRST) AS r2
      FROM purchases)"""

FAILED_TEST_DIGEST_SQL = f"""{_CASE_FLAT},
report AS (
  SELECT 'UDF ' || test_id AS test_id, failed FROM stats
  UNION ALL {_CHECK_VERDICTS})
SELECT count(*) AS n_tests, count(*) FILTER (WHERE failed) AS n_failed,
       coalesce(string_agg(test_id, ',' ORDER BY test_id) FILTER (WHERE failed), '') AS failed_tests
FROM report"""

ISOLATED_SUITE_RUN_SQL = f"""{_CASE_FLAT}
SELECT 'UDF ' || test_id AS test_id, failed AS isFailed, CAST(NULL AS VARCHAR) AS error FROM stats
UNION ALL SELECT test_id, failed, NULL FROM ({_CHECK_VERDICTS})
UNION ALL SELECT 'Row count of purchases is above 0: ', count(*) = 0, NULL FROM purchases
UNION ALL SELECT 'Row count of payment_transactions is above 0: ', count(*) = 0, NULL FROM payment_transactions
UNION ALL SELECT 'Row count of purchase_cases is above 0: ', count(*) = 0, NULL FROM purchase_cases
UNION ALL SELECT 'Row count of suites is above 0: ', count(*) = 0, NULL FROM suites"""

REPORT_HISTORY_APPEND_SQL = f"""{_CASE_FLAT}
SELECT 'manual' AS run_id, 'UDF ' || test_id AS test_id, failed AS isFailed, n AS n_rows FROM stats
UNION ALL SELECT 'manual', test_id, failed, 0 FROM ({_CHECK_VERDICTS})"""
