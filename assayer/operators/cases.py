"""Expected-versus-actual tests of the stacking rule over named test cases.

A case is all rows sharing a ``test_id``. Instead of one query per case, the
case name joins the sequence keys, so every case runs in one plan and cases
never affect each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.operators.fold import fold_steps
from assayer.operators.stacking import expiry_step, stack_expiry

CASE_KEYS = ["test_id", "user_id", "product_id"]
FLAT_COLUMNS = [
    "test_id",
    "transaction_id",
    "created_at",
    "expire_time_after_purchase",
    "expected",
    "isFailed",
]


def failed(actual: Column, expected: Column, null_safe: bool = False) -> Column:
    """True when the two differ. By default a NULL on either side passes; with
    ``null_safe`` a NULL on exactly one side fails."""
    if null_safe:
        return ~actual.eqNullSafe(expected)
    return F.coalesce(actual != expected, F.lit(False))


def compare_expected(
    df: DataFrame, actual: str, expected: str, null_safe: bool = False, out: str = "isFailed"
) -> DataFrame:
    """Add ``out``: whether ``actual`` differs from ``expected``."""
    return df.withColumn(out, failed(F.col(actual), F.col(expected), null_safe))


def run_cases(
    cases: DataFrame, days: int = 30, null_safe: bool = False, branch: str | None = None
) -> DataFrame:
    """Flat report: every case row with its computed expiry and verdict.

    The given expiry is replaced by the computed one. Rows tied on time and id
    are ordered by their expected value, so a repeated purchase expected at two
    expiries is matched in order.
    """
    stacked = stack_expiry(cases, keys=CASE_KEYS, days=days, ties=["expected"], branch=branch)
    flat = compare_expected(stacked, "expire_time_after_purchase", "expected", null_safe)
    cols = FLAT_COLUMNS + ([branch] if branch else [])
    return flat.select(*cols)


def info_struct(expiry: str = "expire_time_after_purchase") -> Column:
    return F.struct(
        F.col("transaction_id").alias("transaction_id"),
        F.col("created_at").alias("created_at"),
        F.col(expiry).alias("expire_time_after_purchase"),
        F.col("expected").alias("expected"),
        F.col("isFailed").alias("isFailed"),
    )


def summarize_cases(flat: DataFrame, prefix: str = "UDF ") -> DataFrame:
    """Nested report: one row per case, failed if any row failed, with every row's
    detail ordered by time (NULL first), id, expected and computed expiry (NULL first)."""
    sort_key = F.struct(
        F.col("created_at").alias("c"),
        F.col("transaction_id").alias("t"),
        F.col("expected").alias("x"),
        F.col("expire_time_after_purchase").alias("e"),
        F.col("isFailed").alias("f"),
        info_struct().alias("r"),
    )
    grouped = flat.groupBy("test_id").agg(
        F.bool_or("isFailed").alias("isFailed"),
        F.sort_array(F.collect_list(sort_key)).alias("_s"),
    )
    return grouped.select(
        F.concat(F.lit(prefix), F.col("test_id")).alias("test_id"),
        "isFailed",
        F.transform("_s", lambda s: s["r"]).alias("info"),
    )


def mutation_report(cases: DataFrame, days: int = 30, mutant_stack_days: int = 31) -> DataFrame:
    """Each case row under the rule and under a mutant whose stacking branch adds
    ``mutant_stack_days``; first and restart rows keep ``days`` in both.

    Both rules take the rows in one pass and in the same order, so tied rows are paired the
    same way.
    """
    rows = cases.select(*CASE_KEYS, "transaction_id", "created_at", "expected")
    rules = {"expiry_30": expiry_step("created_at", days=days)}
    rules["expiry_31"] = expiry_step("created_at", days=days, stack_days=mutant_stack_days)
    timed = fold_steps(rows.where("created_at IS NOT NULL"), CASE_KEYS, ["created_at", "transaction_id", "expected"], rules)
    timed = timed.withColumns({out: F.timestamp_millis(out) for out in rules})
    out = timed.unionByName(rows.where("created_at IS NULL"), allowMissingColumns=True)
    out = out.select("test_id", "transaction_id", "created_at", "expected", *rules)
    return out.withColumns(
        {
            "failed_30": failed(F.col("expiry_30"), F.col("expected")),
            "failed_31": failed(F.col("expiry_31"), F.col("expected")),
        }
    )


def mutation_summary(report: DataFrame) -> DataFrame:
    """Cases failing under each rule, and cases the mutant makes fail that passed."""
    per_case = report.groupBy("test_id").agg(
        F.bool_or("failed_30").alias("f30"), F.bool_or("failed_31").alias("f31")
    )
    return per_case.agg(
        F.count(F.lit(1)).alias("n_cases"),
        F.count(F.when(F.col("f30"), 1)).alias("n_failed_30"),
        F.count(F.when(F.col("f31"), 1)).alias("n_failed_31"),
        F.count(F.when(F.col("f31") & ~F.col("f30"), 1)).alias("n_caught"),
    ).select(*[F.col(c).cast("long") for c in ["n_cases", "n_failed_30", "n_failed_31", "n_caught"]])
