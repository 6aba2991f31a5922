"""Reports: readable verdict lines, the chained nested report, and JSON renderings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.functions.timestamps import json_timestamp
from assayer.sources.schemas import INFO_TYPE

REPORT_COLUMNS = ["test_id", "isFailed", "info"]


def text_report(verdicts: DataFrame) -> DataFrame:
    """One line per verdict: its label followed by 'passed' or 'failed'."""
    return verdicts.select(
        F.concat(
            F.col("test_id"),
            F.when(F.col("isFailed"), F.lit("failed")).otherwise(F.lit("passed")),
        ).alias("Test_results")
    )


def chain_reports(case_summary: DataFrame, checks: DataFrame) -> DataFrame:
    """Nested case verdicts followed by dataset checks; checks get an empty detail."""
    checks = checks.select(
        "test_id", "isFailed", F.coalesce(F.col("info"), F.array().cast(INFO_TYPE)).alias("info")
    )
    return case_summary.select(*REPORT_COLUMNS).unionByName(checks)


def _json_options() -> dict:
    return {"ignoreNullFields": "false"}


def flat_row_json() -> Column:
    """JSON object of one flat report row, keys in report order, NULLs kept."""
    return F.to_json(
        F.struct(
            F.col("test_id").alias("test_id"),
            F.col("transaction_id").alias("transaction_id"),
            json_timestamp(F.col("created_at")).alias("created_at"),
            json_timestamp(F.col("expire_time_after_purchase")).alias("expire_time_after_purchase"),
            json_timestamp(F.col("expected")).alias("expected"),
            F.col("isFailed").alias("isFailed"),
        ),
        _json_options(),
    )


def nested_row_json() -> Column:
    """JSON object of one nested report row; ``info`` in its array order ([] if NULL)."""
    info = F.transform(
        F.coalesce(F.col("info"), F.array().cast(INFO_TYPE)),
        lambda x: F.struct(
            x["transaction_id"].alias("transaction_id"),
            json_timestamp(x["created_at"]).alias("created_at"),
            json_timestamp(x["expire_time_after_purchase"]).alias("expire_time_after_purchase"),
            json_timestamp(x["expected"]).alias("expected"),
            x["isFailed"].alias("isFailed"),
        ),
    )
    return F.to_json(
        F.struct(
            F.col("test_id").alias("test_id"),
            F.col("isFailed").alias("isFailed"),
            info.alias("info"),
        ),
        _json_options(),
    )


def json_array(objects: DataFrame, order: list[Column], json: str = "json") -> DataFrame:
    """One row, column ``data``: '[' + objects joined by ',' in ``order`` + ']'.

    The whole report becomes a single cell, so it is gathered in one task: meant
    for summaries a caller reads in one response. ``write_json_lines`` is the
    form for large reports.
    """
    key = F.struct(*[c.alias(f"k{i}") for i, c in enumerate(order)], F.col(json).alias("j"))
    agg = objects.agg(F.sort_array(F.collect_list(key)).alias("_s"))
    return agg.select(
        F.concat(
            F.lit("["),
            F.array_join(F.transform("_s", lambda s: s["j"]), ","),
            F.lit("]"),
        ).alias("data")
    )


def flat_json(flat: DataFrame) -> DataFrame:
    """The flat report as one JSON array string, ordered by case, id, time, expected."""
    objs = flat.withColumn("json", flat_row_json())
    order = [
        F.col("test_id"),
        F.col("transaction_id"),
        F.col("created_at"),
        F.col("expected"),
    ]
    return json_array(objs, order)


def nested_json_lines(report: DataFrame) -> DataFrame:
    """One row per report row: ``test_id`` and its JSON object."""
    return report.select("test_id", nested_row_json().alias("json"))


def nested_json(report: DataFrame) -> DataFrame:
    """The nested report as one JSON array string ordered by test_id (then object text)."""
    return json_array(nested_json_lines(report), [F.col("test_id")])


def flatten_report(report: DataFrame) -> DataFrame:
    """One row per detail element of a nested report (empty details give none)."""
    return report.select("test_id", F.inline("info"))


def failed_digest(report: DataFrame) -> DataFrame:
    """One row: tests, failures, and the failing labels sorted and joined by ','."""
    agg = report.agg(
        F.count(F.lit(1)).alias("n_tests"),
        F.count(F.when(F.col("isFailed"), 1)).alias("n_failed"),
        F.sort_array(F.collect_list(F.when(F.col("isFailed"), F.col("test_id")))).alias("_f"),
    )
    return agg.select(
        F.col("n_tests").cast("long"),
        F.col("n_failed").cast("long"),
        F.array_join("_f", ",").alias("failed_tests"),
    )


def run_suite(cases: DataFrame, transform, checked: DataFrame, checks: list) -> DataFrame:
    """Chain transformation tests and dataset checks into one nested report.

    ``transform`` maps the case rows to the flat report (``test_id``,
    ``transaction_id``, ``created_at``, ``expire_time_after_purchase``,
    ``expected``, ``isFailed``), keeping cases independent; each of ``checks``
    maps ``checked`` to verdict rows (``test_id``, ``isFailed``).
    """
    from assayer.operators.cases import summarize_cases
    from assayer.operators.checks import verdict_rows

    summary = summarize_cases(transform(cases))
    return chain_reports(summary, verdict_rows([check(checked) for check in checks]))
