"""The worked cases: per-row results, the nested report and its JSON rendering."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from assayer.functions.labels import ORDER_LABEL, PARITY_LABEL
from assayer.operators import checks
from assayer.operators.cases import run_cases, summarize_cases
from assayer.operators.report import chain_reports, nested_json, text_report
from assayer.sources.schemas import PURCHASES_SCHEMA
from tests.fixtures import TEST1, worked_cases, ts


def test_flat_report_matches_worked_examples(spark):
    flat = run_cases(worked_cases(spark)).orderBy("test_id", "transaction_id").collect()
    got = {(r.test_id, r.transaction_id): r for r in flat}
    assert got[("test1", 70000003)].expire_time_after_purchase == ts("2021-03-23 09:01:00").replace(tzinfo=None)
    assert got[("test2", 70000002)].expire_time_after_purchase == ts("2021-02-22 09:30:00.042").replace(tzinfo=None)
    assert got[("test2", 70000003)].expire_time_after_purchase == ts("2021-03-24 09:30:00.042").replace(tzinfo=None)
    failing = [(r.test_id, r.transaction_id) for r in flat if r.isFailed]
    assert failing == [("test2", 70000003)]


def test_chained_report_and_json(spark):
    cases = worked_cases(spark)
    summary = summarize_cases(run_cases(cases))
    purchases = cases.where(F.col("test_id") == "test1").select(
        "user_id", "product_id", "expire_time_after_purchase", "transaction_id", "created_at",
        F.lit(1).cast("long").alias("load_id"), F.col("created_at").alias("loaded_at"),
    )
    assert purchases.schema.fieldNames() == PURCHASES_SCHEMA.fieldNames()
    report = chain_reports(summary, checks.dataset_checks(purchases))
    rows = {r.test_id: r for r in report.collect()}
    assert set(rows) == {"UDF test1", "UDF test2", PARITY_LABEL, ORDER_LABEL}
    assert rows["UDF test1"].isFailed is False
    assert rows["UDF test2"].isFailed is True
    assert rows[PARITY_LABEL].isFailed is False and rows[PARITY_LABEL].info == []
    assert rows[ORDER_LABEL].isFailed is False
    assert len(rows["UDF test2"].info) == 4

    data = nested_json(report).first().data
    parsed = json.loads(data)
    assert json.dumps(parsed, separators=(",", ":"), ensure_ascii=False) == data
    assert [o["test_id"] for o in parsed] == sorted(rows)
    test2 = next(o for o in parsed if o["test_id"] == "UDF test2")
    assert list(test2) == ["test_id", "isFailed", "info"]
    last = test2["info"][3]
    assert last == {
        "transaction_id": 70000003,
        "created_at": "2021-01-23T09:45:00.042308Z",
        "expire_time_after_purchase": "2021-03-24T09:30:00.042Z",
        "expected": "2021-03-25T09:30:00.042Z",
        "isFailed": True,
    }
    assert test2["info"][0]["created_at"] == "2020-11-23T09:01:00Z"


def test_text_report(spark):
    cases = worked_cases(spark).where(F.col("test_id") == "test1")
    purchases = cases.select("transaction_id", "created_at")
    lines = {r.Test_results for r in text_report(checks.dataset_checks(purchases)).collect()}
    assert lines == {PARITY_LABEL + "passed", ORDER_LABEL + "passed"}
    assert len(TEST1) == 4


def test_mutant_is_caught(spark):
    from assayer.operators.cases import mutation_report

    rows = mutation_report(worked_cases(spark)).where(F.col("test_id") == "test1").collect()
    assert sum(r.failed_31 for r in rows) == 3
    assert not any(r.failed_30 for r in rows)
