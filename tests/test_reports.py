"""Jobs without reference SQL, checked by round trips and against exact jobs."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from assayer.operators.checks import array_sorted
from assayer.plans import cases, purchases, suites
from assayer.sources import read_purchases
from tests.conftest import spark_rows


def test_case_json_round_trip(spark, sf001):
    data = json.loads(cases.case_tests_json(spark, sf001).first().data)
    flat = cases.flat_report(spark, sf001)
    assert len(data) == flat.count()
    assert list(data[0]) == flat.columns
    failed = sorted((o["test_id"], o["transaction_id"]) for o in data if o["isFailed"])
    want = sorted((r.test_id, r.transaction_id) for r in flat.where("isFailed").collect())
    assert failed == want
    keys = [(o["test_id"], o["transaction_id"]) for o in data]
    assert keys == sorted(keys)


def test_chained_json_forms_agree(spark, sf001):
    report = suites.chained_suite_report(spark, sf001)
    data = suites.chained_suite_json(spark, sf001).first().data
    parsed = json.loads(data)
    assert len(parsed) == report.count()
    assert {o["test_id"]: o["isFailed"] for o in parsed} == {r.test_id: r.isFailed for r in report.collect()}
    lines = suites.report_json_lines(spark, sf001).collect()
    joined = "[" + ",".join(r.json for r in sorted(lines, key=lambda r: (r.test_id, r.json))) + "]"
    assert joined == data


def test_purchase_arrays_round_trip(spark, sf001):
    arrays = purchases.purchase_arrays(spark, sf001)
    assert arrays.where(~array_sorted("purchases")).count() == 0
    back = arrays.select(F.inline("purchases")).select(
        "user_id", F.col("product").alias("product_id"), "expire_time_after_purchase", "transaction_id", "created_at"
    )
    source = read_purchases(spark, sf001).select(*back.columns)
    assert sorted(spark_rows(back), key=repr) == sorted(spark_rows(source), key=repr)


def test_side_by_side_matches_stacking(spark, sf001):
    sbs = purchases.expiry_side_by_side(spark, sf001)
    assert sbs.where(F.size("original") != F.size("processed")).count() == 0
    processed = sbs.select(F.inline("processed")).select(
        "user_id", F.col("product").alias("product_id"), "transaction_id", "created_at", "expire_time_after_purchase"
    )
    assert sorted(spark_rows(processed), key=repr) == sorted(
        spark_rows(purchases.expiry_table(spark, sf001)), key=repr
    )
    original = sbs.select("user_id", "product_id", "original")
    packed = purchases.purchase_arrays(spark, sf001).withColumnRenamed("purchases", "original")
    assert original.exceptAll(packed).count() == 0 and packed.exceptAll(original).count() == 0


def test_approximate_counts_are_close(spark, sf001):
    approx = purchases.approx_distinct_counts(spark, sf001).first()
    p = read_purchases(spark, sf001)
    exact = p.agg(
        F.count_distinct("transaction_id").alias("t"),
        F.count_distinct("created_at").alias("c"),
        F.count_distinct("user_id").alias("u"),
    ).first()
    for got, want in ((approx.transaction_ids, exact.t), (approx.created_ats, exact.c), (approx.users, exact.u)):
        assert abs(got - want) <= 0.05 * want


def test_report_history_replaces_a_rerun(spark, sf001):
    # results read the stored history lazily, so count each run before the next
    n_first = suites.report_history_append(spark, sf001, run_id="run-a").count()
    assert suites.report_history_append(spark, sf001, run_id="run-a").count() == n_first
    suites.report_history_append(spark, sf001, run_id="run-b").count()
    from assayer.plans.common import output_dir

    history = spark.read.parquet(output_dir(spark, "report_history", sf001))
    per_run = {r.run_id: r["count"] for r in history.groupBy("run_id").count().collect()}
    assert per_run["run-a"] == n_first and per_run["run-b"] == n_first
    assert history.groupBy("run_id", "test_id").count().where("count > 1").count() == 0


def test_suite_report_uses_listed_cases(spark, sf001):
    from assayer.sources import read_suites

    suite_id = read_suites(spark, sf001).agg(F.min("suite_id")).first()[0]
    report = {r.test_id: r for r in suites.suite_chained_report(spark, sf001, suite_id).collect()}
    runs = suites.suite_runs(spark, sf001).where(F.col("suite_id") == suite_id).collect()
    assert len(report) == len(runs) + 2
    for r in runs:
        row = report["UDF " + r.test_id]
        assert row.isFailed is (r.isFailed if r.found else True)
        assert len(row.info) == r.n_rows


def test_case_function_keeps_expected_expiries(spark, data_root):
    from assayer.plans.cases import case_expiry_function, case_tests_flat

    data_dir = os.path.join(data_root, "sf0.001")
    found = case_expiry_function(spark, data_dir)
    names = ["test_id", "transaction_id", "created_at", "expire_time_after_purchase", "expected"]
    rows = found.selectExpr("test_id", "inline(processed)").select(*names)
    flat = case_tests_flat(spark, data_dir).select(*names)
    assert rows.count() == flat.count() and rows.exceptAll(flat).count() == 0
    # callable by name from another session of the same catalog
    other = spark.newSession()
    assert other.sql("SELECT size(stack_case_expiry(array()))").first()[0] == 0


def test_a_missing_table_fails_only_its_own_items(spark, data_root):
    from assayer.plans.suites import isolated_suite_run

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("purchases", "purchase_cases", "suites"):
        os.symlink(os.path.join(data_root, "sf0.001", f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    found = isolated_suite_run(spark, folder).collect()
    assert [r.test_id for r in found if r.error] == ["Row count of payment_transactions is above 0: "]
    os.remove(os.path.join(folder, "purchase_cases.parquet"))
    found = isolated_suite_run(spark, folder).collect()
    assert len(found) == 7 and sum(r.error is not None for r in found) == 3
