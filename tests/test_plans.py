"""Plan shape of every batch job: no cartesian products, no nested-loop joins
and no row-at-a-time Python evaluation."""

from __future__ import annotations

import inspect

import pytest

from assayer.plans import cases, health, loads, purchases, rules, shared, suites

# Jobs that write tables or run several actions are covered by their own tests.
SKIP = {
    "expiry_stacking",
    "case_tests_flat",
    "chained_suite_report",
    "suite_chained_report",
    "report_history_append",
    "report_json_lines",
    "isolated_suite_run",
    "guarded_expiry_stacking",
    "purchase_row_validation",
    "expiry_sql_function",
    "flat_report",
    "expiry_table",
    "chained_report",
}


def batch_jobs():
    jobs = []
    for module in (cases, health, loads, purchases, rules, shared, suites):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in SKIP:
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
                jobs.append((name, fn))
    return jobs


@pytest.mark.parametrize("name,job", batch_jobs(), ids=[n for n, _ in batch_jobs()])
def test_plan_shape(spark, sf001, name, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert banned not in plan, f"{name} plans {banned}"
    assert "FileScan parquet" in plan or "Scan parquet" in plan or "LocalTableScan" in plan
