"""Each check both passes and fails on rows built here; guards really raise."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from assayer.operators import checks
from assayer.operators.health import hourly_counts, require_rows, run_isolated
from assayer.operators.ranking import pair_ranks
from assayer.operators.scan import keyed_max_before, keyed_prefix_count
from tests.fixtures import purchases_from


def rows(spark, spec):
    return purchases_from(spark, [(1, 1, tid, created) for tid, created in spec])


def verdict(df):
    return df.first()["isFailed"]


def test_distinct_parity(spark):
    ok = rows(spark, [(1, "2021-01-01 00:00:00"), (2, "2021-01-02 00:00:00")])
    assert verdict(checks.distinct_parity(ok, "transaction_id", "created_at")) is False
    same_time = rows(spark, [(1, "2021-01-01 00:00:00"), (2, "2021-01-01 00:00:00")])
    assert verdict(checks.distinct_parity(same_time, "transaction_id", "created_at")) is True
    # exact repeats pass: the check is weaker than its label
    repeats = rows(spark, [(1, "2021-01-01 00:00:00"), (1, "2021-01-01 00:00:00")])
    assert verdict(checks.distinct_parity(repeats, "transaction_id", "created_at")) is False
    empty = ok.where(F.lit(False))
    assert verdict(checks.distinct_parity(empty, "transaction_id", "created_at")) is False


@pytest.mark.parametrize("buckets", [None, 1, 3])
def test_order_agreement(spark, buckets):
    gaps = rows(spark, [(1, "2021-01-01 00:00:00"), (5, "2021-01-02 00:00:00"), (9, "2021-01-03 00:00:00")])
    r = checks.order_agreement(gaps, "created_at", "transaction_id", n_buckets=buckets).first()
    assert (r.n_differ, r.isFailed) == (0, False)
    swapped = rows(spark, [(2, "2021-01-01 00:00:00"), (1, "2021-01-02 00:00:00"), (3, "2021-01-03 00:00:00")])
    r = checks.order_agreement(swapped, "created_at", "transaction_id", n_buckets=buckets).first()
    assert (r.n_differ, r.isFailed) == (2, True)
    copies = rows(spark, [(1, "2021-01-01 00:00:00")] * 3 + [(2, None)])
    r = checks.order_agreement(copies, "created_at", "transaction_id", n_buckets=buckets).first()
    assert r.isFailed is True  # the untimed id 2 sorts first by time, last by id
    empty = gaps.where(F.lit(False))
    r = checks.order_agreement(empty, "created_at", "transaction_id").first()
    assert (r.n_differ, r.isFailed) == (0, False)


def test_ranks_match_brute_force_with_buckets(spark):
    rng = random.Random(3)
    spec = [(rng.randrange(0, 40), None if rng.random() < 0.1 else f"2021-01-{rng.randrange(1, 20):02d} 00:00:00") for _ in range(150)]
    df = rows(spark, spec).select("transaction_id", F.unix_micros("created_at").alias("c"))
    data = [(r.transaction_id, r.c) for r in df.collect()]

    def key(v):
        return (v is not None, v if v is not None else 0)

    def rank(row, first, second):
        k = (key(row[first]), key(row[second]))
        return 1 + sum(1 for o in data if (key(o[first]), key(o[second])) < k)

    expected = sorted(((t, c, rank((t, c), 1, 0), rank((t, c), 0, 1)) for t, c in set(data)), key=repr)
    for buckets in (1, 4, 11, 90):
        got = pair_ranks(df, "c", "transaction_id", n_buckets=buckets).collect()
        assert sorted(((r.transaction_id, r.c, r.rank_ab, r.rank_ba) for r in got), key=repr) == expected


def test_keyed_scans_match_brute_force(spark):
    rng = random.Random(4)
    data = [(rng.randrange(0, 4), rng.randrange(0, 60), rng.choice([None, rng.randrange(0, 100)])) for _ in range(200)]
    data = list({(k, o): v for k, o, v in data}.items())
    df = spark.createDataFrame([(k, o, v) for (k, o), v in data], "k long, o long, v long")
    for buckets in (1, 5, 80):
        before = keyed_prefix_count(df, ["k"], ["o"], n_buckets=buckets).collect()
        for r in before:
            assert r.before == sum(1 for (k, o), _ in data if k == r.k and o < r.o)
        maxes = keyed_max_before(df, ["k"], ["o"], "v", out="mb", n_buckets=buckets).collect()
        for r in maxes:
            prior = [v for (k, o), v in data if k == r.k and o < r.o and v is not None]
            assert r.mb == (max(prior) if prior else None)


def test_one_to_one(spark):
    repeated = rows(spark, [(1, "2021-01-01 00:00:00"), (1, "2021-01-01 00:00:00"), (2, "2021-01-02 00:00:00")])
    assert verdict(checks.distinct_parity(repeated, "transaction_id", "created_at")) is False
    strict = checks.one_to_one_check(repeated).first()
    assert (strict.n_bad_ids, strict.n_bad_times, strict.isFailed) == (1, 0, True)
    keys = checks.one_to_one_keys(repeated).collect()
    assert [(k.side, k.transaction_id, k.n_rows, k.n_other) for k in keys] == [("transaction_id", 1, 2, 1)]
    shared_time = rows(spark, [(1, "2021-01-01 00:00:00"), (2, "2021-01-01 00:00:00")])
    sides = {k.side for k in checks.one_to_one_keys(shared_time).collect()}
    assert sides == {"created_at"}
    clean = rows(spark, [(1, "2021-01-01 00:00:00"), (2, "2021-01-02 00:00:00")])
    assert checks.one_to_one_check(clean).first().isFailed is False


def test_key_sequence_order(spark):
    df = purchases_from(
        spark,
        [
            (1, 1, 1, "2021-01-01 00:00:00"),
            (1, 1, 2, "2021-01-03 00:00:00"),
            (1, 1, 3, "2021-01-02 00:00:00"),  # id order breaks time order
            (2, 1, 1, "2021-01-01 00:00:00"),
            (2, 1, 2, None),
            (2, 1, 3, "2021-01-05 00:00:00"),
            (3, 1, 7, "2021-01-05 00:00:00"),
        ],
    )
    got = {(r.user_id, r.n_rows, r.isFailed) for r in checks.key_sequence_order(df).collect()}
    assert got == {(1, 3, True), (2, 3, False), (3, 1, False)}


def test_require_rows_raises_on_empty(spark):
    df = rows(spark, [(1, "2021-01-01 00:00:00")])
    assert require_rows(df).first().row_count == 1
    with pytest.raises(PySparkException) as err:
        require_rows(df.where(F.lit(False))).collect()
    assert "ERROR: row count must be > 0 but is 0" in str(err.value)
    # the guard fires even when no column of it is used downstream
    with pytest.raises(PySparkException):
        require_rows(df.where(F.lit(False))).select(F.lit(1)).collect()


def test_run_isolated_records_errors(spark):
    empty = rows(spark, [(1, "2021-01-01 00:00:00")]).where(F.lit(False))
    out = run_isolated(
        spark,
        [
            ("ok: ", lambda: False),
            ("guard: ", lambda: require_rows(empty).count() == 0),
        ],
    ).collect()
    got = {r.test_id: r for r in out}
    assert got["ok: "].isFailed is False and got["ok: "].error is None
    assert got["guard: "].isFailed is True
    assert "row count must be > 0" in got["guard: "].error


def test_hourly_counts_flags_gaps(spark):
    df = rows(spark, [(1, "2021-01-01 10:15:00"), (2, "2021-01-01 10:45:00"), (3, "2021-01-01 12:00:00")])
    got = [(r.row_count, r.isFailed) for r in hourly_counts(df, "created_at").orderBy("hour").collect()]
    assert got == [(2, False), (0, True), (1, False)]
    assert hourly_counts(df.where(F.lit(False)), "created_at").count() == 0


def test_array_sorted(spark):
    from assayer.operators.stacking import purchase_records

    df = purchases_from(
        spark,
        [(1, 1, 2, "2021-01-02 00:00:00"), (1, 1, 1, "2021-01-01 00:00:00"), (1, 1, 3, None)],
    )
    packed = purchase_records(df)
    assert packed.select(checks.array_sorted("purchases").alias("ok")).first().ok is True
    reversed_ = packed.select(F.reverse("purchases").alias("purchases"))
    assert reversed_.select(checks.array_sorted("purchases").alias("ok")).first().ok is False


def test_run_suite_with_another_transform(spark):
    from assayer.operators.cases import compare_expected
    from assayer.operators.report import run_suite
    from tests.fixtures import worked_cases

    def preset_only(cases):
        return compare_expected(cases, "expire_time_after_purchase", "expected").select(
            "test_id", "transaction_id", "created_at", "expire_time_after_purchase", "expected", "isFailed"
        )

    cases = worked_cases(spark)
    report = run_suite(
        cases, preset_only, cases, [lambda t: checks.distinct_parity(t, "transaction_id", "created_at")]
    ).collect()
    assert {r.test_id for r in report} == {"UDF test1", "UDF test2", checks.PARITY_LABEL}
    assert all(r.isFailed is False for r in report if r.test_id.startswith("UDF"))


def test_isolated_cases_pin_down_the_failing_case(spark, monkeypatch):
    import tempfile

    from assayer.operators import cases as case_ops
    from assayer.plans import suites
    from tests.fixtures import case_rows, TEST1, TEST2
    from assayer.sources.schemas import CASES_SCHEMA

    data = spark.createDataFrame(
        case_rows("good_a", TEST1) + case_rows("good_b", TEST2) + case_rows("broken", TEST1), CASES_SCHEMA
    )
    real = case_ops.run_cases

    def fragile(cases, *args, **kwargs):
        flat = real(cases, *args, **kwargs)
        # raises while evaluating any row of the case named 'broken'
        guard = F.when(F.col("test_id") == "broken", F.raise_error(F.lit("broken case"))).otherwise(F.lit(True))
        return flat.where(guard)

    monkeypatch.setattr(suites, "run_cases", fragile)
    out = {r.test_id: r for r in suites._isolated_cases(spark, data, tempfile.mkdtemp(prefix="run-", dir="/tmp")).collect()}
    assert set(out) == {"UDF good_a", "UDF good_b", "UDF broken"}
    assert out["UDF broken"].isFailed is True and "broken case" in out["UDF broken"].error
    assert out["UDF good_b"].isFailed is True and out["UDF good_b"].error is None
    assert out["UDF good_a"].isFailed is False
