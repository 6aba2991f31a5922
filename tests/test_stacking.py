"""The stacking rule against a plain loop, on rows built here, including odd ones."""

from __future__ import annotations

import random
import tempfile

import pytest
from pyspark.sql import functions as F

from assayer.operators.stacking import (
    expiry_array,
    purchase_records,
    register_expiry_function,
    stack_expiry,
)
from assayer.plans.purchases import expiry_stacking_single_sequence
from tests.conftest import spark_rows
from tests.fixtures import purchases_from

DAY_US = 86_400_000_000
PERIOD_MS = 30 * 86_400_000


def loop_expiries(rows, keyed=True, stack_ms=PERIOD_MS, restart_ms=PERIOD_MS):
    """The rule as written: walk each key's purchases in time then id order."""
    groups = {}
    for r in rows:
        key = (r[0], r[1]) if keyed else ()
        groups.setdefault(key, []).append(r)
    out = []
    for key, members in groups.items():
        timed = sorted((m for m in members if m[3] is not None), key=lambda m: (m[3], m[2]))
        prev = None
        for m in timed:
            us = m[3]
            if prev is None or us > prev * 1000:
                prev = us // 1000 + restart_ms
            else:
                prev = prev + stack_ms
            out.append((m[0], m[1], m[2], m[3], prev * 1000))
        out.extend((m[0], m[1], m[2], None, None) for m in members if m[3] is None)
    return sorted(out, key=repr)


def random_rows(seed: int, n: int):
    rng = random.Random(seed)
    base = 1_609_459_200_000_000  # 2021-01-01 UTC
    rows = []
    for i in range(n):
        user = rng.choice([1, 2, 3])
        product = rng.choice([10, 20])
        step = rng.choice([0, 900, 29 * DAY_US, 30 * DAY_US, 31 * DAY_US, 45 * DAY_US])
        created = base + rng.randrange(0, 400) * DAY_US // 4 + step + rng.randrange(0, 1_000_000)
        if rng.random() < 0.05:
            created = None
        rows.append((user, product, 1000 + rng.randrange(0, n), created))
    rows += rows[:3]  # exact repeats
    return rows


def to_df(spark, rows):
    import datetime as dt

    def text(us):
        if us is None:
            return None
        return (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=us)).isoformat(sep=" ")

    return purchases_from(spark, [(u, p, t, text(c)) for u, p, t, c in rows])


@pytest.mark.parametrize("seed,buckets", [(1, None), (2, 1), (3, 7), (4, 29), (13, 150)])
def test_matches_loop(spark, seed, buckets):
    rows = random_rows(seed, 300)
    df = to_df(spark, rows)
    got = stack_expiry(df, n_buckets=buckets).select(
        "user_id", "product_id", "transaction_id",
        F.unix_micros("created_at"), F.unix_micros("expire_time_after_purchase"),
    )
    assert sorted(spark_rows(got), key=repr) == loop_expiries(rows)


def test_single_sequence_matches_loop(spark):
    rows = random_rows(5, 400)
    got = stack_expiry(to_df(spark, rows), keys=[], n_buckets=13).select(
        "user_id", "product_id", "transaction_id",
        F.unix_micros("created_at"), F.unix_micros("expire_time_after_purchase"),
    )
    assert sorted(spark_rows(got), key=repr) == loop_expiries(rows, keyed=False)


def test_different_rows_stack_alike_without_counting_copies(spark):
    df = to_df(spark, random_rows(7, 300)).distinct()
    counted, uncounted = (stack_expiry(df, n_buckets=5, copies=copies) for copies in (True, False))
    assert sorted(spark_rows(counted), key=repr) == sorted(spark_rows(uncounted), key=repr)


def test_single_sequence_goes_on_beyond_the_range_of_timestamps(spark):
    # made up for the test: the last purchases are so late that no timestamp holds their expiry
    last_us = 2**63 - 1
    rows = [(1, 1, 10, 0), (2, 1, 11, last_us - 40 * DAY_US), (3, 2, 12, last_us - 20 * DAY_US), (3, 2, 13, None)]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    given = spark.createDataFrame(rows, "user_id long, product_id long, transaction_id long, us long").select(
        "user_id", "product_id", F.lit(None).cast("timestamp").alias("expire_time_after_purchase"), "transaction_id",
        F.timestamp_micros("us").alias("created_at"), F.lit(1).cast("long").alias("load_id"),
        F.timestamp_micros(F.lit(0)).alias("loaded_at"),
    )
    given.write.parquet(f"{folder}/purchases.parquet")
    got = expiry_stacking_single_sequence(spark, folder).select(
        "transaction_id", "expiry_ms", F.unix_millis("expire_time_after_purchase")
    )
    second = (last_us - 40 * DAY_US) // 1000 + PERIOD_MS
    assert sorted(spark_rows(got)) == [
        (10, PERIOD_MS, PERIOD_MS), (11, second, second), (12, second + PERIOD_MS, None), (13, None, None)
    ]


def test_independent_of_row_order(spark):
    rows = random_rows(6, 200)
    shuffled = rows[:]
    random.Random(0).shuffle(shuffled)
    a = stack_expiry(to_df(spark, rows)).select("transaction_id", "created_at", "expire_time_after_purchase")
    b = stack_expiry(to_df(spark, shuffled).repartition(5)).select(
        "transaction_id", "created_at", "expire_time_after_purchase"
    )
    assert sorted(spark_rows(a), key=repr) == sorted(spark_rows(b), key=repr)


def test_edge_cases(spark):
    df = purchases_from(
        spark,
        [
            # purchase exactly at the previous expiry stacks
            (1, 1, 1, "2021-01-01 00:00:00"),
            (1, 1, 2, "2021-01-31 00:00:00"),
            # sub-millisecond fraction is truncated
            (2, 1, 1, "2021-01-01 00:00:00.000900"),
            # a given expiry is replaced; an untimed row gets none and is skipped
            (3, 1, 1, "2021-01-01 00:00:00", "2030-01-01 00:00:00"),
            (3, 1, 2, None),
            (3, 1, 3, "2021-03-01 00:00:00"),
            # interleaved products stack independently
            (4, 1, 1, "2021-01-01 00:00:00"),
            (4, 2, 2, "2021-01-02 00:00:00"),
            (4, 1, 3, "2021-01-03 00:00:00"),
        ],
    )
    got = {
        (r.user_id, r.product_id, r.transaction_id): r.e
        for r in stack_expiry(df, branch="branch")
        .select("user_id", "product_id", "transaction_id", F.date_format("expire_time_after_purchase", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("e"))
        .collect()
    }
    assert got[(1, 1, 2)] == "2021-03-02 00:00:00.000000"
    assert got[(2, 1, 1)] == "2021-01-31 00:00:00.000000"
    assert got[(3, 1, 1)] == "2021-01-31 00:00:00.000000"
    assert got[(3, 1, 2)] is None
    assert got[(3, 1, 3)] == "2021-03-31 00:00:00.000000"
    assert got[(4, 1, 3)] == "2021-03-02 00:00:00.000000"
    assert got[(4, 2, 2)] == "2021-02-01 00:00:00.000000"
    branches = {
        (r.user_id, r.transaction_id): r.branch
        for r in stack_expiry(df, branch="branch").select("user_id", "transaction_id", "branch").collect()
    }
    assert branches[(1, 1)] == "first" and branches[(1, 2)] == "stacked"
    assert branches[(3, 2)] is None and branches[(3, 3)] == "restart"


def test_array_fold_and_sql_function_equal_the_scan(spark):
    rows = random_rows(8, 250)
    df = to_df(spark, rows)
    scan = stack_expiry(df).select(
        "user_id", "product_id", "transaction_id",
        F.unix_micros("created_at"), F.unix_micros("expire_time_after_purchase"),
    )
    arrays = purchase_records(df)
    folded = arrays.select(F.inline(expiry_array(F.col("purchases")))).select(
        "user_id", F.col("product").alias("product_id"), "transaction_id",
        F.unix_micros("created_at"), F.unix_micros("expire_time_after_purchase"),
    )
    assert sorted(spark_rows(folded), key=repr) == sorted(spark_rows(scan), key=repr)
    name = register_expiry_function(spark)
    arrays.createOrReplaceTempView("test_arrays")
    via_sql = spark.sql(
        f"SELECT inline(processed) FROM (SELECT {name}(purchases) AS processed FROM test_arrays)"
    ).select(
        "user_id", F.col("product").alias("product_id"), "transaction_id",
        F.unix_micros("created_at"), F.unix_micros("expire_time_after_purchase"),
    )
    assert sorted(spark_rows(via_sql), key=repr) == sorted(spark_rows(scan), key=repr)


def test_mutant_fold_matches_loop(spark):
    rows = random_rows(9, 200)
    arrays = purchase_records(to_df(spark, rows))
    folded = arrays.select(F.inline(expiry_array(F.col("purchases"), stack_days=31))).select(
        "user_id", F.col("product").alias("product_id"), "transaction_id",
        F.unix_micros("created_at"), F.unix_micros("expire_time_after_purchase"),
    )
    expected = loop_expiries(rows, stack_ms=31 * 86_400_000)
    assert sorted(spark_rows(folded), key=repr) == expected


def test_no_python_in_stacking_plan(spark):
    rows = random_rows(10, 50)
    plan = stack_expiry(to_df(spark, rows))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_large_group_of_copies(spark):
    rows = random_rows(11, 120)
    hot = (1, 10, 5000, 1_609_459_200_000_000 + 123_456)
    rows = rows + [hot] * 400
    for buckets in (1, 6):
        got = stack_expiry(to_df(spark, rows), n_buckets=buckets, branch="branch").select(
            "user_id", "product_id", "transaction_id",
            F.unix_micros("created_at"), F.unix_micros("expire_time_after_purchase"),
        )
        assert sorted(spark_rows(got), key=repr) == loop_expiries(rows)


def test_many_ranges_scan_the_stored_rows_a_few_times(spark):
    rows = random_rows(12, 60)
    plan = stack_expiry(to_df(spark, rows), n_buckets=40)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") <= 4
    assert plan.count("Exchange hashpartitioning") <= 6
    assert "Exchange SinglePartition" not in plan.split("BroadcastExchange")[0]  # rows never meet in one task


def test_copies_and_ties(spark, sf001):
    from assayer.plans.purchases import (
        EXPIRY_STACKING_TIES_REPORT_SQL,
        expiry_stacking_ties_report,
        stacking_copy_groups,
    )
    from tests.conftest import as_bag, duck_rows

    found = stacking_copy_groups(spark, sf001)
    assert found.count() == spark.read.parquet(f"{sf001}/purchase_replays.parquet").count()
    groups = found.where("created_at IS NOT NULL").groupBy("user_id", "product_id", "transaction_id", "created_at")
    spans = groups.agg(F.count("*").alias("n"), F.count_distinct("expiry_ms").alias("d"), (F.max("expiry_ms") - F.min("expiry_ms")).alias("s"))
    assert spans.where("n <> d OR s <> (n - 1) * 2592000000").isEmpty()
    assert found.where("(created_at IS NULL) <> (expiry_ms IS NULL)").isEmpty()
    ties = spark_rows(expiry_stacking_ties_report(spark, sf001))
    assert ties and as_bag(ties) == as_bag(duck_rows(sf001, EXPIRY_STACKING_TIES_REPORT_SQL))
