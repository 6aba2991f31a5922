"""Composed rules, misplaced rows, stored versions and alerts against plain loops on built rows."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
import time

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from assayer.operators.disorder import greater_before, misplaced
from assayer.operators.fold import Step, fold_steps
from assayer.operators.stacking import expiry_step
from assayer.plans.common import current_table, replace_table
from assayer.plans.loads import DISTINCT_COUNTS_SQL, distinct_counts_any_period
from assayer.plans.rules import filled_expiries, rule_change_impact
from assayer.sources.schemas import PURCHASES_SCHEMA
from assayer.sources.tables import SchemaMismatch, read_table
from assayer.streaming.silence import HOURS, SilenceWatch, outages
from tests.conftest import duck_rows, spark_rows
from tests.fixtures import purchases_from

DAY = 86_400_000
START = dt.datetime(2021, 1, 1)


def made_up_purchases(seed: int) -> list[tuple]:
    """One long sequence, short ones, copies, missing times and given expiries between milliseconds."""
    rng, rows = random.Random(seed), []
    for user, n in [(1, 400), (None, 30), *[(u, 4) for u in range(2, 30)]]:
        for i in range(n):
            at = START + dt.timedelta(days=rng.uniform(0, n * 32), microseconds=rng.randint(0, 2000))
            given = at + dt.timedelta(days=rng.choice([-40, 5, 90]), microseconds=7)
            row = (user, 1, i, None if rng.random() < 0.05 else str(at), str(given) if rng.random() < 0.2 else None)
            rows += [row] * rng.choice([1, 1, 1, 3])
    return rows


def micros(text: str) -> int:
    return (dt.datetime.fromisoformat(text) - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)


def walk(rows, stack_days, keep_given):
    """Each timed row's expiry in milliseconds (a given one in microseconds too), by the rule as it is stated."""
    last, found = {}, []
    for user, _, tid, at, given in sorted((r for r in rows if r[3]), key=lambda r: (str(r[0]), micros(r[3]), r[2], r[4] is not None, r[4] or "")):
        before, us = last.get(user), micros(at)
        if keep_given and given:
            last[user] = micros(given)
        elif before is None or us > before:
            last[user] = (us // 1000 + 30 * DAY) * 1000
        else:
            last[user] = (before // 1000 + stack_days * DAY) * 1000
        found.append((user, tid, us, last[user]))
    return found


@pytest.mark.parametrize("n_ranges", [1, 7, 60])
def test_rules_equal_a_plain_loop(spark, n_ranges):
    rows = made_up_purchases(n_ranges)
    df = purchases_from(spark, rows).repartition(5)
    filled = filled_expiries(df, n_ranges=n_ranges)
    got = [(u, t, c, e) for u, _, t, c, e, _ in spark_rows(filled.where("created_at IS NOT NULL"))]
    assert sorted(got, key=repr) == sorted(walk(rows, 30, keep_given=True), key=repr)
    assert filled.count() == len(rows) and filled.where("created_at IS NULL AND filled").isEmpty()
    old, new = walk(rows, 30, keep_given=False), walk(rows, 31, keep_given=False)
    for r in rule_change_impact(df, n_ranges=n_ranges).collect():
        a, b = ([e for u, *_, e in found if u == r.user_id] for found in (old, new))
        assert (r.n_purchases, r.n_changed) == (len(a), sum(x != y for x, y in zip(a, b)))
        assert (r.end_30_ms, r.end_31_ms) == tuple(max(x) // 1000 if x else None for x in (a, b))


def test_a_running_count_over_the_whole_table(spark):
    df = spark.range(1000).repartition(9).withColumn("w", F.col("id") % 3)
    counted = fold_steps(df, [], ["id"], {"n": Step(F.lit(0), F.col("w"), F.col("w"))}, n_ranges=11)
    assert [r.n for r in counted.orderBy("id").collect()] == list(np.cumsum(np.arange(1000) % 3))
    assert fold_steps(df.limit(0), ["w"], ["id"], {"n": Step(F.lit(0), F.col("w"), F.col("w"))}).count() == 0
    with pytest.raises(ValueError):
        expiry_step("created_at", days=30, stack_days=29)


def test_misplaced_rows_equal_all_pairs(spark):
    rng = random.Random(3)
    assert greater_before(np.array([5, 1, 4, 2]), np.array([1, 2, 1, 7])).tolist() == [0, 1, 1, 2]
    rows = [(1, 1, rng.choice([i, rng.randrange(300)]), str(START + dt.timedelta(seconds=i // 2))) for i in range(300)]
    rows += rows[:40] + [(1, 1, 5, None)] + [(1, 1, 299, str(START))] * 50
    points = [(micros(r[3]), r[2]) for r in rows if r[3]]
    want = {(t, i): (sum(u < t and j > i for u, j in points), sum(u > t and j < i for u, j in points)) for t, i in points}
    for blocks in (1, 6, 100):
        found = spark_rows(misplaced(purchases_from(spark, rows), "created_at", "transaction_id", blocks))
        assert {(t, i): counts for t, i, *counts in found} == {p: [*n] for p, n in want.items() if any(n)}


def test_sketches_count_within_five_percent(spark, sf001):
    exact = {r[0]: r[1:] for r in duck_rows(sf001, DISTINCT_COUNTS_SQL)}
    found = {r.day: (r.users, r.transaction_ids) for r in distinct_counts_any_period(spark, sf001).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(a - b) <= 0.05 * b for day in exact for a, b in zip(found[day], exact[day]))


def test_a_failed_write_leaves_the_table_as_it_was(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    assert current_table(spark, path) is None
    replace_table(spark.range(5), path)
    with pytest.raises(PySparkException):
        replace_table(spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("stopped"))).alias("id")), path)
    assert current_table(spark, path).count() == 5
    assert replace_table(current_table(spark, path).where("id > 2"), path).count() == 2 == current_table(spark, path).count()


def test_other_columns_than_declared_are_refused(spark):
    df = purchases_from(spark, [(1, 1, 1, "2021-01-01 00:00:00")])
    changed = {"missing": df.drop("load_id"), "undeclared": df.withColumn("more", F.lit(1)), "is int": df.withColumn("load_id", F.lit(1))}
    for problem, other in changed.items():
        path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t.parquet"
        other.write.parquet(path)
        with pytest.raises(SchemaMismatch, match=problem):
            read_table(spark, path, PURCHASES_SCHEMA, exact=True)


def test_alerts_follow_the_clock(spark):
    at = [dt.datetime(2021, 1, 1, h, 20, tzinfo=dt.timezone.utc) for h in range(12)]
    hours = spark.createDataFrame([(at[h].replace(minute=0), at[h], at[h]) for h in (1, 2, 5)], HOURS)
    hour = 3_600_000_000
    base = micros("2021-01-01 00:00:00")
    closed = (base + 3 * hour, 2, base + 2 * hour + hour // 3, base + 5 * hour + hour // 3)
    assert spark_rows(outages(hours, at[6])) == [closed]
    assert spark_rows(outages(hours, at[7])) == [closed, (base + 6 * hour, 1, base + 5 * hour + hour // 3, None)]
    watch = SilenceWatch(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert watch.alerts() is None and watch.tick(at[0]).count() == 0
    watch.on_loads(purchases_from(spark, [(1, 1, 1, None)]), 0)
    clock = watch.keep_watch(spark.readStream.format("rate").load())
    for _ in range(60):  # no load arrives, yet the alert is raised
        if not watch.alerts().isEmpty():
            break
        time.sleep(1)
    clock.stop()
    assert watch.alerts().where("resumed_at IS NULL").count() == 1
