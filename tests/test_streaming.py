"""Streams and incremental merges against the batch jobs, over several loads,
including a late purchase and a restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from assayer.operators.stacking import stack_expiry
from assayer.plans.purchases import PURCHASE_COLUMNS, load_checks
from assayer.streaming import keyed_table
from assayer.streaming.expiry_stream import expiry_stacking_stream, run_expiry_stream
from assayer.streaming.incremental import EXPIRY_TABLE, KEYS, expiry_stacking_incremental, merge_batch, merge_loads
from assayer.streaming.keyed_table import read_keyed
from assayer.streaming.monitor import REPORT_COLUMNS, LoadMonitor
from assayer.sources.landing import arriving, arrivals, land, landed_stream
from assayer.sources.schemas import DELIVERIES_SCHEMA, PURCHASES_SCHEMA
from assayer.streaming.source import purchase_stream, stream_glob
from tests.conftest import spark_rows
from tests.fixtures import ts

LOADS = {
    2021010100: [
        (1, 1, None, 11, "2021-01-01 00:00:00"),
        (1, 1, None, 12, "2021-01-20 00:00:00"),
        (2, 1, None, 21, "2021-01-01 00:10:00"),
    ],
    2021010101: [
        (1, 1, None, 13, "2021-03-01 00:00:00"),
        (2, 1, None, 22, None),
    ],
    # a late purchase before every other of user 1, and an exact repeat
    2021010104: [
        (1, 1, "2021-01-01 00:00:00", 10, "2020-12-25 00:00:00"),
        (2, 1, None, 21, "2021-01-01 00:10:00"),
        (2, 1, None, 21, "2021-01-01 00:10:00"),
    ],
    # two purchases share a time: this load fails the parity check
    2021010105: [
        (3, 2, None, 31, "2021-02-01 00:00:00"),
        (3, 2, None, 32, "2021-02-01 00:00:00"),
    ],
}

SCHEMA = pa.schema(
    [
        ("user_id", pa.int64()),
        ("product_id", pa.int64()),
        ("expire_time_after_purchase", pa.timestamp("us", tz="UTC")),
        ("transaction_id", pa.int64()),
        ("created_at", pa.timestamp("us", tz="UTC")),
        ("load_id", pa.int64()),
        ("loaded_at", pa.timestamp("us", tz="UTC")),
    ]
)


def load_rows(load_id):
    hour = ts(f"2021-01-{str(load_id)[6:8]} {str(load_id)[8:10]}:30:00")
    return [
        (u, p, ts(given), tid, ts(created), load_id, hour)
        for u, p, given, tid, created in LOADS[load_id]
    ]


def write_landing(folder, load_ids):
    os.makedirs(folder, exist_ok=True)
    for load_id in load_ids:
        cols = list(zip(*load_rows(load_id)))
        table = pa.Table.from_arrays([pa.array(c, type=f.type) for c, f in zip(cols, SCHEMA)], schema=SCHEMA)
        path = os.path.join(folder, f"load-{load_id}.parquet")
        pq.write_table(table, path + ".tmp")
        # streams take files by modification time; loads arrive a second apart
        arrived = 1_700_000_000 + sorted(LOADS).index(load_id)
        os.utime(path + ".tmp", (arrived, arrived))
        os.rename(path + ".tmp", path)


def all_rows(spark):
    data = [r for load_id in sorted(LOADS) for r in load_rows(load_id)]
    return spark.createDataFrame(data, PURCHASES_SCHEMA)


def expiry_bag(df):
    return sorted(
        spark_rows(df.select("user_id", "product_id", "transaction_id", "created_at", "expire_time_after_purchase")),
        key=repr,
    )


def test_expiry_stream_with_late_purchase_and_restart(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(work, "purchases")
    ids = sorted(LOADS)
    write_landing(landing, ids[:2])
    first = run_expiry_stream(purchase_stream(spark, landing), os.path.join(work, "state"))
    assert first.count() == 5
    write_landing(landing, ids[2:])
    final = run_expiry_stream(purchase_stream(spark, landing), os.path.join(work, "state"))
    expected = stack_expiry(all_rows(spark))
    assert expiry_bag(final) == expiry_bag(expected)
    user1 = {r.transaction_id: r.expire_time_after_purchase for r in final.where("user_id = 1").collect()}
    assert user1[11].isoformat().startswith("2021-02-23")  # moved by the late purchase


def test_expiry_stream_stacks_missing_users_and_rewrites_the_table(spark, monkeypatch):
    monkeypatch.setattr(keyed_table, "WHOLE_EVERY", 2)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    everything = all_rows(spark).withColumn("user_id", F.when(F.col("user_id") != 2, F.col("user_id")))
    streamed = run_expiry_stream(arriving(everything, work), work)
    assert expiry_bag(streamed) == expiry_bag(stack_expiry(everything))
    whole = {r.version for r in spark.read.parquet(os.path.join(work, "table")).where("whole = 1").collect()}
    assert whole == {0, 2}


def current_expiries(spark, table):
    return expiry_bag(read_keyed(spark, table, KEYS, EXPIRY_TABLE))


def test_incremental_merge_equals_batch_and_reruns_are_noops(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table, log = os.path.join(work, "table"), os.path.join(work, "log")
    everything = all_rows(spark)
    early = everything.where(F.col("load_id") <= 2021010101)
    assert merge_loads(spark, early, table, log, rows_per_merge=2) == 2
    assert current_expiries(spark, table) == expiry_bag(stack_expiry(early))
    assert merge_loads(spark, everything, table, log, rows_per_merge=100) == 1
    assert current_expiries(spark, table) == expiry_bag(stack_expiry(everything))
    assert merge_loads(spark, everything, table, log) == 0
    assert current_expiries(spark, table) == expiry_bag(stack_expiry(everything))


def test_merge_writes_only_touched_keys_and_can_be_repeated(spark, monkeypatch):
    monkeypatch.setattr(keyed_table, "WHOLE_EVERY", 3)
    table = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "table")
    # a missing user is a key of its own, whose purchases also stack over loads
    everything = all_rows(spark).withColumn("user_id", F.when(F.col("user_id") != 2, F.col("user_id")))
    written = []
    for version, load_id in enumerate(sorted(LOADS)):
        batch = everything.where(F.col("load_id") == load_id)
        for _ in range(2):  # the second time as after a stop before the load was logged
            merge_batch(spark, batch, table, version)
        so_far = everything.where(F.col("load_id") <= load_id)
        assert current_expiries(spark, table) == expiry_bag(stack_expiry(so_far))
        written.append(spark.read.parquet(table).where(F.col("version") == version).count())
    assert written == [3, 5, 8, 10]  # the last version is whole again
    only_new = everything.where(F.col("load_id") == 2021010105)
    merge_batch(spark, only_new.withColumn("user_id", F.lit(9).cast("long")), table, 4)
    assert spark.read.parquet(table).where(F.col("version") == 4).count() == 2


def test_expiry_tables_of_no_purchases_are_empty(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    all_rows(spark).limit(0).coalesce(1).write.parquet(os.path.join(work, "purchases.parquet"))
    merged = expiry_stacking_incremental(spark, work)
    streamed = expiry_stacking_stream(spark, work)
    assert merged.count() == streamed.count() == 0
    assert merged.dtypes == streamed.dtypes == stack_expiry(all_rows(spark)).select(merged.columns).dtypes


def test_load_monitor(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(work, "purchases")
    ids = sorted(LOADS)
    write_landing(landing, ids[:3])
    monitor = LoadMonitor(spark, os.path.join(work, "monitor"))
    monitor.run(purchase_stream(spark, landing))
    write_landing(landing, ids[3:])
    monitor.run(purchase_stream(spark, landing))
    everything = all_rows(spark)
    assert sorted(spark_rows(monitor.report_rows().select(*REPORT_COLUMNS))) == sorted(spark_rows(load_checks(everything)))
    clean = monitor.clean_rows().select(*PURCHASE_COLUMNS)
    bad = monitor.quarantined_rows().select(*PURCHASE_COLUMNS)
    failing = {r.load_id for r in load_checks(everything).where("isFailed").collect()}
    assert 2021010105 in failing
    assert {r.load_id for r in bad.collect()} == failing
    assert sorted(spark_rows(clean.unionByName(bad)), key=repr) == sorted(spark_rows(everything), key=repr)


def test_load_split_over_a_restart_is_checked_again_as_a_whole(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(work, "purchases")
    at = [dt.datetime(2021, 1, 1, hour, tzinfo=dt.timezone.utc) for hour in range(4)]
    # made up for the test: the third row repeats an id at another time, so the load fails
    rows = [(1, 1, None, 10, at[0], 2021010100, at[3]), (1, 1, None, 11, at[1], 2021010100, at[3]),
            (1, 1, None, 10, at[2], 2021010100, at[3])]
    later = [(2, 1, None, 12, at[3], 2021010101, at[3])]
    monitor = LoadMonitor(spark, os.path.join(work, "monitor"))
    os.makedirs(landing)
    assert monitor.report_rows().count() == 0
    verdicts = []
    for part in (rows[:2] + later, rows[2:]):
        spark.createDataFrame(part, PURCHASES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        monitor.run(purchase_stream(spark, landing))
        verdicts.append({r.load_id for r in monitor.report_rows().where("isFailed").collect()})
    assert verdicts == [set(), {2021010100}]
    assert monitor.clean_rows().count() == 1
    assert monitor.quarantined_rows().count() == 3


def test_landing_folder_is_found_by_uri(spark):
    location = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for root in (location, f"file://{location}"):
        assert stream_glob(spark, root, "missing") == f"{root}/missing.parque[t]"
    os.makedirs(os.path.join(location, "empty"))
    write_landing(os.path.join(location, "purchases"), LOADS)
    for root in (location, f"file://{location}"):
        assert stream_glob(spark, root, "empty") == f"{root}/empty"
        assert stream_glob(spark, root) == f"{root}/purchases"


def test_a_load_that_grew_after_its_merge_is_merged_again(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table, log = os.path.join(work, "table"), os.path.join(work, "log")
    everything = all_rows(spark)
    assert merge_loads(spark, everything.where("transaction_id NOT IN (11, 22, 31)"), table, log) == 1
    assert merge_loads(spark, everything, table, log) == 1
    assert current_expiries(spark, table) == expiry_bag(stack_expiry(everything))


def test_arrivals_come_in_order_and_bring_what_loads_gained(spark):
    zone = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/zone"
    everything = all_rows(spark)
    assert land(everything.where("transaction_id <> 12 AND load_id < 2021010105"), zone, "load_id", 2) == 2
    assert land(everything, zone, "load_id", 2) == 2 and land(everything, zone, "load_id", 2) == 0
    per_batch = []
    query = landed_stream(spark, zone, PURCHASES_SCHEMA).writeStream.foreachBatch(
        lambda batch, _: per_batch.append(sorted(r.transaction_id for r in batch.collect()))
    ).option("checkpointLocation", zone + "-progress").start()
    query.processAllAvailable()
    query.stop()
    assert per_batch == [[11, 13, 21, 22], [10, 21, 21], [12], [31, 32]]
    assert sorted(arrivals(zone)) == [0, 1, 2, 3]


# made up for the test: rows of load 1 that arrive with or after rows of load 2 and 3
DELIVERED = [
    (1, 1, 10, "2021-01-01 00:00:00"), (1, 1, 11, "2021-01-01 01:00:00"),
    (2, 2, 20, "2021-01-01 02:00:00"), (2, 1, 12, "2021-01-01 01:30:00"),
    (3, 1, 13, "2021-01-01 00:30:00"), (3, 3, 30, "2021-01-01 03:00:00"), (3, 3, 31, "2021-01-01 03:00:00"),
    (4, 3, 32, None), (5, 2, 21, "2021-01-01 02:00:01"), (6, 2, 22, "2021-01-01 02:00:01"),
]


def test_verdicts_are_revised_when_late_rows_arrive(spark):
    rows = [(1, 1, None, tid, ts(at), load, ts(at), delivery) for delivery, load, tid, at in DELIVERED]
    deliveries = spark.createDataFrame(rows, DELIVERIES_SCHEMA)
    found = []
    for steps in ([6], [2, 4, 6]):  # one batch, or a restart after each of these deliveries
        base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        monitor = LoadMonitor(spark, base, delivered="delivery_id", loads_per_folder=2)
        for last in steps:
            monitor.run(arriving(deliveries.where(F.col("delivery_id") <= last), base, "delivery_id"))
        bad, clean = ({r.transaction_id for r in t.collect()} for t in (monitor.quarantined_rows(), monitor.clean_rows()))
        assert (bad, clean) == ({10, 11, 12, 13, 20, 21, 22, 30, 31, 32}, set())
        found.append(sorted(spark_rows(monitor.report_rows())))
    assert found[0] == found[1]
    short = {(load, test_id[0]): tuple(rest) for load, test_id, *rest in found[0]}
    assert short == {
        (1, "F"): (4, 1, False, False, False), (1, "T"): (4, 1, False, True, True),
        (2, "F"): (3, 2, False, True, True), (2, "T"): (3, 2, False, False, False),
        (3, "F"): (3, 0, True, True, False), (3, "T"): (3, 0, True, True, False),
    }
