"""Stacked expiries kept current from the purchase stream.

State per (user, product) holds that key's purchases (time, id, load), kept in
the streaming checkpoint. Each micro-batch adds the new rows to the state and
emits all purchases of the keys that it touches, as a late purchase changes the
expiries after it; the sink stacks them anew and replaces those keys' rows in the
expiry table, as one version for each batch.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.operators.stacking import stack_expiry_within_keys
from assayer.plans.common import output_dir, start
from assayer.session import settings
from assayer.sources.landing import arriving, run_until_caught_up
from assayer.sources.tables import read_purchases
from assayer.streaming.incremental import EXPIRY_COLUMNS, EXPIRY_TABLE, KEYS
from assayer.streaming.keyed_table import read_keyed, replace_keys

#: The state grows with the table, so it is kept on the executors' disks, not in their heaps.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def touched_purchases(stream: DataFrame) -> DataFrame:
    """Per micro-batch, every key that it touched with all its ``purchases`` so far."""
    purchase = F.struct("transaction_id", "created_at", "load_id")
    return stream.groupBy(*KEYS).agg(F.collect_list(purchase).alias("purchases"))


def _sink(spark: SparkSession, table_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*KEYS, F.explode("purchases").alias("p")).select(*KEYS, "p.*")
        replace_keys(spark, stack_expiry_within_keys(rows, KEYS), table_dir, KEYS, EXPIRY_TABLE, batch_id)

    return write


def run_expiry_stream(stream: DataFrame, base: str) -> DataFrame:
    """Consume a stream of purchases into the expiry table below ``base``."""
    spark, table_dir = stream.sparkSession, posixpath.join(base, "table")
    writer = touched_purchases(stream).writeStream.outputMode("update").foreachBatch(_sink(spark, table_dir))
    with settings(spark, STATE_ON_DISK):
        run_until_caught_up(writer, posixpath.join(base, "checkpoint"))
    return read_keyed(spark, table_dir, KEYS, EXPIRY_TABLE).select(*EXPIRY_COLUMNS)


def expiry_stacking_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked expiries maintained from the purchase stream; returns the expiry table."""
    start(spark)
    base = output_dir(spark, "expiry_stream", data_dir)
    return run_expiry_stream(arriving(read_purchases(spark, data_dir), base), base)
