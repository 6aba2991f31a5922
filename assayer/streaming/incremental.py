"""Keep the stored expiry table current by merging hourly loads into it.

Loads (rows sharing ``load_id``) are merged in increasing ``load_id``. A merge
recomputes only the user/product groups the load touches, from their stored
rows plus the load's rows, and stores those groups as a new version of the table.
Merged load ids are logged with their row counts after the table write; a rerun skips
logged loads unless they have grown, which are merged again as a whole, and a merge
interrupted before logging is redone under the same version number.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from assayer.operators.stacking import stack_expiry
from assayer.plans.common import output_dir, start
from assayer.sources import read_purchases
from assayer.sources.schemas import PURCHASES_SCHEMA
from assayer.streaming.keyed_table import read_keyed, replace_keys, same_keys

KEYS = ["user_id", "product_id"]
EXPIRY_COLUMNS = ["user_id", "product_id", "transaction_id", "created_at", "expire_time_after_purchase"]
EXPIRY_TABLE = T.StructType([PURCHASES_SCHEMA[c] for c in [*EXPIRY_COLUMNS, "load_id"]])
#: Neighbouring loads are merged together up to about so many rows; a larger load alone.
ROWS_PER_MERGE = 100_000_000


def merged_loads(spark: SparkSession, log_dir: str) -> DataFrame:
    """``load_id``, its number of rows ``n`` and the table ``version`` of every merge so far."""
    try:
        return spark.read.parquet(log_dir)
    except AnalysisException:  # nothing merged yet
        return spark.createDataFrame([], "load_id long, n long, version int")


def merge_batch(spark: SparkSession, batch: DataFrame, table_dir: str, version: int) -> None:
    """Merge one or more whole loads into the table, as its next version."""
    batch = batch.select(*EXPIRY_TABLE.names)
    stored = read_keyed(spark, table_dir, KEYS, EXPIRY_TABLE, before=version)
    # a load that was merged before comes again with all its rows
    others = same_keys(stored, ["load_id"], batch, "left_anti")
    rows = same_keys(others, KEYS, batch, "left_semi").unionByName(batch)
    rows = rows.drop("expire_time_after_purchase")
    replace_keys(spark, stack_expiry(rows, keys=KEYS), table_dir, KEYS, EXPIRY_TABLE, version)


def merge_loads(
    spark: SparkSession,
    purchases: DataFrame,
    table_dir: str,
    log_dir: str,
    rows_per_merge: int = ROWS_PER_MERGE,
) -> int:
    """Merge every load of ``purchases`` that is new or has grown, in ``load_id`` order.

    Returns the number of merges: one for a new load, and for a backlog as many as its rows
    need. With ``rows_per_merge=1`` each load is merged alone, so the table has a version
    as of every load.
    """
    log = merged_loads(spark, log_dir)
    newest = log.agg(F.max("version")).first()[0]
    version = 0 if newest is None else newest + 1
    merged = log.groupBy("load_id").agg(F.max("n").alias("merged"))
    sizes = purchases.groupBy("load_id").agg(F.count(F.lit(1)).alias("n")).join(merged, "load_id", "left")
    sizes = sizes.where("merged IS NULL OR n > merged").select("load_id", "n")
    pending = purchases.join(sizes, "load_id")
    # one row per load is ranked here, not the purchases
    before = F.sum("n").over(Window.orderBy("load_id")) - F.col("n")
    merges = (
        sizes.select("load_id", F.floor(before / rows_per_merge).alias("merge"))
        .groupBy("merge")
        .agg(F.min("load_id").alias("first"), F.max("load_id").alias("last"))
        .orderBy("first")
        .collect()
    )
    for number, merge in enumerate(merges, version):
        batch = pending.where(F.col("load_id").between(merge["first"], merge["last"]))
        merge_batch(spark, batch, table_dir, number)
        batch.select("load_id", "n").distinct().write.mode("overwrite").parquet(f"{log_dir}/version={number}")
    return len(merges)


def expiry_stacking_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all loads of the purchase table into the stored expiry table and
    return the table; rerunning merges nothing new."""
    start(spark)
    base = output_dir(spark, "expiry_merged", data_dir)
    table_dir = posixpath.join(base, "table")
    merge_loads(spark, read_purchases(spark, data_dir), table_dir, posixpath.join(base, "merged_loads"))
    return read_keyed(spark, table_dir, KEYS, EXPIRY_TABLE).select(*EXPIRY_COLUMNS)
