"""Find purchases that a load brings again, without reading all earlier loads again.

Purchase ids grow with time, so the history is kept in one folder for each span of ids. A
load is compared with the few folders that its ids fall into, mostly the latest ones; a
straggler costs one folder more.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from assayer.plans.common import output_dir, start
from assayer.sources.landing import arriving, run_until_caught_up
from assayer.sources.tables import read_purchases
from assayer.streaming.source import latest_per_key

#: What a purchase says, apart from when it came.
CONTENT = ["user_id", "product_id", "created_at", "expire_time_after_purchase"]
LOAD_KEY = ["load_id", "transaction_id"]
#: Purchase ids are milliseconds, shifted by 22 bits: a folder holds those of a month.
IDS_PER_FOLDER = (30 * 86_400_000) << 22
REPORT = "load_id long, transaction_id long, first_load_id long, n_rows long, isFailed boolean"


def redelivered(rows: DataFrame) -> DataFrame:
    """For each load and purchase that came in an earlier load too: the first such load, the
    number of rows, and whether one of them ``isFailed``, as no earlier row says the same.

    ``rows`` has ``n`` equal rows of a load as one. Rows say something new in the first load
    that has their content.
    """
    contents = rows.groupBy("transaction_id", *CONTENT).agg(F.min("load_id").alias("said_first"))
    contents = contents.groupBy("transaction_id", F.col("said_first").alias("load_id")).agg(F.lit(True).alias("isFailed"))
    first = rows.groupBy("transaction_id").agg(F.min("load_id").alias("first_load_id"))
    loads = rows.groupBy(*LOAD_KEY).agg(F.sum("n").alias("n_rows"))
    found = loads.join(first, "transaction_id").where("load_id > first_load_id").join(contents, LOAD_KEY, "left")
    return found.select(*LOAD_KEY, "first_load_id", "n_rows", F.coalesce("isFailed", F.lit(False)).alias("isFailed"))


class DeliveryHistory:
    """The purchases of all loads so far, and what each load brought again, below ``base``."""

    def __init__(self, spark: SparkSession, base: str, ids_per_folder: int = IDS_PER_FOLDER):
        self.spark, self.span = spark, F.expr(f"transaction_id DIV {ids_per_folder}")
        self.history, self.report, self.checkpoint = (posixpath.join(base, x) for x in ("history", "report", "checkpoint"))

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Compare the loads of a batch with each other and with earlier ones. Done again, it
        gives the same, as it reads and writes nothing of later batches."""
        new = batch.groupBy(*LOAD_KEY, *CONTENT).agg(F.count("*").alias("n")).withColumn("span", self.span)
        new.repartition("span", "transaction_id").write.mode("overwrite").partitionBy("span").parquet(f"{self.history}/batch_id={batch_id}")
        try:
            history = self.spark.read.parquet(self.history).where(F.col("batch_id") <= batch_id)
        except AnalysisException:  # the first batch had no rows
            return
        new = history.where(F.col("batch_id") == batch_id)
        spans = [r.span for r in new.select("span").distinct().collect()]
        ids = new.select("transaction_id").distinct()
        known = history.where(F.col("span").isin(spans)).join(ids, "transaction_id", "left_semi")
        found = redelivered(known).join(new.select(*LOAD_KEY).distinct(), LOAD_KEY, "left_semi")
        found.write.mode("overwrite").parquet(f"{self.report}/batch_id={batch_id}")

    def run(self, stream: DataFrame) -> DataFrame:
        """Take the stream in until nothing new is there; returns the report on all loads."""
        run_until_caught_up(stream.writeStream.foreachBatch(self.on_batch), self.checkpoint)
        found = latest_per_key(self.spark, self.report, LOAD_KEY)
        return self.spark.createDataFrame([], REPORT) if found is None else found


def redelivered_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each load of purchases brought again, and whether it now says something else."""
    start(spark)
    base = output_dir(spark, "redelivered", data_dir)
    return DeliveryHistory(spark, base).run(arriving(read_purchases(spark, data_dir), base))


# Reference SQL (DuckDB, over views named after the tables).
REDELIVERED_PURCHASES_SQL = """SELECT p.load_id, p.transaction_id,
  (SELECT min(load_id) FROM purchases q WHERE q.transaction_id = p.transaction_id) AS first_load_id, count(*) AS n_rows,
  bool_or(NOT EXISTS (SELECT 1 FROM purchases q WHERE q.transaction_id = p.transaction_id AND q.load_id < p.load_id
    AND q.user_id = p.user_id AND q.product_id = p.product_id AND q.created_at IS NOT DISTINCT FROM p.created_at
    AND q.expire_time_after_purchase IS NOT DISTINCT FROM p.expire_time_after_purchase)) AS isFailed
FROM purchases p
WHERE EXISTS (SELECT 1 FROM purchases q WHERE q.transaction_id = p.transaction_id AND q.load_id < p.load_id)
GROUP BY 1, 2"""
