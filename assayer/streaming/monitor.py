"""Check every load of purchases as it streams in; pass clean loads on,
quarantine loads that fail.

A load (rows sharing ``load_id``) may span micro-batches and may go on after a restart
or after later loads have been seen. So incoming rows are first staged, and then every
load that the batch touched is checked again as a whole. The clean table holds all rows of
the loads that pass and nothing else, and quarantine those of the others; a load whose
verdict changes moves. A retried batch does all this again, with the same result.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from assayer.plans.common import output_dir, start
from assayer.plans.purchases import PURCHASE_COLUMNS, load_checks
from assayer.session import stored
from assayer.sources.landing import arriving, run_until_caught_up
from assayer.sources.tables import read_deliveries, read_purchases

REPORT_COLUMNS = ["load_id", "test_id", "row_count", "isFailed"]
LATE_REPORT_COLUMNS = ["load_id", "test_id", "row_count", "late_rows", "first_failed", "isFailed", "revised"]
REPORT_SCHEMA = """load_id long, test_id string, row_count long, late_rows long, first_failed boolean,
    isFailed boolean, revised boolean"""
#: Load ids of the deliveries are milliseconds, shifted by 22 bits.
DAY_OF_LOADS = 86_400_000 << 22


class LoadMonitor:
    """Folders of one monitor: staging, clean table, quarantine and report.

    Rows arrive in order of ``delivered``. One is late if an earlier delivery had rows of a
    later load. The clean table and quarantine have a folder for so many neighbouring load
    ids as ``loads_per_folder`` says, and folders are replaced whole: 100 is a day of hourly
    loads named yyyymmddhh.
    """

    def __init__(self, spark: SparkSession, base: str, delivered: str = "load_id", loads_per_folder: int = 100):
        self.spark, self.delivered = spark, delivered
        self.folder = F.expr(f"load_id DIV {loads_per_folder}")
        self.staging = posixpath.join(base, "staging")
        self.clean = posixpath.join(base, "clean")
        self.quarantine = posixpath.join(base, "quarantine")
        self.report = posixpath.join(base, "report")
        self.checkpoint = posixpath.join(base, "checkpoint")

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Stage the batch, then check again every load that it has rows of."""
        marked = self._with_late(batch, batch_id).withColumn("folder", self.folder)
        marked.write.mode("overwrite").partitionBy("folder").parquet(f"{self.staging}/batch_id={batch_id}")
        staged = self._read(self.staging)
        if staged is None:
            return
        folders = [r.folder for r in staged.where(F.col("batch_id") == batch_id).select("folder").distinct().collect()]
        rows = staged.where(F.col("folder").isin(folders) & (F.col("batch_id") <= batch_id)).drop("batch_id")
        verdicts = load_checks(rows, F.col("late")).withColumn(
            "revised", F.coalesce(F.col("first_failed") != F.col("isFailed"), F.lit(False))
        )
        verdicts = stored(verdicts, "verdicts")  # for three writes
        failing = verdicts.where("isFailed").select("load_id").distinct()
        rows = rows.drop("late")
        self._replace(self.clean, rows.join(failing, "load_id", "left_anti"), folders)
        self._replace(self.quarantine, rows.join(failing, "load_id", "left_semi"), folders)
        verdicts.write.mode("overwrite").parquet(f"{self.report}/batch_id={batch_id}")

    def _with_late(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Mark rows that come after rows of a later load. Of earlier batches, the greatest
        load is all that this needs; of this one, the greatest load of each delivery."""
        report = self._read(self.report)
        earlier = None
        if report is not None:
            earlier = report.where(F.col("batch_id") < batch_id).agg(F.max("load_id")).first()[0]
        before = Window.orderBy(self.delivered).rowsBetween(Window.unboundedPreceding, -1)
        newest = batch.groupBy(self.delivered).agg(F.max("load_id").alias("newest"))
        newest = newest.withColumn("newest", F.greatest(F.max("newest").over(before), F.lit(earlier).cast("long")))
        late: Column = F.coalesce(F.col("load_id") < F.col("newest"), F.lit(False))
        return batch.join(newest, self.delivered).select(*batch.columns, late.alias("late"))

    def _replace(self, path: str, rows: DataFrame, folders: list[int]) -> None:
        """Make ``rows`` all that the table at ``path`` has in ``folders``."""
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("folder").parquet(path)
        table = self._read(path)
        if table is None:
            return
        # folders without new rows are left as they were; those that had some are emptied one by one
        there = table.where(F.col("folder").isin(folders)).select("folder").distinct()
        for left in there.join(rows.select("folder").distinct(), "folder", "left_anti").collect():
            rows.drop("folder").limit(0).write.mode("overwrite").parquet(f"{path}/folder={left.folder}")

    def run(self, stream: DataFrame) -> None:
        """Take the stream in until nothing new is there."""
        run_until_caught_up(stream.writeStream.foreachBatch(self.on_batch), self.checkpoint)

    def _read(self, path: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(path)
        except AnalysisException:  # nothing has been written there yet
            return None

    def report_rows(self) -> DataFrame:
        """For each load and check what the batch that last checked the load said."""
        rows = self._read(self.report)
        if rows is None:
            return self.spark.createDataFrame([], REPORT_SCHEMA)
        last = rows.groupBy("load_id").agg(F.max("batch_id").alias("batch_id"))
        return rows.join(last, ["load_id", "batch_id"], "left_semi").select(*LATE_REPORT_COLUMNS)

    def quarantined_rows(self) -> DataFrame | None:
        bad = self._read(self.quarantine)
        return bad.select(*PURCHASE_COLUMNS) if bad is not None else None

    def clean_rows(self) -> DataFrame | None:
        clean = self._read(self.clean)
        return clean.select(*PURCHASE_COLUMNS) if clean is not None else None


def load_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load monitor over the purchases as their loads arrive; return its per-load report."""
    start(spark)
    base = output_dir(spark, "load_monitor", data_dir)
    monitor = LoadMonitor(spark, base)
    monitor.run(arriving(read_purchases(spark, data_dir), base))
    return monitor.report_rows().select(*REPORT_COLUMNS)


def load_monitor_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load monitor over deliveries that may bring rows of earlier loads; return for
    each load its first verdict, without late rows, and the present one."""
    start(spark)
    base = output_dir(spark, "late_rows", data_dir)
    monitor = LoadMonitor(spark, base, delivered="delivery_id", loads_per_folder=DAY_OF_LOADS)
    monitor.run(arriving(read_deliveries(spark, data_dir), base, "delivery_id"))
    return monitor.report_rows()


# Reference SQL (DuckDB, over views named after the tables).
LATE_ROWS_SQL = """WITH firsts AS (
  SELECT load_id, min(delivery_id) AS d FROM purchase_deliveries GROUP BY 1),
bounds AS (
  SELECT load_id, min(d) OVER (ORDER BY load_id DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS later FROM firsts),
r AS (
  SELECT p.*, coalesce(delivery_id > later, false) AS late FROM purchase_deliveries p JOIN bounds USING (load_id)),
v AS (
  SELECT load_id, count(*) AS n, count_if(late) AS n_late,
         count(DISTINCT transaction_id) <> count(DISTINCT created_at) AS parity,
         count(DISTINCT transaction_id) FILTER (NOT late) <> count(DISTINCT created_at) FILTER (NOT late) AS parity_first
  FROM r GROUP BY 1),
pairs AS (
  SELECT a.load_id, count(*) > 0 AS crossed, count_if(NOT a.late AND NOT b.late) > 0 AS crossed_first
  FROM r a JOIN r b ON a.load_id = b.load_id AND a.transaction_id < b.transaction_id
    AND (a.created_at > b.created_at OR (a.created_at IS NOT NULL AND b.created_at IS NULL))
  GROUP BY 1),
both_checks AS (
  SELECT load_id, 'For every (transaction_id) there is one and only one (created_at): ' AS test_id, n, n_late, parity_first AS f, parity AS a FROM v
  UNION ALL
  SELECT v.load_id, 'Transaction_ids are consecutive: ', n, n_late, coalesce(crossed_first, false), coalesce(crossed, false)
  FROM v LEFT JOIN pairs USING (load_id))
SELECT load_id, test_id, n AS row_count, n_late AS late_rows, CASE WHEN n_late < n THEN f END AS first_failed, a AS isFailed,
       CASE WHEN n_late < n THEN f <> a ELSE false END AS revised
FROM both_checks"""
