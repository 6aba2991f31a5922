"""Alerts for hours without a purchase load, also while nothing arrives at all.

A stream that nothing reaches runs no batch, so it cannot tell that it is silent. The watch
therefore has two inputs: the loads, of which it notes the first and last in every hour, and
a clock, at each tick of which the alerts are brought up to date.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from assayer.functions.timestamps import HOUR_US, hour_start
from assayer.plans.common import current_table, output_dir, replace_table, start
from assayer.sources.landing import arriving, run_until_caught_up
from assayer.sources.tables import read_purchases

HOURS = "hour timestamp, first timestamp, last timestamp"
#: Full hours after the last load's own for which a stored table is watched.
WATCHED_HOURS = 24


def outages(hours: DataFrame, now: dt.datetime) -> DataFrame:
    """The longest runs of silent hours between the first load and ``now``.

    ``hours`` has the ``first`` and ``last`` load of each hour that had any. An hour counts as
    silent once it is over. ``resumed_at`` is NULL while an outage is open. One row per hour,
    not the loads, is put in order here.
    """
    in_order = Window.orderBy("hour")
    over = hour_start(F.lit(now))
    found = hours.select(
        F.timestamp_micros(F.unix_micros("hour") + HOUR_US).alias("silent_from"),
        F.coalesce(F.lead("hour").over(in_order), over).alias("until"),
        F.col("last").alias("last_loaded_at"),
        F.lead("first").over(in_order).alias("resumed_at"),
    )
    n = F.expr(f"(unix_micros(until) - unix_micros(silent_from)) DIV {HOUR_US}")
    return found.select("silent_from", n.alias("n_hours"), "last_loaded_at", "resumed_at").where("n_hours > 0")


class SilenceWatch:
    """The hours of loads seen so far and the alerts raised, below ``base``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.seen, self.alerts_at, self.checkpoint = (posixpath.join(base, x) for x in ("hours", "alerts", "checkpoint"))

    def on_loads(self, batch: DataFrame, batch_id: int) -> None:
        """Note the hours of a batch; done again, it replaces its own notes."""
        hours = batch.groupBy(hour_start(F.col("loaded_at")).alias("hour"))
        hours = hours.agg(F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last"))
        hours.write.mode("overwrite").parquet(f"{self.seen}/batch_id={batch_id}")

    def hours(self) -> DataFrame:
        try:
            seen = self.spark.read.parquet(self.seen)
        except AnalysisException:  # no load yet
            return self.spark.createDataFrame([], HOURS)
        return seen.groupBy("hour").agg(F.min("first").alias("first"), F.max("last").alias("last"))

    def take_in(self, loads: DataFrame) -> None:
        """Note all loads that are there."""
        run_until_caught_up(loads.writeStream.foreachBatch(self.on_loads), self.checkpoint)

    def tick(self, now: dt.datetime) -> DataFrame:
        """Bring the alerts up to ``now``: raise, lengthen or close them."""
        return replace_table(outages(self.hours(), now), self.alerts_at)

    def keep_watch(self, clock: DataFrame) -> StreamingQuery:
        """Tick whenever the stream ``clock`` brings a ``timestamp``, such as Spark's rate source
        does whether or not loads arrive."""

        def on_tick(ticks: DataFrame, _: int) -> None:
            now = ticks.agg(F.unix_micros(F.max("timestamp"))).first()[0]
            if now is not None:
                self.tick(dt.datetime.fromtimestamp(now / 1e6, dt.timezone.utc))

        return clock.writeStream.foreachBatch(on_tick).start()

    def alerts(self) -> DataFrame | None:
        return current_table(self.spark, self.alerts_at)


def load_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outages of the purchase loads, watched for a day after the last one."""
    start(spark)
    base = output_dir(spark, "load_silence", data_dir)
    watch = SilenceWatch(spark, base)
    watch.take_in(arriving(read_purchases(spark, data_dir), base))
    last = watch.hours().agg(F.unix_seconds(F.max("hour"))).first()[0] or 0
    return watch.tick(dt.datetime.fromtimestamp(last, dt.timezone.utc) + dt.timedelta(hours=1 + WATCHED_HOURS))


# Reference SQL (DuckDB, over views named after the tables).
LOAD_SILENCE_ALERTS_SQL = """WITH h AS (
  SELECT time_bucket(INTERVAL 1 HOUR, loaded_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS hour, min(loaded_at) AS a, max(loaded_at) AS b
  FROM purchases GROUP BY 1),
gaps AS (
  SELECT hour + INTERVAL 1 HOUR AS silent_from, b, lead(a) OVER (ORDER BY hour) AS resumed_at,
         coalesce(lead(hour) OVER (ORDER BY hour), hour + INTERVAL 25 HOUR) AS until
  FROM h)
SELECT silent_from, (epoch_us(until) - epoch_us(silent_from)) // 3600000000 AS n_hours, b, resumed_at
FROM gaps WHERE until > silent_from"""
