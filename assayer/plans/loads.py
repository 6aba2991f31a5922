"""Jobs over the history of purchase loads."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.operators.disorder import misplaced
from assayer.plans.common import output_dir, replace_table, start
from assayer.sources.tables import read_purchases

#: Base-2 logarithm of a sketch's size; 14 gives a standard error below 1 %.
SKETCH_SIZE = 14
COUNTED = {"users": "user_id", "transaction_ids": "transaction_id"}


def misplaced_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchases whose place by time and by id differs from that of others, and how far."""
    start(spark)
    purchases = read_purchases(spark, data_dir).select("user_id", "product_id", "transaction_id", "created_at")
    found = misplaced(purchases, "created_at", "transaction_id")
    return purchases.join(found, ["created_at", "transaction_id"]).select(*purchases.columns, "n_earlier", "n_later")


def load_sketches(purchases: DataFrame) -> DataFrame:
    """One summary per load (and day, if a load was run twice): mergeable sketches of its
    distinct users and purchases."""
    sketches = [F.hll_sketch_agg(c, SKETCH_SIZE).alias(out) for out, c in COUNTED.items()]
    return purchases.groupBy("load_id", F.to_date("loaded_at").alias("day")).agg(*sketches)


def distinct_counts(sketches: DataFrame, days: int = 30) -> DataFrame:
    """For each day from the first load to the last, how many distinct users and purchases came
    on it or the ``days`` - 1 days before, within a few percent."""
    merged = [F.hll_union_agg(c).alias(c) for c in COUNTED]
    per_day = sketches.groupBy("day").agg(*merged)
    calendar = sketches.agg(F.min("day").alias("a"), F.max("day").alias("b")).where("a IS NOT NULL")
    calendar = calendar.select(F.explode(F.sequence("a", "b")).alias("day"))
    spans = per_day.withColumn("day", F.explode(F.sequence("day", F.date_add("day", days - 1)))).groupBy("day").agg(*merged)
    counts = [F.coalesce(F.hll_sketch_estimate(c), F.lit(0)).cast("double").alias(c) for c in COUNTED]
    return calendar.join(spans, "day", "left").select("day", *counts)


def distinct_counts_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per load, and answer every span of 30 days from the sketches alone."""
    start(spark)
    sketches = load_sketches(read_purchases(spark, data_dir))
    return distinct_counts(replace_table(sketches, posixpath.join(output_dir(spark, "load_sketches", data_dir), "table")))


# Reference SQL (DuckDB, over views named after the tables).

MISPLACED_PURCHASES_SQL = """SELECT * FROM (
  SELECT user_id, product_id, transaction_id, created_at,
    (SELECT count(*) FROM purchases q WHERE q.created_at < p.created_at AND q.transaction_id > p.transaction_id) AS n_earlier,
    (SELECT count(*) FROM purchases q WHERE q.created_at > p.created_at AND q.transaction_id < p.transaction_id) AS n_later
  FROM purchases p WHERE created_at IS NOT NULL)
WHERE n_earlier > 0 OR n_later > 0"""

#: Exact counts, which the estimates come close to.
DISTINCT_COUNTS_SQL = """SELECT day::DATE AS day, count(DISTINCT user_id) AS users, count(DISTINCT transaction_id) AS transaction_ids
FROM (SELECT unnest(generate_series(min(loaded_at::DATE), max(loaded_at::DATE), INTERVAL 1 DAY)) AS day FROM purchases)
LEFT JOIN purchases ON loaded_at::DATE BETWEEN day - INTERVAL 29 DAY AND day
GROUP BY 1"""
