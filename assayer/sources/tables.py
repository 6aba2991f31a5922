"""Read tables with a declared schema, and map shared tables onto purchases.

Reading with a declared schema keeps the plan independent of footer inference
and lets the scan prune columns; ``strict`` additionally compares the stored
schema with the declared one and refuses a missing column or a changed type
before any job runs.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assayer.sources.schemas import (
    CASES_SCHEMA,
    DELIVERIES_SCHEMA,
    PAYMENTS_SCHEMA,
    PURCHASES_SCHEMA,
    SUITES_SCHEMA,
)


class SchemaMismatch(ValueError):
    """The stored files do not carry the declared columns and types."""


def _table_path(location: str, name: str) -> str:
    if location.endswith(".parquet"):
        return location
    return posixpath.join(location, f"{name}.parquet")


def read_table(
    spark: SparkSession, path: str, schema: T.StructType, strict: bool = True, exact: bool = False
) -> DataFrame:
    """Read Parquet at ``path`` with ``schema``; with ``strict`` check the stored schema first.

    With ``exact``, columns that the schema doesn't declare are refused too, not left out.
    """
    if strict:
        stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
        problems = []
        for field in schema.fields:
            if field.name not in stored:
                problems.append(f"missing column {field.name}")
            elif stored[field.name] != field.dataType:
                problems.append(
                    f"column {field.name} is {stored[field.name].simpleString()}, "
                    f"declared {field.dataType.simpleString()}"
                )
        if exact:
            problems += [f"undeclared column {name}" for name in stored if name not in schema.names]
        if problems:
            raise SchemaMismatch(f"{path}: " + "; ".join(problems))
    return spark.read.schema(schema).parquet(path)


def read_purchases(spark: SparkSession, location: str, strict: bool = True, exact: bool = False) -> DataFrame:
    return read_table(spark, _table_path(location, "purchases"), PURCHASES_SCHEMA, strict, exact)


def read_deliveries(spark: SparkSession, location: str, strict: bool = True) -> DataFrame:
    return read_table(spark, _table_path(location, "purchase_deliveries"), DELIVERIES_SCHEMA, strict)


def read_replays(spark: SparkSession, location: str, strict: bool = True) -> DataFrame:
    return read_table(spark, _table_path(location, "purchase_replays"), PURCHASES_SCHEMA, strict)


def read_payments(spark: SparkSession, location: str, strict: bool = True) -> DataFrame:
    return read_table(
        spark, _table_path(location, "payment_transactions"), PAYMENTS_SCHEMA, strict
    )


def read_cases(spark: SparkSession, location: str, strict: bool = True) -> DataFrame:
    return read_table(spark, _table_path(location, "purchase_cases"), CASES_SCHEMA, strict)


def read_suites(spark: SparkSession, location: str, strict: bool = True) -> DataFrame:
    return read_table(spark, _table_path(location, "suites"), SUITES_SCHEMA, strict)


def _ntz_to_utc(col: str) -> F.Column:
    # timestamp_ntz -> timestamp, treating the stored wall clock as UTC.
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), F.col(col)).cast("timestamp")


def orders_as_purchases(spark: SparkSession, location: str) -> DataFrame:
    """Shared orders as purchases: customer buys the one product on the order date."""
    orders = spark.read.parquet(_table_path(location, "orders"))
    return orders.select(
        F.col("o_custkey").cast("long").alias("user_id"),
        F.lit(0).cast("long").alias("product_id"),
        F.lit(None).cast("timestamp").alias("expire_time_after_purchase"),
        F.col("o_orderkey").cast("long").alias("transaction_id"),
        _ntz_to_utc("o_orderdate").alias("created_at"),
    )


def events_as_purchases(spark: SparkSession, location: str) -> DataFrame:
    """Purchase events of the shared event log as purchases of one product."""
    events = spark.read.parquet(_table_path(location, "events"))
    return events.where(F.col("event_type") == F.lit("purchase")).select(
        F.col("user_id").cast("long").alias("user_id"),
        F.lit(0).cast("long").alias("product_id"),
        F.lit(None).cast("timestamp").alias("expire_time_after_purchase"),
        F.col("event_id").cast("long").alias("transaction_id"),
        _ntz_to_utc("ts").alias("created_at"),
    )


def events_as_rows(spark: SparkSession, location: str) -> DataFrame:
    """All events of the shared event log with ``ts`` read as a UTC instant."""
    events = spark.read.parquet(_table_path(location, "events"))
    return events.select("event_id", "event_type", _ntz_to_utc("ts").alias("ts"))
