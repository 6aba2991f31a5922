"""Health checks: row counts, the non-empty guard, hourly gaps, isolated runs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from py4j.protocol import Py4JJavaError

from assayer.functions.labels import GUARD_MESSAGE
from assayer.functions.timestamps import HOUR_US, hour_start


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name``, ``row_count`` (an empty table gives 0)."""
    out = None
    for name, df in tables.items():
        r = df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        out = r if out is None else out.unionByName(r)
    return out


def require_rows(df: DataFrame) -> DataFrame:
    """``row_count`` of a non-empty table; evaluating it on an empty table raises
    'ERROR: row count must be > 0 but is 0'.

    The guard sits in a filter, so it runs whenever the row is produced, even if
    no column of it is used downstream.
    """
    counted = df.agg(F.count(F.lit(1)).cast("long").alias("row_count"))
    guard = F.when(F.col("row_count") > 0, F.lit(True)).otherwise(
        F.raise_error(F.format_string(GUARD_MESSAGE, F.col("row_count")))
    )
    return counted.where(guard)


def hourly_counts(df: DataFrame, ts: str) -> DataFrame:
    """Rows per UTC hour over every hour between the first and the last, with
    empty hours present (count 0, failed). An empty input gives no rows.

    Counts are a map-side combined aggregation; the calendar of hours has one
    row per hour of the covered span and is joined to them.
    """
    counts = (
        df.where(F.col(ts).isNotNull())
        .groupBy(hour_start(F.col(ts)).alias("hour"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    return fill_hours(counts)


def fill_hours(counts: DataFrame) -> DataFrame:
    """Complete per-hour ``row_count`` rows with the missing hours of the span."""
    span = counts.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))
    # in two steps, so that no row holds all hours of a long span
    piece = F.lit(1000 * HOUR_US)
    starts = span.where(F.col("lo").isNotNull()).select(
        F.unix_micros("hi").alias("_hi"), F.explode(F.sequence(F.unix_micros("lo"), F.unix_micros("hi"), piece)).alias("_lo")
    )
    hours = F.sequence("_lo", F.least(F.col("_lo") + piece - HOUR_US, F.col("_hi")), F.lit(HOUR_US))
    calendar = starts.select(F.explode(hours).alias("_us")).select(F.timestamp_micros("_us").alias("hour"))
    filled = calendar.join(counts, "hour", "left")
    n = F.coalesce(F.col("row_count"), F.lit(0)).cast("long")
    return filled.select("hour", n.alias("row_count"), (n == 0).alias("isFailed"))


def error_message(exc: BaseException) -> str:
    if isinstance(exc, PySparkException):
        return str(exc.getMessage() if hasattr(exc, "getMessage") else exc)
    if isinstance(exc, Py4JJavaError):
        return str(exc.java_exception.getMessage())
    return str(exc)


ISOLATED_SCHEMA = T.StructType(
    [
        T.StructField("test_id", T.StringType()),
        T.StructField("isFailed", T.BooleanType()),
        T.StructField("error", T.StringType()),
    ]
)


def run_isolated(
    spark: SparkSession, items: list[tuple[str, Callable[[], bool]]]
) -> DataFrame:
    """Run each named check on its own; one that raises becomes a failed row with its error.

    Each callable runs its own Spark action and returns True when the check failed.
    """
    rows = []
    for label, check in items:
        try:
            rows.append((label, bool(check()), None))
        except (PySparkException, Py4JJavaError, RuntimeError, ValueError) as exc:
            rows.append((label, True, error_message(exc)))
    return spark.createDataFrame(rows, ISOLATED_SCHEMA)
