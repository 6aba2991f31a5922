"""A Parquet table whose rows are replaced one key at a time.

Each change adds one version: a folder with all rows of the keys that it touches. A key's
rows are those of its latest version, so a small change writes little, however large the
table is, and a failed one leaves the earlier versions as they were. From time to time a
version holds the whole table; readers start from the last of these. Folders before it are
no longer read, and left to the retention rules of the storage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from assayer.session import stored

VERSION, WHOLE = "version", "whole"
#: Versions after which the whole table is written again: a day of hourly changes.
WHOLE_EVERY = 24


def same_keys(df: DataFrame, keys: list[str], other: DataFrame, how: str) -> DataFrame:
    """Join ``df`` to the distinct keys of ``other``, where NULL equals NULL."""
    wanted = other.select(*[F.col(k).alias(f"_other_{k}") for k in keys]).distinct()
    return df.join(wanted, _equal(keys), how)


def _equal(keys: list[str]) -> list[Column]:
    return [F.col(k).eqNullSafe(F.col(f"_other_{k}")) for k in keys]


def _from_last_whole(spark: SparkSession, table_dir: str, before: int | None) -> tuple[DataFrame | None, int]:
    """Rows of the last whole version and of all after it, and that version's number."""
    try:
        rows = spark.read.parquet(table_dir)
    except AnalysisException:  # nothing written yet
        return None, 0
    if before is not None:
        rows = rows.where(F.col(VERSION) < before)
    whole = rows.where(F.col(WHOLE) == 1).agg(F.max(VERSION)).first()[0]
    return (None, 0) if whole is None else (rows.where(F.col(VERSION) >= whole), whole)


def read_keyed(
    spark: SparkSession, table_dir: str, keys: list[str], schema: T.StructType, before: int | None = None
) -> DataFrame:
    """The table's current rows, or those before version ``before``; none before the first write."""
    rows, _ = _from_last_whole(spark, table_dir, before)
    if rows is None:
        return spark.createDataFrame([], schema)
    latest = rows.groupBy(*[F.col(k).alias(f"_other_{k}") for k in keys]).agg(F.max(VERSION).alias("_latest"))
    return rows.join(latest, [*_equal(keys), F.col(VERSION) == F.col("_latest")]).select(*schema.names)


def replace_keys(
    spark: SparkSession, new_rows: DataFrame, table_dir: str, keys: list[str], schema: T.StructType, version: int
) -> None:
    """Make the stored rows of every key in ``new_rows`` exactly the rows given here.

    Versions are applied in increasing order; writing one again replaces it, so a change can
    be repeated after a failure.
    """
    rows = new_rows.select(*schema.names)
    earlier, last_whole = _from_last_whole(spark, table_dir, version)
    whole = earlier is None or version - last_whole >= WHOLE_EVERY
    if whole and earlier is not None:
        rows = stored(rows, "replaced-keys")  # read twice below
        current = read_keyed(spark, table_dir, keys, schema, version)
        rows = rows.unionByName(same_keys(current, keys, rows, "left_anti"))
    rows.write.mode("overwrite").parquet(f"{table_dir}/{WHOLE}={int(whole)}/{VERSION}={version}")
