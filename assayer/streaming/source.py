"""Purchase streams and their sinks."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from assayer.sources.schemas import PURCHASES_SCHEMA


def stream_glob(spark: SparkSession, location: str, name: str = "purchases") -> str:
    """Where a purchase stream reads from below ``location``.

    A folder ``<location>/<name>`` is a landing zone whose files arrive one load
    after another; otherwise the stream reads the single file
    ``<location>/<name>.parquet`` (through a glob, which a file stream accepts
    where it refuses a plain file path). Spark itself looks for the folder, so it may be
    in any store that Spark reads.
    """
    folder = posixpath.join(location, name)
    try:
        spark.read.schema(PURCHASES_SCHEMA).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return posixpath.join(location, f"{name}.parque[t]")
    return folder


def purchase_stream(spark: SparkSession, path: str, files_per_batch: int | None = 1) -> DataFrame:
    """Purchases read as a stream with the declared schema, a few files per micro-batch.

    With None, a micro-batch takes all files that are there.
    """
    reader = spark.readStream.schema(PURCHASES_SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def run_available(writer, checkpoint: str) -> None:
    """Process everything available now, then stop; progress lives in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def batch_output_writer(path: str):
    """foreachBatch sink: each micro-batch's rows go to ``path/batch_id=<id>``,
    overwritten when a batch is retried."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def latest_per_key(spark: SparkSession, path: str, keys: list[str]) -> DataFrame | None:
    """For each key, the row written by the latest micro-batch (update-mode outputs)."""
    try:
        rows = spark.read.parquet(path)
    except AnalysisException:
        return None
    value_cols = [c for c in rows.columns if c not in keys and c != "batch_id"]
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.col("batch_id")).alias("_v")
    )
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])
