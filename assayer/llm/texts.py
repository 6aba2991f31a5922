"""Run a function over whole texts in bounded Arrow batches, and store tables by part."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from assayer.session import job_dir

ROWS_PER_BATCH = 1000
BYTES_PER_SLICE = 4 << 20


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(data_dir, "documents.parquet"))


def remainder(key: str, divisor: int) -> Column:
    """CRC-32 of the key's decimal text, modulo ``divisor``: a stable split into folds."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % divisor


def small_batches(spark: SparkSession) -> None:
    """Limit the rows per Arrow batch, since one text may be very long."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= ROWS_PER_BATCH:
        spark.conf.set(name, str(ROWS_PER_BATCH))


def slices(batch: pa.RecordBatch, max_bytes: int = BYTES_PER_SLICE) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``max_bytes``; a longer row stays whole."""
    rows = max(1, int(batch.num_rows * max_bytes / max(1, batch.nbytes)))
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def with_results(
    df: DataFrame,
    inputs: list[str],
    keep: list[str],
    fields: list[T.StructField],
    make: Callable[[], Callable[..., list]],
) -> DataFrame:
    """The columns ``keep`` of ``df`` plus ``fields`` computed from the columns ``inputs``.

    ``make`` runs once per task and returns the function that takes one list per input
    column and returns one array per field. A kept column named like a field is
    replaced by it.
    """
    small_batches(df.sparkSession)
    names = {f.name for f in fields}
    keep = [c for c in keep if c not in names]
    schema = T.StructType([*(df.schema[c] for c in keep), *fields])
    types = [to_arrow_type(f.dataType) for f in fields]
    n = len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for part in slices(batch):
                found = compute(*(part.column(i).to_pylist() for i in range(n, part.num_columns)))
                new = [pa.array(values, kind) for values, kind in zip(found, types)]
                yield pa.RecordBatch.from_arrays([*part.columns[:n], *new], names=schema.names)

    chosen = [df[c] for c in keep] + [df[c].alias(f"input_{i}") for i, c in enumerate(inputs)]
    return df.select(*chosen).mapInArrow(run, schema)


def store_by_part(df: DataFrame, name: str) -> str:
    """Write ``df`` with one folder for each value of its column ``part``; returns the path.

    Tasks that work on a part again read its folder with ``read_part``, so what was learned
    about a part comes back to it without moving its texts.
    """
    path = job_dir(df.sparkSession, "llm", f"{name}-{uuid.uuid4().hex}")
    df.repartition("part").write.partitionBy("part").parquet(path)
    return path


def open_shared(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a location in the shared folder, as seen by any task."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def read_part(path: str, part: int, columns: list[str]) -> pa.Table | None:
    """The rows that ``store_by_part`` wrote for ``part``, or None if there are none."""
    system, root = open_shared(posixpath.join(path, f"part={part}"))
    if system.get_file_info(root).type == fs.FileType.NotFound:
        return None
    return ds.dataset(root, filesystem=system, format="parquet").to_table(columns=columns)
