"""A landing zone: loads of a table in order of arrival, read as a stream one arrival at a time.

Spark's file streams take files in order of their modification time, which says nothing
about the order of loads that were written together. Here every arrival has a number, and
that number is the stream's offset. So a batch holds the same rows however often it runs.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema

from assayer.session import open_location

FORMAT = "landed_arrivals"
#: Arrivals into which a backlog is dealt: one micro-batch each.
BACKLOG_ARRIVALS = 5


def arrivals(path: str) -> dict[int, list[str]]:
    """The files of every arrival in the zone, by its number. Writes that didn't end are left out."""
    system, root = open_location(path)
    found: dict[int, list[str]] = {}
    for landing in system.get_file_info(fs.FileSelector(root, allow_not_found=True)):
        files = [f.path for f in system.get_file_info(fs.FileSelector(landing.path, recursive=True))]
        if any(posixpath.basename(f) == "_SUCCESS" for f in files):
            for file in files:
                number = re.search(r"/arrival=(\d+)/[^_.][^/]*\.parquet$", file)
                if number:
                    found.setdefault(int(number[1]), []).append(file)
    return found


def land(rows: DataFrame, path: str, by: str, at_most: int = BACKLOG_ARRIVALS) -> int:
    """Add what is new in ``rows`` to the zone at ``path``, and return the number of arrivals.

    ``by`` orders the loads. New are the rows of loads that haven't landed yet, and those
    that a landed load has gained since. They are dealt into up to ``at_most`` arrivals of
    about as many loads each, never splitting a load. A write that was interrupted is done
    again whole.
    """
    spark, known = rows.sparkSession, arrivals(path)
    landings = {int(re.search(r"landing=(\d+)", files[0])[1]) for files in known.values()}
    if landings:
        folders = [f"{path}/landing={n}" for n in sorted(landings)]
        landed = spark.read.option("basePath", path).parquet(*folders).select(*rows.columns)
        sizes = landed.groupBy(F.col(by).alias("_load")).agg(F.count("*").alias("_landed"))
        grown = rows.groupBy(by).agg(F.count("*").alias("_n")).join(sizes, F.col(by) == F.col("_load"), "left")
        grown = grown.where("_landed IS NULL OR _n > _landed").select(by)
        rows = rows.join(grown, by, "left_semi").exceptAll(landed.join(grown, by, "left_semi"))
    # one row per load is numbered here, not the table
    loads = rows.select(by).distinct()
    number = F.ntile(at_most).over(Window.orderBy(by)) + max(known, default=-1)
    dealt = rows.join(loads.select(by, number.alias("arrival")), by).select(*rows.columns, "arrival")
    target = f"{path}/landing={max(landings, default=-1) + 1}"
    dealt.repartitionByRange("arrival", by).write.mode("overwrite").partitionBy("arrival").parquet(target)
    return len(arrivals(path)) - len(known)


class _Arrivals(DataSourceStreamReader):
    """Moves on by one arrival per micro-batch; the offset is the number of the last one read."""

    def __init__(self, path: str, schema: T.StructType):
        self.path, self.schema, self.at = path, schema, -1

    def initialOffset(self) -> dict:
        return {"arrival": -1}

    def latestOffset(self) -> dict:
        return {"arrival": min((n for n in arrivals(self.path) if n > self.at), default=self.at)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        # also called for the last batch of an earlier run, which tells where to go on
        self.at = end["arrival"]
        files = arrivals(self.path)
        return [InputPartition(f) for n in sorted(files) if start["arrival"] < n <= self.at for f in files[n]]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self.schema)
        system, _ = open_location(self.path)
        with system.open_input_file(partition.value) as file:
            for batch in pq.ParquetFile(file).iter_batches(columns=schema.names):
                columns = [batch.column(f.name).cast(f.type, safe=False) for f in schema]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)


class LandedArrivals(DataSource):
    """The stream format ``landed_arrivals``, with the zone's ``path`` as its option."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def streamReader(self, schema: T.StructType) -> DataSourceStreamReader:
        return _Arrivals(self.options["path"], schema)


def landed_stream(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The zone at ``path`` as a stream of one arrival per micro-batch."""
    spark.dataSource.register(LandedArrivals)
    return spark.readStream.format(FORMAT).schema(schema).option("path", path).load()


def arriving(rows: DataFrame, base: str, by: str = "load_id") -> DataFrame:
    """A stored table as a stream: its new loads are landed below ``base`` and read from there."""
    zone = posixpath.join(base, "landing")
    land(rows, zone, by)
    return landed_stream(rows.sparkSession, zone, rows.schema)


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Read every arrival in the zone, each in a batch of its own, then stop."""
    query = writer.option("checkpointLocation", checkpoint).start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
