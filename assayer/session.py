"""Session helpers: time zone and the shared folder that jobs write into."""

from __future__ import annotations

import hashlib
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """All report timestamps are UTC instants; render and truncate them in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Hold these session settings for a while, then restore the earlier ones."""
    earlier = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in earlier.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Written tables and checkpoints go there so that every executor sees them and
    a lost executor loses nothing.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set: assayer jobs write their tables and "
        "checkpoints into that shared folder"
    )


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's outputs below the shared folder."""
    return posixpath.join(shared_dir(spark), "assayer", *parts)


def open_location(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a location in the shared folder, as seen by any process."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def source_tag(path: str) -> str:
    """Short stable tag of an input location, so outputs of different inputs never mix."""
    return hashlib.sha1(path.rstrip("/").encode("utf-8")).hexdigest()[:12]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once into a new folder of the shared folder and read it back.

    Unlike ``checkpoint()``, which computes its input twice, this runs the plan once.
    """
    path = job_dir(df.sparkSession, "steps", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
