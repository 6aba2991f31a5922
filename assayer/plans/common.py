"""Helpers shared by the jobs: stored outputs and one-row summaries."""

from __future__ import annotations

import posixpath

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.session import job_dir, open_location, source_tag, use_utc


def start(spark: SparkSession) -> None:
    """Every job reports UTC instants."""
    use_utc(spark)


def output_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """Where job ``name`` stores its table for the input at ``data_dir``."""
    return job_dir(spark, name, source_tag(data_dir))


def _versions(path: str) -> dict[int, bool]:
    """The versions of a stored table, and whether each was written to its end."""
    system, root = open_location(path)
    names = {f.path: posixpath.basename(f.path) for f in system.get_file_info(fs.FileSelector(root, allow_not_found=True))}
    found = {int(n.removeprefix("version=")): p for p, n in names.items() if n.startswith("version=")}
    return {n: system.get_file_info(f"{p}/_SUCCESS").type == fs.FileType.File for n, p in found.items()}


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as the next version of the table at ``path`` and read it back.

    The version before stays, and stays current until the new one is complete, so a write
    that fails leaves the table as it was. Remove old ``version=`` folders by your storage's
    retention rules.
    """
    target = f"{path}/version={max(_versions(path), default=-1) + 1}"
    df.write.parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target).select(*df.columns)


def current_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The last complete version of the table at ``path``, or None before the first one."""
    complete = [n for n, done in _versions(path).items() if done]
    return spark.read.parquet(f"{path}/version={max(complete)}") if complete else None


def one_row(parts: list[DataFrame]) -> DataFrame:
    """Combine single-row aggregates with distinct columns into one row (no join)."""
    combined = parts[0]
    for p in parts[1:]:
        combined = combined.unionByName(p, allowMissingColumns=True)
    cols = []
    for p in parts:
        cols.extend(p.columns)
    return combined.agg(*[F.max(c).alias(c) for c in cols])


EPOCH_TZ = "TIMESTAMPTZ '1970-01-01 00:00:00+00'"


def stacking_cte(
    source: str,
    keys: list[str],
    ties: list[str] = (),
    stack_days: int = 30,
    restart_days: int = 30,
    suffix: str = "",
) -> str:
    """Reference SQL (DuckDB) for the stacking rule: a recursive walk along each
    key's sequence, one purchase per step, as the rule is stated.

    Defines ``stacked{suffix}``: the columns of ``source`` plus ``_e`` (expiry, epoch
    milliseconds), ``_prev`` (previous expiry) and ``_n`` (index among timed rows).
    """
    stack_ms = stack_days * 86_400_000
    restart_ms = restart_days * 86_400_000
    part = f"PARTITION BY {', '.join(keys)} " if keys else ""
    order = ", ".join(["created_at", "transaction_id"] + [f"{t} NULLS FIRST" for t in ties])
    key_sel = "".join(f"s.{k}, " for k in keys)
    key_join = "".join(f"s.{k} IS NOT DISTINCT FROM w.{k} AND " for k in keys)
    final_join = " AND ".join(
        [f"{{seq}}.{k} IS NOT DISTINCT FROM {{walk}}.{k}" for k in keys] + ["{seq}._n = {walk}._n"]
    )
    key_cols = "".join(f"{k}, " for k in keys)
    src, seq, walk, out = (f"{n}{suffix}" for n in ("src", "seq", "walk", "stacked"))
    final_join = final_join.format(seq=seq, walk=walk)
    return f"""
{src} AS ({source}),
{seq} AS (
  SELECT *, row_number() OVER ({part}ORDER BY {order}) AS _n
  FROM {src} WHERE created_at IS NOT NULL
),
{walk} AS (
  SELECT {key_cols}_n, epoch_us(created_at) // 1000 + {restart_ms} AS _e, CAST(NULL AS BIGINT) AS _prev
  FROM {seq} WHERE _n = 1
  UNION ALL
  SELECT {key_sel}s._n,
         CASE WHEN epoch_us(s.created_at) > w._e * 1000
              THEN epoch_us(s.created_at) // 1000 + {restart_ms}
              ELSE w._e + {stack_ms} END,
         w._e
  FROM {walk} w JOIN {seq} s ON {key_join}s._n = w._n + 1
),
{out} AS (
  SELECT {seq}.*, {walk}._e, {walk}._prev FROM {seq} JOIN {walk} ON {final_join}
  UNION ALL
  SELECT {src}.*, NULL AS _n, NULL AS _e, NULL AS _prev FROM {src} WHERE created_at IS NULL
)"""


def expiry_ts(ms: str) -> str:
    """Reference SQL: epoch milliseconds as a UTC timestamp."""
    return f"CASE WHEN {ms} IS NULL THEN NULL ELSE {EPOCH_TZ} + to_microseconds({ms} * 1000) END"


def branch_sql() -> str:
    """Reference SQL: branch of a ``stacked`` row."""
    return (
        "CASE WHEN created_at IS NULL THEN NULL WHEN _n = 1 THEN 'first' "
        "WHEN epoch_us(created_at) > _prev * 1000 THEN 'restart' ELSE 'stacked' END"
    )


def rank_sql(a: str, b: str, keys: list[str] = ()) -> str:
    """Reference SQL: rank by ``a`` then ``b``, NULLs first, within ``keys``."""
    part = f"PARTITION BY {', '.join(keys)} " if keys else ""
    return f"rank() OVER ({part}ORDER BY {a} NULLS FIRST, {b} NULLS FIRST)"
