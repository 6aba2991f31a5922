"""Ordered rules that no window function expresses, as steps that can be composed.

A rule here walks along a sequence and turns the value before a row into the value at it:
add something to it if it has reached a threshold, else start anew. Expiry rules are of
this kind: a purchase extends the expiry before it, or restarts after a lapse. Two such steps
in a row are one step of the same kind, and so is any number of them.

So Spark range-partitions the rows over keys and order, and each range is read once, from
its first row to its last, with three numbers as state: no key's rows are ever held
together, and a key of any length is spread over many tasks. Each row then knows the one step
that leads to it from where its range began, and each range as a whole is one step, of which
a table with one row per range tells with what value the next range starts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from assayer.operators.scan import attach_carry
from assayer.session import stored

#: A threshold that no value reaches.
NEVER = 2**63 - 1


class Step(NamedTuple):
    """The value before a row, plus ``added`` if it is at least ``threshold``, else ``anew``.

    The first row of a sequence starts anew. A NULL threshold is never reached. ``anew`` must
    not be above ``threshold + added``: a greater value before a row never leads to a
    smaller one at it.
    """

    threshold: Column
    added: Column
    anew: Column


def _composed(steps: Iterator[tuple[int | None, int, int]], so_far: tuple[int, int, int] | None) -> Iterator[tuple[int, int, int]]:
    """For each step, the one step that stands for it and all before it."""
    for threshold, added, anew in steps:
        if threshold is None:
            threshold = NEVER
        if so_far:
            before, more, value = so_far
            anew = value + added if value >= threshold else anew
            threshold, added = max(before, threshold if threshold == NEVER else threshold - more), added + more
        so_far = threshold, added, anew
        yield so_far


def fold_steps(
    df: DataFrame, keys: list[str], order: list[str], steps: dict[str, Step], n_ranges: int | None = None
) -> DataFrame:
    """Add a column of longs for each of ``steps``: its value at each row.

    A sequence is the rows equal in ``keys``, taken in ``order``, ascending with NULLs first;
    rows tied on all of it are taken in any order. There are as many ranges as shuffle
    partitions unless ``n_ranges`` says otherwise. The rows are shuffled and stored once.
    """
    spark, parts = df.sparkSession, {f"_{out}_{f}": c.cast("long") for out, s in steps.items() for f, c in s._asdict().items()}
    by = [F.col(c).asc_nulls_first() for c in [*keys, *order]]
    rows = (
        df.withColumns(parts | {"_key": F.struct(*keys) if keys else F.struct(F.lit(0).alias("_all"))})
        .repartitionByRange(n_ranges or int(spark.conf.get("spark.sql.shuffle.partitions")), *by)
        .sortWithinPartitions(*by)
        .withColumns({"_b": F.spark_partition_id(), "_i": F.monotonically_increasing_id()})
    )
    keys_at = [rows.columns.index(k) for k in keys]
    parts_at = [rows.columns.index(p) for p in parts]

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Put the step that leads to a row from where its key begins in place of its own."""
        last, states = None, {}
        for batch in batches:
            names = list(zip(*(batch.column(a).to_pylist() for a in keys_at))) or [()] * batch.num_rows
            starts = [0] + [i for i in range(1, len(names)) if names[i] != names[i - 1]]
            columns, goes_on = list(batch.columns), bool(names) and names[0] == last
            for at in range(0, len(parts_at), 3):
                own = [batch.column(a).to_pylist() for a in parts_at[at : at + 3]]
                found: list[tuple[int, int, int]] = []
                for begin, end in zip(starts, [*starts[1:], len(names)]):
                    found += _composed(zip(*(o[begin:end] for o in own)), None if begin or not goes_on else states[at])
                states[at] = found[-1] if found else None
                for a, numbers in zip(parts_at[at : at + 3], zip(*found)):
                    columns[a] = pa.array(numbers, pa.int64())
            last = names[-1] if names else last
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    rows = stored(rows.mapInArrow(compose, rows.schema), "steps")
    joined = attach_carry(rows, _carried(rows, list(steps), list(parts)))

    def value(out: str) -> Column:
        threshold, added, anew = (F.col(f"_{out}_{f}") for f in Step._fields)
        carried = F.col(f"_{out}_in")
        return F.when(carried >= threshold, carried + added).otherwise(anew)

    return joined.select(*df.columns, *[value(out).alias(out) for out in steps])


def _carried(rows: DataFrame, outs: list[str], parts: list[str]) -> DataFrame:
    """For each range that goes on with a key, the key and its values where the range begins.

    There is one row for each range, so one task goes through them in order.
    """
    last = F.max(F.struct("_key", "_i", *parts))
    ranges = rows.groupBy("_b").agg(F.min("_key").alias("carry_key"), last.alias("last"))
    schema = T.StructType([*ranges.schema.fields[:2], *[T.StructField(f"_{out}_in", T.LongType()) for out in outs]])

    def carry(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, values = None, []
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                goes_on = row["carry_key"] == key
                if goes_on:
                    found.append({"_b": row["_b"], "carry_key": key} | {f"_{out}_in": v for out, v in zip(outs, values)})
                before = values if goes_on and row["last"]["_key"] == key else [None] * len(outs)
                steps = [[row["last"][f"_{out}_{f}"] for f in Step._fields] for out in outs]
                values = [v + added if v is not None and v >= at_least else anew for v, (at_least, added, anew) in zip(before, steps)]
                key = row["last"]["_key"]
            yield pa.RecordBatch.from_pylist(found, schema=to_arrow_schema(schema))

    return ranges.coalesce(1).sortWithinPartitions("_b").mapInArrow(carry, schema)
