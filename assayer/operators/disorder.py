"""How far rows are out of order: for each row, how many others two orders place on different sides.

Ranks by time and by id make every distinct pair a point. The rows that are earlier but have
a greater id are the points to its left and above. Both ranks are cut into as many blocks as
there are shuffle partitions. Points in other blocks of both ranks are counted by block;
only within a block of one rank are rows compared, and no pair of rows is ever listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayer.operators.ranking import pair_ranks
from assayer.session import stored


def greater_before(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each place, the weight of all earlier places with a greater value; values differ.

    Halves of ever smaller runs of places are compared: what stands in a left half counts for
    each smaller value in the right one.
    """
    by_value = np.argsort(values)
    found = np.zeros(len(values), np.int64)
    for level in range(max(len(values) - 1, 0).bit_length()):
        place = by_value[np.argsort(by_value >> (level + 1), kind="stable")]
        run, right = place >> (level + 1), (place >> level & 1).astype(bool)
        left = np.cumsum(np.where(right, 0, weights[place]))
        above = left[np.searchsorted(run, run, "right") - 1] - left
        found[place[right]] += above[right]
    return found


def _counted_by_block(cells: DataFrame) -> DataFrame:
    """For each pair of blocks, the rows in earlier blocks of time and later ones of id.

    One task reads the pairs that occur. They are at most the square of the number of shuffle
    partitions, and few more than twice that number where the orders mostly agree.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, seen, new = None, np.zeros(1, np.int64), []
        for batch in batches:
            above = []
            for time, id_, n in zip(*(c.to_pylist() for c in batch.columns)):
                if time != now:
                    for at, more in new:
                        if at >= len(seen):
                            seen = np.concatenate([seen, np.zeros(at + 1, np.int64)])
                        seen[at] += more
                    now, new, later = time, [], np.cumsum(seen[::-1])[::-1]
                new.append((id_, n))
                above.append(int(later[id_ + 1]) if id_ + 1 < len(later) else 0)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(above, pa.int64())], names=["_x", "_y", "_above"])

    return cells.coalesce(1).sortWithinPartitions("_x", "_y").mapInArrow(count, "_x long, _y long, _above long")


def misplaced(df: DataFrame, ts: str, id_col: str, n_blocks: int | None = None) -> DataFrame:
    """The distinct pairs of ``ts`` and ``id_col`` that are out of order with other rows.

    ``n_earlier`` counts the rows with an earlier time but a greater id, ``n_later`` those with
    a later time but a smaller id, repeats included. Rows without a time or id are left out.
    """
    rows = df.select(ts, id_col).where(F.col(ts).isNotNull() & F.col(id_col).isNotNull())
    ranks = stored(pair_ranks(rows, ts, id_col), "ranks")
    n = ranks.agg(F.sum("weight")).first()[0] or 1
    blocks = n_blocks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    width = -(-n // blocks)
    ranks = ranks.select(
        ts, id_col, "weight", "rank_ab", "rank_ba",
        F.expr(f"(rank_ab - 1) DIV {width}").alias("_x"), F.expr(f"(rank_ba - 1) DIV {width}").alias("_y"), F.lit(0).cast("long").alias("n_earlier"),
    )

    def within(order: list[str]):
        def add(block: pa.Table) -> pa.Table:
            places = np.lexsort([block[c].to_numpy() for c in reversed(order)])
            counts = block["n_earlier"].to_numpy().copy()
            counts[places] += greater_before(block["rank_ba"].to_numpy()[places], block["weight"].to_numpy()[places])
            return block.set_column(block.schema.get_field_index("n_earlier"), "n_earlier", pa.array(counts))

        return add

    found = ranks.groupBy("_x").applyInArrow(within(["rank_ab"]), ranks.schema)
    # rows of the same block of time were counted already; here they stand in order of id
    found = found.groupBy("_y").applyInArrow(within(["_x", "rank_ba"]), ranks.schema)
    above = _counted_by_block(ranks.groupBy("_x", "_y").agg(F.sum("weight")))
    earlier = F.col("n_earlier") + F.col("_above")
    found = found.join(above, ["_x", "_y"]).select(
        ts, id_col, earlier.alias("n_earlier"), (earlier + F.col("rank_ba") - F.col("rank_ab")).alias("n_later")
    )
    return found.where("n_earlier > 0 OR n_later > 0")
