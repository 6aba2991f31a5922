"""Find what conversations have in common: a tree of all their beginnings.

A node stands for the conversations that start with the same turns. Turns lie in a row's
positional columns, so one SQL ROLLUP over them counts every beginning at once. Longer
conversations go on in further rows, each keyed by the node that the row before ended at.

What a node's subtree holds can be told from its conversations alone. Take them in order of
id: each one reuses the longest beginning that it shares with an earlier one, and owns all
nodes after that. So a first rollup finds who owns which nodes, and a second one sums over
the conversations of each node what they reuse.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayer.session import stored

#: Turns in one row.
WIDTH = 8
TURNS = [f"t{i}" for i in range(1, WIDTH + 1)]
WORD = r"[^\x20\x09-\x0D]+"
#: Neighbouring ids that are joined to one text before they are hashed.
IDS_PER_TEXT = 256

_ROLLUP = f"""
SELECT node, {", ".join(TURNS)}, {WIDTH} - bit_count(grouping_id()) AS level, {{totals}}
FROM {{rows}} GROUP BY node, ROLLUP ({", ".join(TURNS)})"""


def turn_rows(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Conversations as rows of up to ``WIDTH`` turns: ``conv_id``, the ``node`` before, the
    turns, and the conversation's ``length`` and ``words``.

    A turn is a pair of hashes of its role, text and place, and a node the exclusive or of
    its turns' pairs: 128 bits, which no two beginnings share in practice. Only these and
    the number of words are moved, never texts.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "x", "y")
    before, whole = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy("conv_id")

    def so_far(total: Column) -> Column:
        return F.coalesce(total.over(before), F.lit(0).cast("long"))

    placed = (
        turns.where("conv_id IS NOT NULL")
        .select("conv_id", "turn", F.xxhash64(role, text).alias("x"), F.xxhash64(text, role).alias("y"),
                F.regexp_count(text, F.lit(WORD)).cast("long").alias("n"))
        .withColumn("depth", F.row_number().over(order).cast("long") - 1)
        .withColumns({"a": F.xxhash64("depth", "x", "y"), "b": F.xxhash64("y", "x", "depth")})
        .select(
            "conv_id",
            F.floor(F.col("depth") / WIDTH).alias("row"),
            (F.col("depth") % WIDTH + 1).alias("place"),
            F.struct("a", "b", F.col("n").alias("words")).alias("turn"),
            F.struct(so_far(F.bit_xor("a")).alias("a"), so_far(F.bit_xor("b")).alias("b"), "depth",
                     so_far(F.sum("n")).alias("words")).alias("node"),
            F.count("*").over(whole).alias("length"),
            F.sum("n").over(whole).alias("words"),
        )
    )
    rows = placed.groupBy("conv_id", "row").agg(
        F.max(F.when(F.col("place") == 1, F.col("node"))).alias("node"),
        *[F.max(F.when(F.col("place") == i, F.col("turn"))).alias(t) for i, t in enumerate(TURNS, 1)],
        F.max("length").alias("length"),
        F.max("words").alias("words"),
    )
    zero = F.lit(0).cast("long")
    silent = ids.where("conv_id IS NOT NULL").select("conv_id").distinct().join(rows, "conv_id", "left_anti")
    silent = silent.select(
        "conv_id", F.struct(*[zero.alias(c) for c in ("a", "b", "depth", "words")]).alias("node"),
        zero.alias("length"), zero.alias("words"),
    )
    return rows.drop("row").unionByName(silent, allowMissingColumns=True)


def _end(half: str) -> Column:
    """Half of the key of the node that a row's turns lead to."""
    codes = [F.coalesce(F.col(t)[half], F.lit(0).cast("long")) for t in TURNS]
    return reduce(Column.bitwiseXOR, codes, F.col("node")[half])


def rolled_up(rows: DataFrame, totals: str) -> DataFrame:
    """``totals`` over the conversations of each node, with the node's key ``a``, ``b``, its
    parent's key, its ``depth`` and the number of words ``before`` its last turn."""
    found = rows.sparkSession.sql(_ROLLUP.replace("{totals}", totals), rows=rows)
    turns = F.array_compact(F.array(*TURNS))
    # a shorter conversation has no node at the levels that it doesn't reach
    found = found.withColumn("last", F.when(F.col("level") > 0, F.get(turns, F.col("level") - 1)))
    found = found.where("last IS NOT NULL OR (level = 0 AND node.depth = 0)")
    words = F.aggregate(turns, F.col("node.words"), lambda n, t: n + t["words"])
    return found.withColumns({
        "a": _end("a"),
        "b": _end("b"),
        "parent_a": _end("a").bitwiseXOR(F.col("last.a")),
        "parent_b": _end("b").bitwiseXOR(F.col("last.b")),
        "depth": F.col("node.depth") + F.col("level"),
        "before": words - F.coalesce("last.words", F.lit(0)),
    }).drop("node", "last", "level", *TURNS)


def end_digests(rows: DataFrame) -> DataFrame:
    """For each node where conversations end, SHA-256 of their ids in ascending order.

    Ids are joined to texts of limited length first, so a node at which many conversations
    end costs the task that hashes it few rows and little memory.
    """
    last = rows.where(F.col("length") - F.col("node.depth") <= WIDTH)
    texts = (
        last.select(_end("a").alias("a"), _end("b").alias("b"), "conv_id", F.floor(F.col("conv_id") / IDS_PER_TEXT).alias("part"))
        .groupBy("a", "b", "part")
        .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for a, b, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if (a, b) == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (a, b), hashlib.sha256(ids.encode())
            yield _digests(done)
        yield _digests([(*node, state.hexdigest())] if node else [])

    sorted_texts = texts.repartition("a", "b").sortWithinPartitions("a", "b", "part")
    return sorted_texts.mapInArrow(digest, "a long, b long, ends_sha256 string")


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ([], [], [])
    kinds = (pa.int64(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["a", "b", "ends_sha256"])


def prefix_tree(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row for each beginning that conversations have, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; NULL roles and texts are
    treated as empty, a NULL turn comes first, and equal turns are taken in a fixed order.
    Rows without ``conv_id`` are left out, other columns are ignored. ``ids`` may name
    conversations without any turn. No conversation gives no rows.

    A node is named by ``conv_id``, the smallest id of its ``n_convs`` conversations, and
    ``depth``, its number of turns; ``parent_conv_id`` names its parent, one turn shorter.
    ``n_children`` counts nodes one turn longer, ``n_leaves`` the nodes without any in its
    subtree. ``saved_tokens`` is the number of words that storing each turn of the subtree
    once saves, and ``ends_sha256`` a digest of the ids of conversations that end here.
    """
    rows = stored(turn_rows(turns, turns if ids is None else ids), "turns")
    nodes = stored(rolled_up(rows, "min(conv_id) AS conv_id, max(length) AS longest"), "nodes")

    # each conversation's first own node, and whose node that one continues
    first = F.struct("depth", "before", "parent_a", "parent_b")
    own = nodes.groupBy("conv_id").agg(F.min(first).alias("top"), F.count_if(F.col("longest") == F.col("depth")).alias("leaves"))
    own = own.select("conv_id", "leaves", "top.*")
    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent"))
    own = stored(own.join(parents, ["parent_a", "parent_b"], "left"), "own")

    shared = rows.join(own.select("conv_id", "leaves", "before", "parent", F.col("depth").alias("top")), "conv_id", "left")
    shared = shared.withColumn("reused", F.coalesce("before", "words"))
    totals = """count(*) AS n_convs, sum(reused) AS reused, coalesce(sum(leaves), 0) AS n_leaves,
        min(struct(conv_id, length, reused, top, parent)) AS least"""
    branches = own.where("parent_a IS NOT NULL").groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b"))
    tree = rolled_up(shared, totals).join(branches.agg(F.count("*").alias("branches")), ["a", "b"], "left")
    tree = tree.join(end_digests(rows), ["a", "b"], "left")
    depth, least = F.col("depth"), F.col("least")
    return tree.select(
        least["conv_id"].alias("conv_id"),
        "depth",
        F.when(depth == least["top"], least["parent"]).otherwise(least["conv_id"]).alias("parent_conv_id"),
        "n_convs",
        (F.coalesce("branches", F.lit(0).cast("long")) + (least["length"] > depth).cast("long")).alias("n_children"),
        "n_leaves",
        (F.col("reused") - least["reused"] - (F.col("n_convs") - 1) * F.col("before")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
