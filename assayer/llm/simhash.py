"""Near-duplicate documents by SimHash fingerprints.

Two steps: fingerprint every text, then link all fingerprints that differ in few bits.
Linking first deals fingerprints into buckets by parts that near ones must share, then
searches each bucket through a hierarchy over its Gray-code order, where neighbours
share most bits: an upper node holds the bits common to all below it, so that one
comparison of two nodes rules out every pair below them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assayer.llm.components import components
from assayer.llm.texts import documents, with_results
from assayer.session import stored

BITS = 64
SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
FAN_OUT = 8
PAIRS_AT_ONCE = 1 << 18


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Bit i is set if it is set in over half of the hashes of the word shingles.

    Letters A-Z count as lower case; a text shorter than a shingle is one shingle, and a
    text without words has fingerprint 0.
    """
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    line = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(tokens) - words + 1)
    ends = ends[-n:]
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, 1 << 16):
        cut = map(slice, starts[at : min(n, at + (1 << 16))].tolist(), ends[at : at + (1 << 16)].tolist())
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(line.__getitem__, cut), repeat(HASH_SEED)), ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, keep: list[str], text_col: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """The columns ``keep`` plus ``fingerprint``, a long holding the 64 bits."""

    def make():
        return lambda texts: [
            np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64)
        ]

    return with_results(docs, [text_col], keep, [T.StructField("fingerprint", T.LongType())], make)


def bucket_masks(max_bits: int) -> list[int]:
    """Bit masks such that two fingerprints within ``max_bits`` agree on at least one whole mask.

    With ``max_bits`` + 1 blocks, one block has no difference; the other blocks are cut
    once more in the same way, which makes the shared part longer and buckets smaller.
    """
    parts = max_bits + 1
    masks = []
    for block in np.array_split(np.arange(BITS), parts):
        rest = np.setdiff1d(np.arange(BITS), block)
        for inner in np.array_split(rest, parts):
            masks.append(sum(1 << int(i) for i in [*block, *inner]))
    return masks


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code word in the reflected Gray order."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _levels(codes: np.ndarray, starts: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """Nodes from leaves to bucket roots: shared bits (mask, pattern) and the range of children.

    ``starts`` holds where each bucket begins. A node never spans two buckets.
    """
    full = np.full(len(codes), ~np.uint64(0))
    bucket = np.repeat(np.arange(len(starts)), np.diff([*starts, len(codes)]))
    levels = [(full, codes, np.arange(len(codes)), np.arange(len(codes)))]
    while len(bucket) > len(starts):
        first = np.flatnonzero(np.diff(bucket, prepend=-1))
        within = np.arange(len(bucket)) - np.repeat(first, np.diff([*first, len(bucket)]))
        begin = np.flatnonzero(within % FAN_OUT == 0)
        mask, pattern = levels[-1][:2]
        ones = np.bitwise_and.reduceat(pattern & mask, begin)
        zeros = np.bitwise_and.reduceat(~pattern & mask, begin)
        end = np.append(begin[1:], len(bucket)) - 1
        levels.append((ones | zeros, ones, begin, end))
        bucket = bucket[begin]
    return levels


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of rows ``a`` and ``b``; ``root`` keeps the first row of each group."""
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return root


def linked_groups(codes: np.ndarray, starts: np.ndarray, max_bits: int) -> np.ndarray:
    """For each code the first row of its group, where links of up to ``max_bits`` join groups.

    Codes are sorted by bucket, then Gray rank; links are sought within buckets. Two nodes
    are opened only if their shared bits differ in at most ``max_bits`` places and they
    are not already wholly in one group, so that a dense bucket doesn't cost all its pairs.
    """
    n = len(codes)
    root = np.arange(n)
    bucket = np.repeat(np.arange(len(starts)), np.diff([*starts, n]))
    for step in range(1, FAN_OUT):
        near = np.flatnonzero((bucket[step:] == bucket[:-step]) & (np.bitwise_count(codes[step:] ^ codes[:-step]) <= max_bits))
        root = _merge(root, near, near + step)
    levels = _levels(codes, starts)
    spans = [(np.arange(n), np.arange(n))]
    for _, _, begin, end in levels[1:]:
        spans.append((spans[-1][0][begin], spans[-1][1][end]))
    top = np.arange(len(starts))
    # each entry: level of the nodes, the two nodes, bits already compared, differences so far
    work = [(len(levels) - 1, top, top, np.zeros(len(top), np.uint64), np.zeros(len(top), np.int64))]
    while work:
        level, a, b, seen, apart = work.pop()
        if len(a) > PAIRS_AT_ONCE:
            half = len(a) // 2
            work += [(level, *(x[half:] for x in (a, b, seen, apart))), (level, *(x[:half] for x in (a, b, seen, apart)))]
            continue
        mask, pattern, begin, end = levels[level]
        shared = mask[a] & mask[b]
        apart = apart + np.bitwise_count((pattern[a] ^ pattern[b]) & shared & ~seen)
        changes = np.concatenate([[0], np.cumsum(root[1:] != root[:-1])])
        first, last = spans[level]
        whole = changes[first] == changes[last]
        joined = whole[a] & whole[b] & (root[first[a]] == root[first[b]])
        ok = (apart <= max_bits) & ~joined
        a, b, shared, apart = a[ok], b[ok], shared[ok], apart[ok]
        if not level:
            root = _merge(root, a, b)
            continue
        left, right = end[a] - begin[a] + 1, end[b] - begin[b] + 1
        pair = np.repeat(np.arange(len(a)), left * right)
        nth = np.arange(len(pair)) - np.repeat(np.cumsum(left * right) - left * right, left * right)
        x, y = begin[a][pair] + nth // right[pair], begin[b][pair] + nth % right[pair]
        once = x <= y
        work.append((level - 1, x[once], y[once], shared[pair][once], apart[pair][once]))
    return root


def near_fingerprints(codes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct ``fingerprint`` values within ``max_bits``.

    Every value within ``max_bits`` of another is connected to it, directly or through
    others; there are fewer links than values in a bucket, however dense it is.
    """
    masks = bucket_masks(max_bits)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = codes.select(
        F.explode(F.array(*[
            F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)
        ])).alias("bucket"),
        "fingerprint",
    )

    def link(bucket: np.ndarray, codes: np.ndarray) -> pa.RecordBatch:
        order = np.lexsort((gray_rank(codes), bucket))
        bucket, codes = bucket[order], codes[order]
        starts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
        crowded = np.repeat(np.diff([*starts, len(codes)]) > 1, np.diff([*starts, len(codes)]))
        bucket, codes = bucket[crowded], codes[crowded]
        root = np.arange(len(codes))
        if len(codes):
            starts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
            root = linked_groups(codes, starts, max_bits)
        moved = np.flatnonzero(root != np.arange(len(codes)))
        return pa.RecordBatch.from_arrays(
            [pa.array(codes[moved].view(np.int64)), pa.array(codes[root[moved]].view(np.int64))], names=["a", "b"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, 0), np.int64)
        for batch in batches:
            held = np.hstack([held, np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])])
            whole = np.searchsorted(held[0], held[0, -1]) if held.shape[1] else 0
            if whole >= 1 << 16:  # the last bucket may go on in the next batch
                yield link(held[0, :whole], held[1, :whole].copy().view(np.uint64))
                held = held[:, whole:]
        if held.shape[1]:
            yield link(held[0], held[1].copy().view(np.uint64))

    return keyed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """``id_col``, ``fingerprint`` (long) and ``component_id`` for every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest id reachable over links. NULL and empty texts have
    fingerprint 0 and are linked like any other. A repeated id keeps each of its rows;
    a NULL id is never a component's id unless the whole component has none.
    """
    marked = stored(fingerprints(docs, [id_col], text_col, words), "fingerprints")
    codes = stored(marked.groupBy("fingerprint").agg(F.min(id_col).alias("least")), "codes")
    roots = components(near_fingerprints(codes.select("fingerprint"), max_bits))
    grouped = codes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    least = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    named = grouped.join(least, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(documents(spark, data_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
