"""Remove passages that occurred earlier, byte by byte, over a whole corpus.

A byte goes if a string of 100 bytes around it also starts earlier. Sorting every suffix
would move about a hundred times the text, so suffixes are sorted in buckets, and only
where it can matter. Each 100-byte string is named after the smallest hash of the short
strings in it: equal strings have equal names wherever they stand, and neighbours mostly
share theirs, so the names are a sparse cover of the text. Names that occur once are done
with. The strings under each other name form a bucket, and buckets are sorted one at a
time, in order of position, to tell the first occurrence from later ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.llm.texts import documents, read_part, slices, small_batches, store_by_part
from assayer.session import stored

LENGTH = 100
#: Bytes of the short strings whose hashes name longer ones.
SEED = 32
_BYTES = np.random.default_rng(1).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_PART_SHIFT = 33  # of monotonically_increasing_id


def rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each string of ``length`` bytes, by joining hashes of shorter ones."""
    n = len(data) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    power, size, out, done = _BYTES[data], 1, None, 0
    while True:
        if length & size:
            piece = power[done : done + n]
            out = piece.copy() if out is None else out * np.uint64(pow(_BASE, size, 1 << 64)) + piece
            done += size
        if size * 2 > length:
            break
        power = power[:-size] * np.uint64(pow(_BASE, size, 1 << 64)) + power[size:]
        size *= 2
    out ^= out >> np.uint64(31)
    return out * np.uint64(0xD6E8FEB86659FD93)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    n = len(values) - width + 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:n], values[width - size :][:n])


def named_runs(texts: list[bytes], length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring string starts with the same name: name, text, first start, end,
    and whether strings of the run may equal each other, as they do in periodic text.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 5
    seed = min(SEED, length)
    seeds = rolling_hashes(data, seed)
    names = sliding_minimum(seeds, length - seed + 1).view(np.int64)
    sizes = np.array([len(t) for t in texts], np.int64)
    begins = np.cumsum(sizes) - sizes
    new = np.concatenate([[True], names[1:] != names[:-1]])
    new[begins[begins < len(new)]] = True
    over = begins + np.maximum(sizes - length + 1, 0)  # strings from here on would cross into the next text
    new[over[over < len(new)]] = True
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(new))
    text = np.searchsorted(begins, starts, "right") - 1
    inside = starts < over[text]
    starts, ends, text = starts[inside], ends[inside], text[inside]
    # the last string starts after the short string that named the first: it has another one like it
    before_last = np.minimum.reduceat(seeds, np.stack([starts, ends - 1], axis=1).ravel())[::2] if len(starts) else seeds[:0]
    periodic = (ends - starts > 1) & (before_last.view(np.int64) == names[starts])
    return names[starts], text, starts - begins[text], ends - begins[text], periodic


def _utf8(column: pa.Array) -> list[bytes]:
    return [(t or "").encode("utf-8", "replace") for t in column.to_pylist()]


def _whole_groups(batches: Iterator[pa.RecordBatch], least: int = 1 << 14) -> Iterator[pa.Table]:
    """Tables of rows sorted by their first column, cut only between its values."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= least:
            table = pa.Table.from_batches(held)
            key = table.column(0).to_numpy()
            cut = int(np.searchsorted(key, key[-1]))
            if cut:
                yield table.slice(0, cut)
                table = table.slice(cut).combine_chunks()
            held, rows = table.to_batches(), table.num_rows
            least = max(1 << 14, 2 * rows)
    if rows:
        yield pa.Table.from_batches(held)


def find_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> tuple[DataFrame, str]:
    """A stored copy of the texts (``row``, id, text), and where the spans to remove are stored.

    Earlier means a smaller id, or the same id and an earlier start; rows with the same id
    are taken in their stored order, and rows without an id come first.
    """
    small_batches(docs.sparkSession)
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col), F.col(text_col)), "texts")

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                row = piece.column(0).to_numpy()
                names, text, _, _, periodic = named_runs(_utf8(piece.column(1)), length)
                part = row[text] >> _PART_SHIFT
                order = np.lexsort((part, names))
                names, part, times = names[order], part[order], 1 + periodic[order]
                first = np.flatnonzero(np.concatenate([[True], (names[1:] != names[:-1]) | (part[1:] != part[:-1])])[: len(names)])
                times = np.add.reduceat(times, first) if len(first) else times
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[first]), pa.array(part[first].astype(np.int32)), pa.array(np.minimum(times, 2).astype(np.int32))],
                    names=["name", "part", "times"],
                )

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches):
            names, part, times = (c.to_numpy() for c in table.columns)
            first = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
            size = np.diff(np.append(first, len(names)))
            ok = np.repeat(np.add.reduceat(times, first) > 1, size)
            yield pa.RecordBatch.from_arrays([pa.array(names[ok]), pa.array(part[ok])], names=["name", "part"])

    seen = rows.select("row", text_col).mapInArrow(name, "name long, part int, times int")
    shared = seen.repartition("name").sortWithinPartitions("name").mapInArrow(repeated, "name long, part int")
    names_at = store_by_part(shared, "names")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece in slices(batch):
                row = piece.column(0).to_numpy()
                texts = _utf8(piece.column(2))
                names, text, start, end, _ = named_runs(texts, length)
                part = row[text] >> _PART_SHIFT
                ok = np.zeros(len(names), bool)
                for p in np.unique(part).tolist():
                    if p not in known:
                        found = read_part(names_at, p, ["name"])
                        known = {p: np.unique(found.column(0).to_numpy()) if found else np.zeros(0, np.int64)}
                    own = part == p
                    ok[own] = np.isin(names[own], known[p])
                names, text, start, end = names[ok], text[ok], start[ok], end[ok]
                strings = [texts[t][a : b + length - 1] for t, a, b in zip(text.tolist(), start.tolist(), end.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names), piece.column(1).take(pa.array(text)), pa.array(row[text]), pa.array(start), pa.array(strings, pa.binary())],
                    names=["name", id_col, "row", "start", "bytes"],
                )

    def sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, before = None, np.zeros(0, np.uint64)  # strings seen so far of a bucket that goes on
        for batch in batches:
            for piece in slices(batch, 1 << 20):
                names, row, start = (piece.column(i).to_numpy() for i in (0, 1, 2))
                strings = piece.column(3).to_pylist()
                sizes = np.array([len(s) for s in strings], np.int64)
                begins = np.cumsum(sizes) - sizes
                hashes = rolling_hashes(np.frombuffer(b"".join(strings), np.uint8), length)
                number = sizes - length + 1
                owner = np.repeat(np.arange(len(strings)), number)
                nth = np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number)
                found = hashes[begins[owner] + nth]
                order = np.lexsort((np.arange(len(owner)), found, names[owner]))
                same = (found[order][1:] == found[order][:-1]) & (names[owner][order][1:] == names[owner][order][:-1])
                again = np.zeros(len(owner), bool)
                again[order[1:][same]] = True
                if last == names[0]:
                    head = names[owner] == last
                    again[head] |= np.isin(found[head], before)
                else:
                    before = before[:0]
                tail = np.unique(found[names[owner] == names[-1]])
                before = np.union1d(before, tail) if last == names[-1] else tail
                last = names[-1]
                edge = np.flatnonzero(again & np.concatenate([[True], ~again[:-1] | (owner[1:] != owner[:-1])]))
                stop = np.flatnonzero(again & np.concatenate([~again[1:] | (owner[1:] != owner[:-1]), [True]]))
                at = owner[edge]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array((row[at] >> _PART_SHIFT).astype(np.int32)),
                        pa.array(row[at]),
                        pa.array(start[at] + nth[edge]),
                        pa.array(start[at] + nth[stop] + length),
                    ],
                    names=["part", "row", "start", "end"],
                )

    schema = f"name long, {id_col} {rows.schema[id_col].dataType.simpleString()}, row long, start long, bytes binary"
    buckets = (
        rows.mapInArrow(gather, schema.replace(id_col, f"`{id_col}`"))
        .repartition("name")
        .sortWithinPartitions("name", id_col, "row", "start")
        .select("name", "row", "start", "bytes")
    )
    return rows, store_by_part(buckets.mapInArrow(sort_buckets, "part int, row long, start long, end long"), "spans")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """``id_col``, ``n_bytes``, ``removed`` (byte ranges that occurred earlier) and ``kept``.

    ``kept`` holds the remaining bytes, which may end within a character. A NULL text is
    treated as empty.
    """
    rows, spans_at = find_repeats(docs, id_col, text_col, length)
    id_type = rows.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, spans = None, {}
        for batch in batches:
            for piece in slices(batch):
                removed, kept, sizes = [], [], []
                for row, text in zip(piece.column(0).to_pylist(), _utf8(piece.column(2))):
                    if row >> _PART_SHIFT != part:
                        part, spans = row >> _PART_SHIFT, {}
                        found = read_part(spans_at, part, ["row", "start", "end"])
                        for r, a, b in zip(*(c.to_pylist() for c in found.columns)) if found else ():
                            spans.setdefault(r, []).append((a, b))
                    runs: list[list[int]] = []
                    for a, b in sorted(spans.get(row, ())):
                        if runs and a <= runs[-1][1]:
                            runs[-1][1] = max(b, runs[-1][1])
                        else:
                            runs.append([a, b])
                    edges = [0, *(x for r in runs for x in r), len(text)]
                    removed.append([{"start": a, "end": b} for a, b in runs])
                    kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                    sizes.append(len(text))
                kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
                yield pa.RecordBatch.from_arrays(
                    [piece.column(1), pa.array(sizes, pa.int64()), pa.array(removed, kind), pa.array(kept, pa.binary())],
                    names=[id_col, "n_bytes", "removed", "kept"],
                )

    return rows.mapInArrow(
        cut, f"`{id_col}` {id_type}, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    )


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and what remains."""
    return remove_repeats(documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
