"""Pack tokenised documents into as few training sequences as possible.

Only the number of pieces of each length decides how sequences are filled, and there
are no more lengths than a sequence has tokens. So the plan is made from that small
count table, whatever the number of documents, and pieces then look up their places.
The plan first fixes sequences that no other choice can beat, and fills the rest by
best fit, longest pieces first.
"""

from __future__ import annotations

import base64
import os
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assayer.llm.texts import documents, slices, small_batches
from assayer.session import stored

CAPACITY = 2048
END_ID = 0
TOKENIZER_FILE = "byte_bpe_50k.tiktoken"
#: How the tokenizer cuts text into words before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The special token that follows the listed ones.
END_OF_TEXT = "<|endoftext|>"
#: Runs of white space too long for the tokenizer's own pattern search.
_LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}")

PIECE_FIELDS = [
    T.StructField("piece", T.IntegerType()),
    T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()),
    T.StructField("ids", T.BinaryType()),
]


def load_tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-level tokenizer whose tokens and ranks are listed in the file at ``path``."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        "from-file", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
    )


def token_ids(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Ids of ``text``. A very long run of white space is encoded as the one word that it is,
    but for its last character, which belongs to what follows."""
    found, at = [], 0
    for run in _LONG_SPACE.finditer(text):
        last = run.end() == len(text) or text.startswith(END_OF_TEXT, run.end())
        end = run.end() if last else run.end() - 1
        found.append(encoding.encode_to_numpy(text[at : run.start()], allowed_special="all"))
        found.append(np.array(encoding._encode_single_piece(text[run.start() : end]), np.uint32))
        at = end
    return np.concatenate([*found, encoding.encode_to_numpy(text[at:], allowed_special="all")])


def tokenized_pieces(
    docs: DataFrame, tokenizer: str, keep: list[str], text_col: str = "text", capacity: int = CAPACITY
) -> DataFrame:
    """The columns ``keep`` plus a row for each piece: ``piece``, ``start``, ``length``, ``ids``.

    A document is its token ids and a closing 0. Only one longer than ``capacity`` is cut;
    all its pieces but the first are full. ``ids`` holds little-endian unsigned 32-bit
    integers. A NULL text is treated as empty.
    """
    small_batches(docs.sparkSession)
    keep = [c for c in keep if c not in {f.name for f in PIECE_FIELDS}]
    schema = T.StructType([*(docs.schema[c] for c in keep), *PIECE_FIELDS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_tokenizer(tokenizer)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            for part in slices(batch, 1 << 20):
                rows, piece, start, length, ids = [], [], [], [], []
                for row, text in enumerate(part.column(len(keep)).to_pylist()):
                    found = token_ids(encoding, text or "").astype("<u4").tobytes() + end
                    n = len(found) // 4
                    cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        rows.append(row)
                        piece.append(i)
                        start.append(a)
                        length.append(b - a)
                        ids.append(found[4 * a : 4 * b])
                kept = [part.column(i).take(pa.array(rows, pa.int64())) for i in range(len(keep))]
                new = [pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays([*kept, *new], names=schema.names)

    return docs.select(*keep, F.col(text_col).alias("input_text")).mapInArrow(run, schema)


class PackingPlan:
    """How many sequences hold which lengths, made from the number of pieces of each length.

    ``slots[length]`` lists (first rank, first sequence, pieces per sequence, offset): the
    pieces of a length, numbered from 0, fill sequences in that order.
    """

    def __init__(self, counts: dict[int, int], capacity: int = CAPACITY):
        self.capacity = capacity
        self.left = {n: c for n, c in counts.items() if c}
        self.groups: list[tuple[int, list[tuple[int, int]]]] = []  # sequences alike, and what each holds
        self.fix_dominant()
        self.best_fit()
        self.slots: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)
        used, self.sequences = defaultdict(int), 0
        for number, content in self.groups:
            offset = 0
            for length, times in content:
                self.slots[length].append((used[length], self.sequences, times, offset))
                used[length] += number * times
                offset += length * times
            self.sequences += number

    def _fix(self, number: int, lengths: list[int]) -> None:
        for n in lengths:
            self.left[n] -= number
            if not self.left[n]:
                del self.left[n]
        merged = [(n, lengths.count(n)) for n in dict.fromkeys(lengths)]
        self.groups.append((number, merged))

    def fix_dominant(self) -> None:
        """Fix each sequence that is at least as good as any other with the same longest piece.

        With the longest piece, that holds for the longest partner that fits, if it fills the
        sequence or no two others that fit together are longer than it; and for the piece
        alone, if nothing fits beside it.
        """
        for longest in sorted(self.left, reverse=True):
            while longest in self.left:
                room = self.capacity - longest
                rest = sorted(n for n, c in self.left.items() if n <= room and (n != longest or c > 1))
                if not rest:
                    self._fix(self.left[longest], [longest])
                    continue
                partner = rest[-1]
                if partner != room and self._several_fit_better(rest, room, partner, longest):
                    break
                if partner == longest:
                    self._fix(self.left[longest] // 2, [longest, longest])
                else:
                    self._fix(min(self.left[longest], self.left[partner]), [longest, partner])

    def _several_fit_better(self, rest: list[int], room: int, partner: int, longest: int) -> bool:
        """Whether two or more pieces might fill more of ``room`` than ``partner`` alone does."""

        def available(n: int) -> int:
            return self.left[n] - (n == longest)

        smallest = [n for n in rest[:3] for _ in range(min(3, available(n)))][:3]
        if sum(smallest[:2]) > room or len(smallest) < 2:
            return False
        if len(smallest) > 2 and sum(smallest) <= room:
            return True  # three fit: not decided here
        high = len(rest) - 1
        for low, n in enumerate(rest):
            while high >= 0 and n + rest[high] > room:
                high -= 1
            if high < low:
                break
            if high == low and available(n) < 2:
                continue
            if n + rest[high] > partner:
                return True
        return False

    def best_fit(self) -> None:
        """Put each remaining piece, longest first, where the least room is left.

        Sequences with the same content are handled together, so this takes time by the
        number of lengths, not of pieces.
        """
        spaces: list[int] = []  # sorted rooms that occur
        by_room: dict[int, list[tuple[int, list[tuple[int, int]]]]] = defaultdict(list)

        def add(room: int, number: int, content: list[tuple[int, int]]) -> None:
            if not by_room[room]:
                spaces.insert(bisect_left(spaces, room), room)
            by_room[room].append((number, content))

        for length in sorted(self.left, reverse=True):
            count = self.left[length]
            while count:
                at = bisect_left(spaces, length)
                if at == len(spaces):
                    each = self.capacity // length
                    if count >= each:
                        add(self.capacity - each * length, count // each, [(length, each)])
                    if count % each:
                        add(self.capacity - count % each * length, 1, [(length, count % each)])
                    break
                room = spaces[at]
                number, content = by_room[room].pop()
                if not by_room[room]:
                    spaces.pop(at)
                each = min(room // length, count)
                filled = min(number, count // each)
                if number > filled:
                    add(room, number - filled, content)
                add(room - each * length, filled, [*content, (length, each)])
                count -= filled * each
        for groups in by_room.values():
            self.groups += groups

    def places(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and ranks among their length."""
        sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
        for n in np.unique(length).tolist():
            own = np.flatnonzero(length == n)
            first, begin, times, place = np.array(self.slots[n], np.int64).T
            slot = np.searchsorted(first, rank[own], "right") - 1
            nth = rank[own] - first[slot]
            sequence[own] = begin[slot] + nth // times[slot]
            offset[own] = place[slot] + nth % times[slot] * n
        return sequence, offset


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``pieces``, which has a ``length``.

    Every length must lie between 1 and ``capacity``. Pieces of a length are numbered first
    within the files of a stored copy and then over all of them, so no task sees more than
    its own rows, however common a length is.
    """
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset", "part", "nth")]
    schema = T.StructType([*(pieces.schema[c] for c in names), T.StructField("part", T.IntegerType()), T.StructField("nth", T.LongType())])
    at = names.index("length")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            length = batch.column(at).to_numpy(zero_copy_only=False)
            order = np.argsort(length, kind="stable")
            ranked = length[order]
            nth = np.empty(len(length), np.int64)
            nth[order] = np.arange(len(length)) - np.searchsorted(ranked, ranked) + seen[ranked]
            seen += np.bincount(length, minlength=capacity + 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nth)], names=[*schema.names])

    numbered = stored(
        pieces.select(*names, F.spark_partition_id().alias("part")).mapInArrow(number, schema), "pieces"
    )
    sizes = numbered.groupBy("part", "length").agg(F.count("*").alias("n"))
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = numbered.sparkSession.sparkContext.broadcast(PackingPlan(counts, capacity))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    ranked = numbered.join(firsts, ["part", "length"]).select(*names, (F.col("before") + F.col("nth")).alias("nth"))
    placed = T.StructType([*schema.fields[:-2], T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = plan.value.places(
                batch.column(at).to_numpy(zero_copy_only=False), batch.column(len(names)).to_numpy(zero_copy_only=False)
            )
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, found)], names=placed.names)

    return ranked.mapInArrow(place, placed)


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = tokenized_pieces(documents(spark, data_dir), tokenizer, ["doc_id"])
    return pack(pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32"))
