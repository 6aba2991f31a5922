"""Find benchmark text in documents by shared windows of words.

The windows of all benchmark items go to every task as a hash set; the words of each
document are scanned once against it, and each hit is compared word by word.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assayer.llm.texts import documents, with_results
from assayer.session import stored

WINDOW_WORDS = 13
#: Benchmark text sent to the tasks at once; a larger benchmark is scanned for in blocks.
BLOCK_CHARS = 16 << 20
#: A document counts as contaminated if at least one in so many of its words is hit.
CONTAMINATED_ONE_IN = 20

#: Bytes of words: digits, letters and everything beyond ASCII. A-Z become a-z.
_WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
    for b in range(256)
)
_WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")

HITS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


class WindowIndex:
    """The windows of a block of benchmark items, by window length."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW_WORDS):
        self.vocabulary: dict[bytes, int] = {}
        self.windows: dict[int, dict[bytes, set[str]]] = {}
        for item_id, text in items:
            words = words_of(text)
            if not words:
                continue
            ids = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words], np.int32)
            n = min(window, len(ids))
            own = self.windows.setdefault(n, {})
            for at in range(len(ids) - n + 1):
                own.setdefault(ids[at : at + n].tobytes(), set()).update([] if item_id is None else [item_id])
        self.hashes = {
            n: np.unique(self.mix(np.array([np.frombuffer(w, np.int32) for w in own])))
            for n, own in self.windows.items()
        }

    @staticmethod
    def mix(rows: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each row of word numbers."""
        out = np.zeros(len(rows), np.uint64)
        for column in rows.T:
            out = (out ^ column.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            out ^= out >> np.uint64(29)
        return out

    def scan(self, texts: list[str | None]) -> list[tuple[int, list[tuple[int, int]], set[str]]]:
        """Of each text: its number of words, the runs of hit words, the items found."""
        get, lengths, ids = self.vocabulary.get, [], []
        for text in texts:
            words = words_of(text)
            ids += [get(w, 0) for w in words]
            ids.append(0)  # no window crosses texts
            lengths.append(len(words))
        stream = np.array(ids, np.int32)
        first = np.concatenate([[0], np.cumsum(np.array(lengths, np.int64) + 1)])
        unknown = np.concatenate([[0], np.cumsum(stream == 0)])
        cover = np.zeros(len(stream) + 1, np.int32)
        found: dict[int, set[str]] = {}
        for n, own in self.windows.items():
            at = np.flatnonzero(unknown[n:] == unknown[:-n]) if len(stream) >= n else np.zeros(0, np.int64)
            for part in np.array_split(at, len(at) // (1 << 18) + 1):
                rows = stream[part[:, None] + np.arange(n)]
                hit = np.isin(self.mix(rows), self.hashes[n])
                for place, row in zip(part[hit].tolist(), rows[hit]):
                    if (items := own.get(row.tobytes())) is not None:
                        cover[place] += 1
                        cover[place + n] -= 1
                        found.setdefault(int(np.searchsorted(first, place, "right")) - 1, set()).update(items)
        edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(cover) > 0, [0]]).astype(np.int8)))
        runs: dict[int, list[tuple[int, int]]] = {}
        for start, end in edges.reshape(-1, 2).tolist():
            doc = int(np.searchsorted(first, start, "right")) - 1
            runs.setdefault(doc, []).append((start - int(first[doc]), end - int(first[doc])))
        return [(n, runs.get(i, []), found.get(i, set())) for i, n in enumerate(lengths)]


def merge_runs(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(runs):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    keep: list[str] | None = None,
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW_WORDS,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add ``n_words``, ``hits`` (runs of word positions), ``items`` and ``contaminated``.

    A word is hit if it lies in a window of ``window`` words that a benchmark item also
    has; a shorter item is one window. ``items`` lists the items found, as sorted strings.
    NULL and empty texts have no words and no hits. An item without an id marks words but
    is not listed.
    """
    keep = docs.columns if keep is None else keep
    fields = [
        T.StructField("n_words", T.LongType()),
        T.StructField("hits", HITS),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
    items = benchmark.select(F.col(item_col).cast("string").alias("id"), F.col(item_text_col).alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-size // block_chars) or 1
    found = docs
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block)
        shared = docs.sparkSession.sparkContext.broadcast(
            WindowIndex([(r.id, r.text) for r in own.toLocalIterator()], window)
        )

        def make(shared=shared):
            index = shared.value

            def compute(texts, hits=None, items=None):
                rows = index.scan(texts)
                if hits is None:
                    return [[n for n, _, _ in rows], [r for _, r, _ in rows], [sorted(i) for _, _, i in rows]]
                return [
                    [n for n, _, _ in rows],
                    [merge_runs(r + [(h["start"], h["end"]) for h in old]) for (_, r, _), old in zip(rows, hits)],
                    [sorted(i | set(old)) for (_, _, i), old in zip(rows, items)],
                ]

            return compute

        last = block == blocks - 1
        carried = keep if last else list(dict.fromkeys([*keep, text_col]))
        earlier = ["hits", "items"] if block else []
        found = with_results(found, [text_col, *earlier], carried, fields, make)
        if not last:
            found = stored(found, "hits")
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["end"] - h["start"])
    return found.withColumn("n_hit", n_hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * CONTAMINATED_ONE_IN >= F.col("n_words"))
    )


def cut_hits(text: str | None, hits: list[tuple[int, int]]) -> str | None:
    """``text`` without the runs of hit words, from the first to the last letter of each run."""
    if not text or not hits:
        return text
    words = [m.span() for m in _WORD.finditer(text)]
    out, at = [], 0
    for start, end in hits:
        out.append(text[at : words[start][0]])
        at = words[end - 1][1]
    return "".join(out) + text[at:]


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", spans_only: bool = False) -> DataFrame:
    """``docs`` without contaminated documents, or with only the hit words cut out of all texts."""
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    if not spans_only:
        return find_benchmark(rows, benchmark, keep=["row"]).where(~F.col("contaminated")).select("row.*")

    def make():
        return lambda texts, hits: [[cut_hits(t, [(h["start"], h["end"]) for h in hs]) for t, hs in zip(texts, hits)]]

    found = find_benchmark(rows, benchmark, keep=["row", "text"])
    cut = with_results(found, ["text", "hits"], ["row"], [T.StructField("cut", T.StringType())], make)
    return cut.select(F.col("row").withField(text_col, F.col("cut")).alias("row")).select("row.*")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of which benchmark items."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = find_benchmark(documents(spark, data_dir), benchmark, keep=["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
