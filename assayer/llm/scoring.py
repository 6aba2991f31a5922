"""Score texts with language models learned from the same corpus.

The model is a weighted automaton. After each word of the training texts, and at the start
of a text, it is in a state of its own, with an arc for every word that followed there. A
word without an arc fails over, at the price of a backoff weight, to the top state, which has
an arc for every training word, and from there to states that spell it byte by byte: contexts
that are frequent enough, each of which fails over to the next shorter one. A text is read
once from left to right, which carries the state along and adds up log-probabilities. A word
model with add-one counts comes with it.

The arcs after words are about as many as the words of the corpus, so no task holds them all.
Each run of texts sends its different word pairs to where they are counted, and gets back
only the counts, in the order of the pairs it sent.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain, repeat
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from assayer.llm.texts import (
    ROWS_PER_BATCH,
    documents,
    open_shared,
    read_part,
    remainder,
    slices,
    small_batches,
    store_by_part,
)
from assayer.session import stored

ORDER = 5
#: Contexts and n-grams rarer than this share of the training bytes are left to shorter
#: ones. It bounds the automaton to 1 / share states of each length, whatever the corpus.
LEAST_SHARE = 2.0**-15
DISCOUNT = 0.5
#: Weight, in words, of the top state's probabilities in the state after a word.
PRIOR = 200.0
#: Marks the start and end of a text; no UTF-8 text holds it.
EDGE = 0xFF
_LANES = 4096
_WORDS_HELD = 250_000
_COUNTED_BYTES = 2 << 20
_PART_SHIFT = 33  # of monotonically_increasing_id
_MARK = bytes([EDGE])
_MIX = np.uint64(0x9E3779B97F4A7C15)
_RUN_BYTES = 8 << 20
_PAIRS_PER_BUCKET = 1 << 20
_LEAST_BITS = 6


def lowered(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace").lower()


def spaced(words: list[bytes]) -> bytes:
    """The words with one space after each, as the automaton spells them."""
    return b" ".join([*words, b""])


def word_keys(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)).view(np.int64)


def stream_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts between edge marks as one array, and which bytes a model predicts."""
    start = bytes([EDGE]) * (ORDER - 1)
    data = np.frombuffer(b"".join(start + t + start[:1] for t in texts), np.uint8)
    predicted = np.ones(len(data), bool)
    begins = np.cumsum([0, *(len(t) + ORDER for t in texts[:-1])]) if texts else np.zeros(0, np.int64)
    for i in range(ORDER - 1):
        predicted[begins + i] = False
    return data, predicted


class BackoffAutomaton:
    """Tables of the next state and the log-probability for each state and byte.

    ``grams`` maps n and the n bytes as a number to how often the last byte followed the
    others; ``contexts`` does so for how often anything followed the n bytes.
    """

    def __init__(self, grams: dict[int, dict[int, int]], contexts: dict[int, dict[int, int]]):
        total = sum(grams.get(1, {}).values())
        unigram = np.full(256, DISCOUNT)
        for byte, times in grams.get(1, {}).items():
            unigram[byte] += times
        states: dict[tuple[int, int], int] = {(0, 0): 0}
        for n in range(1, ORDER):
            for code in sorted(contexts.get(n, {})):
                if (n - 1, code >> 8) in states and (n - 1, code & ((1 << 8 * (n - 1)) - 1)) in states:
                    states[n, code] = len(states)
        arcs: dict[tuple[int, int], list[tuple[int, int]]] = {}
        for n in range(2, ORDER + 1):
            for code, times in grams.get(n, {}).items():
                arcs.setdefault((n - 1, code >> 8), []).append((code & 0xFF, times))
        chance = np.empty((len(states), 256), np.float64)
        self.next = np.zeros((len(states), 256), np.int32)
        chance[0] = unigram / (total + 256 * DISCOUNT)
        for length in range(1, ORDER):
            level = [(code, state) for (n, code), state in states.items() if n == length]
            for code, state in level:
                self.next[states[length - 1, code >> 8], code & 0xFF] = state
            for code, state in level:
                fail = states[length - 1, code & ((1 << 8 * (length - 1)) - 1)]
                self.next[state] = self.next[fail]
                own = arcs.get((length, code), [])
                byte = np.array([b for b, _ in own], np.int64)
                times = np.array([t for _, t in own], np.float64)
                seen = np.maximum(times - DISCOUNT, 0) / max(contexts[length][code], times.sum())
                left = max(1 - chance[fail][byte].sum(), 1e-9)
                chance[state] = chance[fail] * ((1 - seen.sum()) / left)  # the failure arc's weight
                chance[state][byte] = seen
        self.log = np.log10(chance).astype(np.float32)

    def _score_bytes(self, data: np.ndarray) -> np.ndarray:
        """Log10 probability of each byte after those before it.

        The bytes are read in lanes side by side. A lane first reads the bytes just before
        it, after which its state is the one that a reader from the start would have.
        """
        steps = -(-len(data) // _LANES)
        padded = np.concatenate([np.full(ORDER - 1, EDGE, np.uint8), data, np.zeros(steps * _LANES - len(data), np.uint8)])
        begin = np.arange(_LANES) * steps
        state, logs = np.zeros(_LANES, np.int64), np.zeros((steps, _LANES), np.float32)
        for step in range(1 - ORDER, steps):
            byte = padded[begin + (step + ORDER - 1)]
            if step >= 0:
                logs[step] = self.log[state, byte]
            state = self.next[state, byte]
        return logs.T.ravel()[: len(data)].astype(np.float64)

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Log10 probability of each text with its end."""
        data, predicted = stream_of(texts)
        if not len(data):
            return np.zeros(0)
        each = np.where(predicted, self._score_bytes(data), 0)
        return np.add.reduceat(each, np.cumsum([0, *(len(t) + ORDER for t in texts[:-1])]))

    def spell(self, texts: list[list[bytes]], wanted: np.ndarray | None = None) -> np.ndarray:
        """Log10 probability of each word of all ``texts`` with the space after it, or only of
        the ``wanted`` ones.

        Each is read with the few bytes before it, which lead to its state.
        """
        sizes = np.fromiter((len(w) + 1 for t in texts for w in t), np.int64)
        wanted = np.ones(len(sizes), bool) if wanted is None else wanted
        if not wanted.any():
            return np.zeros(0)
        marks = ORDER * np.repeat(np.arange(len(texts)), [len(t) for t in texts]) + ORDER - 1
        begins, sizes = (np.cumsum(sizes) - sizes + marks)[wanted], sizes[wanted]
        ends = np.cumsum(sizes + ORDER - 1)
        places = np.arange(ends[-1]) + np.repeat(begins + sizes - ends, sizes + ORDER - 1)
        each = self._score_bytes(stream_of([spaced(t) for t in texts])[0][places])
        return np.add.reduceat(np.append(each, 0), np.column_stack([ends - sizes, ends]).ravel())[::2]


def fit_automaton(texts: DataFrame, text_col: str = "text", least_share: float = LEAST_SHARE) -> BackoffAutomaton:
    """Count all byte n-grams of all texts and build the automaton of the frequent ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, _COUNTED_BYTES):
                data, predicted = stream_of([spaced(lowered(t).split()) for t in piece.column(0).to_pylist()])
                code = np.zeros(max(len(data) - ORDER + 1, 0), np.uint64)
                for i in range(ORDER):
                    code = code << np.uint64(8) | data[i : i + len(code)]
                found, times = np.unique(code[predicted[ORDER - 1 :]], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], names=["code", "times"])

    counted = texts.select(text_col).mapInArrow(count, "code long, times long")
    counted = stored(counted.groupBy("code").agg(F.sum("times").alias("times")), "grams")
    total = counted.agg(F.sum("times")).first()[0] or 0
    sizes = F.explode(F.array(*[F.struct(F.lit(n).alias("n"), F.expr(f"code & {(1 << 8 * n) - 1}L").alias("code")) for n in range(1, ORDER + 1)]))
    grams = counted.select(sizes.alias("g"), "times").groupBy("g.n", "g.code").agg(F.sum("times").alias("times"))
    before = grams.groupBy((F.col("n") - 1).alias("n"), F.shiftright("code", 8).alias("code")).agg(F.sum("times").alias("times"))
    tables = []
    for frame in (grams, before):
        own: dict[int, dict[int, int]] = {}
        frequent = frame.where(F.col("times") >= total * least_share).toArrow()
        for n, code, times in zip(*(c.to_pylist() for c in frequent.columns)):
            own.setdefault(n, {})[code] = times
        tables.append(own)
    return BackoffAutomaton(*tables)


def word_pairs(texts: list[list[bytes]]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The different words, which of them stand where, and a key for each neighbouring pair.

    Word 0 is an edge mark. It stands before the first text and after each text, so a text
    has one pair more than words.
    """
    words = [_MARK, *set().union(*texts)]
    number = {w: i for i, w in enumerate(words)}
    size = 1 + sum(len(t) + 1 for t in texts)
    flat = chain([_MARK], chain.from_iterable(chain(t, [_MARK]) for t in texts))
    at = np.fromiter(map(number.__getitem__, flat), np.int64, size)
    keys = word_keys(words).view(np.uint64)[at]
    return words, at, keys[:-1] * _MIX + keys[1:]


def pack(numbers: np.ndarray) -> bytes:
    """Unsigned numbers compressed with their bytes of equal weight side by side."""
    return pa.compress(numbers.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def unpack(packed: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 8 * size, "zstd", asbytes=True), np.uint8)
    return planes.reshape(8, -1).T.copy().view(np.uint64).ravel()


def text_runs(path: str) -> Iterator[list[pa.RecordBatch]]:
    """The rows of a stored file in runs of slices, which are the same each time."""
    system, root = open_shared(unquote(path) if path.startswith("file:") else path)
    run, held = [], 0
    with system.open_input_file(root) as file:
        for batch in pq.ParquetFile(file).iter_batches(batch_size=ROWS_PER_BATCH):
            for piece in slices(batch, 2 << 20):
                run.append(piece)
                held += piece.nbytes
                if held >= _RUN_BYTES:
                    yield run
                    run, held = [], 0
    if run:
        yield run


def count_pairs(spark: SparkSession, files: list[str], tokens: int) -> str:
    """Count for each run of texts how often its word pairs stand in the training texts.

    Returns the path of the counts by part. A run is known by its first row, and its counts
    stand in the order of its pairs' keys, cut into buckets.
    """
    bits = max(_LEAST_BITS, (tokens // _PAIRS_PER_BUCKET).bit_length())

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in (r for b in batches for i in b.column(0).to_pylist() for r in text_runs(files[i])):
            found, learned = [], []
            for piece in run:
                split = [lowered(t).split() for t in piece.column(2).to_pylist()]
                found.append(word_pairs(split)[2])
                learned.append(np.repeat(piece.column(3).to_numpy(zero_copy_only=False), [len(t) + 1 for t in split]))
            keys, at = np.unique(np.concatenate(found), return_inverse=True)
            times = np.bincount(at, np.concatenate(learned), len(keys))
            buckets, begin = np.unique(keys >> np.uint64(64 - bits), return_index=True)
            cuts = list(zip(begin.tolist(), [*begin[1:].tolist(), len(keys)]))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(buckets.astype(np.int64)),
                    pa.array([run[0].column(0)[0].as_py()] * len(cuts), pa.int64()),
                    pa.array([e - b for b, e in cuts], pa.int64()),
                    pa.array([pack(np.diff(keys[b:e], prepend=np.uint64(0))) for b, e in cuts], pa.binary()),
                    pa.array([pack(times[b:e].astype(np.uint64)) for b, e in cuts], pa.binary()),
                ],
                names=["bucket", "run", "size", "steps", "times"],
            )

    def add_up(sent: pa.Table) -> pa.Table:
        sizes = sent["size"].to_pylist()
        keys = np.concatenate([np.cumsum(unpack(p, n), dtype=np.uint64) for p, n in zip(sent["steps"].to_pylist(), sizes)])
        times = np.concatenate([unpack(t, n) for t, n in zip(sent["times"].to_pylist(), sizes)])
        different, at = np.unique(keys, return_inverse=True)
        totals = np.bincount(at, times, len(different)).astype(np.uint64)[at]
        return pa.table({
            "part": pa.array(sent["run"].to_numpy() >> _PART_SHIFT, pa.int32()),
            "run": sent["run"],
            "bucket": sent["bucket"],
            "size": sent["size"],
            "totals": pa.array([pack(t) for t in np.split(totals, np.cumsum(sizes)[:-1])], pa.binary()),
        })

    sent = spark.range(0, len(files), 1, max(1, len(files))).mapInArrow(
        send, "bucket long, run long, size long, steps binary, times binary"
    )
    counted = sent.groupBy("bucket").applyInArrow(add_up, "part int, run long, bucket long, size long, totals binary")
    return store_by_part(counted, "pairs")


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores of all rows of ``docs`` under models of the rows where ``training`` holds.

    Returns ``id_col``, ``n_tokens`` (words and one end), ``n_known`` (of those, seen in
    training), ``train_tokens``, ``base_score`` (word model with add-one counts) and
    ``score`` (backoff automaton), both as log10 of the text's probability. Letters A-Z count
    as lower case. A NULL text is treated as empty, and so is nothing but an end.
    """
    small_batches(docs.sparkSession)
    rows = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"), F.col(id_col), F.col(text_col).alias("text"),
            F.coalesce(training, F.lit(False)).alias("training"),
        ),
        "texts",
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, words = None, Counter()

        def flush() -> Iterator[pa.RecordBatch]:
            if words:
                keys = word_keys(list(words))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), pa.array(np.full(len(keys), part, np.int32)), pa.array(list(words.values()), pa.int64())],
                    names=["word", "part", "times"],
                )

        for batch in batches:
            for row, text, learn in zip(*(c.to_pylist() for c in batch.columns)):
                if row >> _PART_SHIFT != part or len(words) > _WORDS_HELD:
                    yield from flush()
                    part, words = row >> _PART_SHIFT, Counter()
                found = lowered(text).split()
                if learn:
                    words.update(found)
                else:
                    words.update(dict.fromkeys(found, 0))
        yield from flush()

    used = rows.select("row", "text", "training").mapInArrow(count, "word long, part int, times long")
    same = Window.partitionBy("word")
    counted = used.select(
        "word", "part", "times", F.sum("times").over(same).alias("total"),
        (F.row_number().over(same.orderBy("part")) == 1).alias("first"),
    )
    counts_at = store_by_part(counted, "words")
    seen = docs.sparkSession.read.parquet(counts_at).agg(
        F.sum("times").alias("tokens"), F.count_if(F.col("first") & (F.col("total") > 0)).alias("distinct")
    ).first() if rows.take(1) else None
    ends = rows.where("training").count()
    tokens = ((seen and seen.tokens) or 0) + ends
    distinct = ((seen and seen.distinct) or 0) + (ends > 0)
    floor = np.log10(tokens + distinct + 1.0)
    # known words give up a part of their counts, which the failure arc hands to unknown ones
    fail = float(np.log10(DISCOUNT * distinct / tokens)) if tokens else 0.0
    automaton = docs.sparkSession.sparkContext.broadcast(fit_automaton(rows.where("training").select("text")))

    files = sorted(rows.inputFiles())
    pairs_at = count_pairs(docs.sparkSession, files, tokens)
    kind = rows.schema[id_col].dataType
    id_type = to_arrow_type(kind)

    def score_run(run: list[pa.RecordBatch], keys: np.ndarray, totals: np.ndarray, pairs: pa.Table) -> Iterator[pa.RecordBatch]:
        found, before, single, outputs = [], [], [], []
        for piece in run:
            split = [lowered(t).split() for t in piece.column(2).to_pylist()]
            words, at, pair = word_pairs(split)
            times = np.concatenate([[ends], totals[np.searchsorted(keys, word_keys(words[1:]))]])
            sizes = np.fromiter((len(t) + 1 for t in split), np.int64, len(split))
            starts = np.cumsum(sizes) - sizes
            own, seen = at[1:], times[at[1:]] > 0
            arcs = np.log10(np.maximum(times - DISCOUNT, DISCOUNT) / max(tokens, 1))[own]
            spelled = np.full(len(own), automaton.value.log[0, EDGE], np.float64)
            spelled[~seen & (own > 0)] = fail + automaton.value.spell(split, ~seen[own > 0])
            found.append(pair)
            before.append(times[at[:-1]])
            single.append(np.where(seen, arcs, spelled))
            outputs.append((
                piece.column(1).cast(id_type), sizes, np.add.reduceat(seen.astype(np.int64), starts),
                np.add.reduceat((np.log10(times + 1.0) - floor)[own], starts), starts,
            ))
        at = np.unique(np.concatenate(found), return_inverse=True)[1]
        together = np.concatenate([unpack(t, n) for t, n in zip(pairs["totals"].to_pylist(), pairs["size"].to_pylist())])[at]
        single, before = np.concatenate(single), np.concatenate(before)
        # a pair never seen costs the failure arc's weight; the logarithm keeps long spelled words apart from 0
        logs = np.where(together > 0, np.log10(together + PRIOR * 10.0**single), np.log10(PRIOR) + single) - np.log10(before + PRIOR)
        for (ids, sizes, known, base, starts), own in zip(outputs, np.split(logs, np.cumsum([len(f) for f in found])[:-1])):
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(sizes), pa.array(known), pa.array(list(repeat(tokens, len(ids))), pa.int64()),
                 pa.array(base), pa.array(np.add.reduceat(own, starts))],
                names=[id_col, "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (files[i] for b in batches for i in b.column(0).to_pylist()):
            part = None
            for run in text_runs(file):
                first = run[0].column(0)[0].as_py()
                if part is None:
                    part = first >> _PART_SHIFT
                    table = read_part(counts_at, part, ["word", "total"])
                    keys, at = np.unique(table["word"].to_numpy(), return_index=True) if table else (np.zeros(0, np.int64), [])
                    totals = table["total"].to_numpy()[at] if table else keys
                    pairs = read_part(pairs_at, part, ["run", "bucket", "size", "totals"])
                yield from score_run(run, keys, totals, pairs.filter(pc.equal(pairs["run"], first)).sort_by("bucket"))

    return docs.sparkSession.range(0, len(files), 1, max(1, len(files))).mapInArrow(
        score,
        f"`{id_col}` {kind.simpleString()}, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of each document under models of six sevenths of them."""
    held_out = remainder("doc_id", 7) == 2
    found = score_texts(documents(spark, data_dir), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), *found.columns[1:])
