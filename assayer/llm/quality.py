"""Judge texts by labelling their lines as content or boilerplate.

A linear-chain conditional random field scores each line by simple features and each pair
of neighbours by whether the label changes; the Viterbi algorithm finds the best labels of
all lines at once. A text is kept if enough of it is content and it passes base rules on
length and repetition.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assayer.llm.texts import documents, with_results

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
LEAST_CONTENT_SHARE = 0.5
#: Labelled documents, and lines of each, from which the field's weights are learned.
SAMPLE_DOCUMENTS = 1024
SAMPLE_LINES = 128
N_FEATURES = 8
_CAPITALS = bytes(range(0x41, 0x5B))
_DIGITS = b"0123456789"
_MARKS = b"!?=_{}[]()/\\"


def line_features(text: str | None) -> np.ndarray:
    """A row for each line with a word: constant, then shares and flags from 0 to 1."""
    rows, seen = [], set()
    for line in (text or "").encode("utf-8", "replace").split(b"\n"):
        words = line.split()
        if not words:
            continue
        n = len(line)
        rows.append((
            1.0,
            min(1.0, 5 * (n - len(line.translate(None, SYMBOLS))) / n),
            (n - len(line.translate(None, _CAPITALS))) / n,
            (n - len(line.translate(None, _DIGITS))) / n,
            min(1.0, 5 * (n - len(line.translate(None, _MARKS))) / n),
            float(len(words) < 4),
            float(line in seen),
            1 - len(set(words)) / len(words),
        ))
        seen.add(line)
    return np.array(rows, np.float32).reshape(-1, N_FEATURES)


def _padded(docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Features by line, document and feature, and the number of lines of each document."""
    sizes = np.array([len(d) for d in docs], np.int64)
    out = np.zeros((max(1, sizes.max(initial=0)), len(docs), N_FEATURES), np.float32)
    for i, d in enumerate(docs):
        out[: len(d), i] = d
    return out, sizes


class LineField:
    """Weights of a two-label chain: ``emit`` favours content by a line's features, and
    ``stay`` favours the label of the line before."""

    def __init__(self, emit: np.ndarray, stay: float):
        self.emit, self.stay = emit, stay

    @classmethod
    def fit(cls, docs: list[np.ndarray], content: np.ndarray, steps: int = 150, rate: float = 2.0) -> LineField:
        """Maximise the likelihood of labels that are alike within each document.

        Gradients are observed minus expected features, from the forward-backward recursion.
        """
        x, sizes = _padded(docs)
        real = np.arange(len(x))[:, None] < sizes
        joined = real[1:]
        model, n = cls(np.zeros(N_FEATURES), 0.0), max(1, int(real.sum()))
        for _ in range(steps):
            score = x @ model.emit
            up = np.zeros_like(score)  # log-odds of content from the lines before, and after
            down = np.zeros_like(score)
            for i in range(1, len(x)):
                up[i] = np.where(joined[i - 1], model._pass(up[i - 1] + score[i - 1]), 0)
            for i in range(len(x) - 2, -1, -1):
                down[i] = np.where(joined[i], model._pass(down[i + 1] + score[i + 1]), 0)
            chance = 1 / (1 + np.exp(-np.clip(score + up + down, -50, 50)))
            left, right = (score + up)[:-1], (score + down)[1:]
            same = np.logaddexp(left + right, 0) + model.stay
            agree = np.exp(same - np.logaddexp(same, np.logaddexp(left, right)))
            step = np.einsum("ld,ldf->f", (content[None, :] - chance) * real, x) / n
            model.emit = model.emit + rate * step - 1e-3 * model.emit
            model.stay = min(3.0, model.stay + rate * float(((1 - agree) * joined).sum()) / n)
        return model

    def _pass(self, odds: np.ndarray) -> np.ndarray:
        return np.logaddexp(odds + self.stay, 0) - np.logaddexp(odds, self.stay)

    def label(self, docs: list[np.ndarray]) -> list[np.ndarray]:
        """The most likely labels of each document's lines; True is content, also in a tie."""
        out: list[np.ndarray] = [np.zeros(0, bool)] * len(docs)
        order = np.argsort([len(d) for d in docs], kind="stable")
        for some in np.array_split(order, max(1, len(order) // 64)):  # of like length, to pad little
            x, sizes = _padded([docs[i] for i in some])
            score = x @ self.emit
            ahead = np.zeros(score.shape[1])  # how far the best path to content leads
            from_content = np.zeros((2, *score.shape), bool)
            for i in range(len(x)):
                if i:
                    from_content[0, i] = ahead > self.stay
                    from_content[1, i] = ahead >= -self.stay
                    ahead = np.maximum(ahead + self.stay, 0) - np.maximum(ahead, self.stay)
                ahead = ahead + score[i]
                final = sizes == i + 1
                if final.any():
                    for d in np.flatnonzero(final):
                        labels = np.zeros(i + 1, bool)
                        labels[i] = ahead[d] >= 0
                        for j in range(i, 0, -1):
                            labels[j - 1] = from_content[int(labels[j]), j, d]
                        out[some[d]] = labels
        return out


def fit_field(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> LineField:
    """Learn from up to ``SAMPLE_DOCUMENTS`` texts that ``labels`` marks 1 (content) or 0 (boilerplate).

    The sample is the labelled texts whose keys have the smallest hashes, so it does not
    depend on their order. It is drawn from keys alone; only the texts drawn are moved.
    Without labels every line counts as content.
    """
    usable = docs.where(F.col(text_col).isNotNull())
    drawn = (
        labels.where(F.col(label_col).isNotNull())
        .select(key, label_col)
        .join(usable.select(key).distinct(), key, "left_semi")
        .distinct()
        .orderBy(F.xxhash64(key), label_col)
        .limit(SAMPLE_DOCUMENTS)
    )
    sample = usable.select(key, text_col).join(F.broadcast(drawn), key)
    sample = sample.orderBy(F.xxhash64(text_col, label_col)).limit(SAMPLE_DOCUMENTS)

    def make():
        return lambda texts: [[line_features(t)[:SAMPLE_LINES].tobytes() for t in texts]]

    rows = with_results(sample, [text_col], [label_col], [T.StructField("lines", T.BinaryType())], make).collect()
    rows.sort(key=lambda r: (r[0], bytes(r.lines)))
    if not rows:
        return LineField(np.eye(1, N_FEATURES)[0], 0.0)
    docs = [np.frombuffer(r.lines, np.float32).reshape(-1, N_FEATURES) for r in rows]
    return LineField.fit(docs, np.array([float(r[0]) for r in rows]))


def repeated_words(texts: list[list[bytes]], window: int = WINDOW_WORDS) -> np.ndarray:
    """For each text the number of words in windows found twice or more within it."""
    sizes = np.array([len(t) for t in texts], np.int64)
    words = np.array([hash(w) for t in texts for w in t], np.int64).view(np.uint64)
    text = np.repeat(np.arange(len(texts)), sizes)
    counts = np.zeros(len(texts), np.int64)
    n = len(words) - window + 1
    if n <= 0:
        return counts
    mixed = np.zeros(n, np.uint64)
    for i in range(window):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + words[i : i + n]
    mixed ^= text[:n].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    inside = np.flatnonzero(text[:n] == text[window - 1 :])
    _, which, times = np.unique(mixed[inside], return_inverse=True, return_counts=True)
    twice = inside[times[which] > 1]
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, twice, 1)
    np.add.at(cover, twice + window, -1)
    return np.bincount(text[np.cumsum(cover)[:-1] > 0], minlength=len(texts))


def judge_texts(docs: DataFrame, field: LineField, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add word, symbol and repetition counts, ``base_failed``, ``content_share`` and ``kept``.

    ``content_share`` is the part of the characters in lines labelled content. A NULL text
    has no words and fails the base rules.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    fields = [T.StructField(n, T.LongType()) for n in names] + [
        T.StructField("base_failed", T.BooleanType()),
        T.StructField("content_share", T.DoubleType()),
        T.StructField("kept", T.BooleanType()),
    ]

    def make():
        def compute(texts):
            data = [(t or "").encode("utf-8", "replace") for t in texts]
            words = [d.split() for d in data]
            repeats = repeated_words(words)
            labels = field.label([line_features(t) for t in texts])
            columns = [[] for _ in fields]
            for text, own, found, again, content in zip(texts, data, words, repeats.tolist(), labels):
                lines = [line for line in own.split(b"\n") if line.split()]
                sizes = np.array([len(line) for line in lines], np.int64)
                share = float(sizes[content].sum() / sizes.sum()) if len(lines) else 0.0
                failed = len(found) < LEAST_WORDS or 100 * again > MOST_REPEATED_PERCENT * len(found)
                row = (
                    len(found), len(text or "") - (len(own) - sum(map(len, found))), len(own) - len(own.translate(None, SYMBOLS)),
                    len(lines) - len(set(lines)), again, failed, share, not failed and share >= LEAST_CONTENT_SHARE,
                )
                for column, value in zip(columns, row):
                    column.append(value)
            return columns

        return compute

    return with_results(docs, [text_col], docs.columns if keep is None else keep, fields, make)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document, learned from the labelled ones."""
    docs = documents(spark, data_dir)
    field = fit_field(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return judge_texts(docs, field, keep=["doc_id"])
