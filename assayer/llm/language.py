"""Language identification by nearest centroid.

A text becomes a normalised TF-IDF vector of its letter trigrams. Each language has
several centroids, found by clustering the vectors of its sample texts; the centroid
with the highest cosine names the language. Texts too far from every centroid are
rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assayer.llm.texts import documents, remainder, with_results

UNKNOWN = "und"
DIMENSIONS = 8192
#: Sample texts per language from which centroids are learned.
SAMPLE_PER_LANGUAGE = 256
CENTROIDS_PER_LANGUAGE = 4
#: A text is rejected below this part of the closeness that 99% of the sample reach.
REJECT_BELOW = 0.1
#: A text with so many different trigrams reaches about 0.7 of the cosine of a long one.
HALFWAY_TRIGRAMS = 100

_LETTERS_ONLY = bytes(
    b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)
)


@dataclass
class LanguageModel:
    """``centroids`` has a unit row for each centroid, ``languages`` its language."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    floor: float


def trigram_counts(texts: list[str | None]) -> np.ndarray:
    """Damped counts of hashed byte trigrams, one row per text; only letters count."""
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    for row, text in enumerate(texts):
        data = (" " + (text or "").lower() + " ").encode("utf-8", "replace").translate(_LETTERS_ONLY)
        a = np.frombuffer(b" ".join(data.split()).join((b" ", b" ")), np.uint8).astype(np.uint32)
        if len(a) < 3:
            continue
        code = (a[:-2] << 16 | a[1:-1] << 8 | a[2:]) * np.uint32(2654435761)
        out[row] = np.log1p(np.bincount(code >> np.uint32(19), minlength=DIMENSIONS))
    return out


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def closeness(cosine: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Cosine relative to what a text with so few different trigrams can reach."""
    different = np.maximum((counts > 0).sum(axis=1), 1)
    return cosine / np.sqrt(different / (different + HALFWAY_TRIGRAMS))


def cluster(rows: np.ndarray, k: int, steps: int = 10) -> np.ndarray:
    """Unit centroids of unit ``rows``: spherical k-means from mutually distant rows."""
    centers = rows[:1]
    while len(centers) < min(k, len(rows)):
        centers = np.vstack([centers, rows[np.argmin((rows @ centers.T).max(axis=1))]])
    for _ in range(steps):
        nearest = (rows @ centers.T).argmax(axis=1)
        centers = _unit(np.stack([
            rows[nearest == i].mean(axis=0) if (nearest == i).any() else centers[i]
            for i in range(len(centers))
        ]))
    return centers


def fit_languages(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "lang",
    per_language: int = SAMPLE_PER_LANGUAGE,
) -> LanguageModel | None:
    """Learn centroids from at most ``per_language`` texts of each label.

    The sample takes the row with the smallest hash from each of ``per_language`` hash
    classes, so it is spread over all rows and does not depend on their order. Rows
    without id, text or label do not take part. Returns None if no row is left.
    """
    key = F.xxhash64(F.col(id_col))
    chosen = (
        labelled.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .groupBy(F.col(label_col).alias("label"), F.pmod(key, F.lit(per_language)).alias("class"))
        .agg(F.min(F.struct(F.xxhash64(key).alias("order"), F.col(id_col).alias("id"))).alias("first"))
        .select("first.id")
        .collect()
    )
    if not chosen:
        return None
    sample = labelled.where(
        F.col(id_col).isin([r.id for r in chosen])
        & F.col(text_col).isNotNull() & F.col(label_col).isNotNull()
    )

    def make():
        return lambda texts: [[v.astype(np.float16).tobytes() for v in trigram_counts(texts)]]

    rows = with_results(
        sample, [text_col], [label_col], [T.StructField("vector", T.BinaryType())], make
    ).collect()
    counts = np.array([np.frombuffer(r.vector, np.float16) for r in rows], np.float32).reshape(-1, DIMENSIONS)
    labels = np.array([str(r[0]) for r in rows])
    order = np.lexsort((counts.sum(axis=1), labels))
    counts, labels = counts[order], labels[order]
    full = counts.any(axis=1)
    counts, labels = counts[full], labels[full]
    if not len(counts):
        return None
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 0.1
    vectors = _unit(counts * idf)
    centroids, languages = [], []
    for label in sorted(set(labels)):
        own = cluster(vectors[labels == label], CENTROIDS_PER_LANGUAGE)
        centroids.append(own)
        languages += [label] * len(own)
    centers = np.vstack(centroids)
    floor = REJECT_BELOW * float(np.quantile(closeness((vectors @ centers.T).max(axis=1), counts), 0.01))
    return LanguageModel(idf, centers, languages, floor)


def identify_languages(
    docs: DataFrame, model: LanguageModel | None, text_col: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected`` to the columns ``keep``.

    A NULL text, or one without a letter, is ``und`` with score 0 and rejected, and so is
    every text if there is no model. A rejected text with letters still names its nearest
    language. Equal scores go to the language first in the alphabet.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        known = shared.value

        def compute(texts):
            lettered = np.array([bool(t) and any(map(str.isalpha, t)) for t in texts], bool)
            if known is None:
                return [[UNKNOWN] * len(texts), [0.0] * len(texts), [True] * len(texts)]
            counts = trigram_counts(texts)
            cosine = _unit(counts * known.idf) @ known.centroids.T
            close = closeness(cosine.max(axis=1), counts)
            best = cosine.argmax(axis=1)
            score = np.where(lettered, np.clip(cosine.max(axis=1), 0, 1), 0).astype(float)
            names = [known.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered)]
            return [names, score, ~lettered | (close < known.floor)]

        return compute

    fields = [
        T.StructField("lang_pred", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("rejected", T.BooleanType()),
    ]
    return with_results(docs, [text_col], docs.columns if keep is None else keep, fields, make)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = documents(spark, data_dir)
    held_out = remainder("doc_id", 5) == 0
    model = fit_languages(docs.where(~held_out))
    found = identify_languages(docs, model, keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
