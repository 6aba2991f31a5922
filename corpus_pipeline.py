"""Prepare a document table for training: five stages, each on all that the last one kept.

Documents in no known language go, one document of each group of near copies stays,
documents that hold benchmark passages go, secrets are masked, and what is left is
packed into training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.llm.decontaminate import without_benchmark
from assayer.llm.language import fit_languages, identify_languages
from assayer.llm.packing import TOKENIZER_FILE, pack, tokenized_pieces
from assayer.llm.secrets import redact_secrets
from assayer.llm.simhash import near_duplicates
from assayer.llm.texts import documents
from assayer.session import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents close enough to a language learned from the labelled ones."""
    whole = docs.select(F.struct("*").alias("row"), "text")
    found = identify_languages(whole, fit_languages(docs), keep=["row"])
    return found.where(~F.col("rejected")).select("row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group; rows without an id stay."""
    groups = near_duplicates(docs)
    first = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where(F.col("doc_id").isNull())).select(docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    return without_benchmark(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a marker."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each piece of each document and its place in the training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack(tokenized_pieces(docs, tokenizer, ["doc_id"]))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_documents),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is stored and read again."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
