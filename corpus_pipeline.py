"""Preparation of a training corpus from raw documents, in stages that each work on what the one before kept.

Toxic documents go first, then passages that other documents repeat, near-duplicate documents and documents with benchmark
items; what is left is tokenised. Every stage's result is written to the shared folder and read again, so that a lost
executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biotally.llm import bpe, decontamination, line_dedup, simhash, toxicity
from biotally.llm.queries import RANKS_FILE, table
from biotally.llm.storage import stored


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier fitted to the labelled ones does not call toxic."""
    return toxicity.drop_toxic(docs, toxicity.fit(docs, table(spark, sf_dir, "labels")))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents; passages of several lines stay only in the first that has them."""
    return line_dedup.drop_repeated_passages(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group with fingerprints of three-word shingles within three bits."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark."""
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``(doc_id, n_tokens, token_ids)``: byte-level BPE tokens as little-endian unsigned 32-bit integers."""
    encoded = bpe.encode_documents(docs, f"{os.environ['TOKENIZER_DIR']}/{RANKS_FILE}")
    return encoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_passages),
    ("near-duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
