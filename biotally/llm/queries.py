"""The text jobs over a folder of tables: ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``.

Each job takes the session and the folder that holds ``<table>.parquet``, reads whole tables and whole texts, and returns
its result as a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biotally.llm import (bpe, decontamination, embedding_dedup, language_id, licenses, line_dedup, piece_bpe, secrets, simhash,
                          source_divergence, toxicity, warc)
from biotally.session import work_dir

RANKS_FILE = "byte_bpe_50k.tiktoken"
PIECES_FILE = "piece_bpe_32k.model"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def web_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages as WARC records and read the archives back: size, digest and record type of every page."""
    archives = warc.write_archives(table(spark, root, "pages"), work_dir(spark, "warc"))
    return warc.read_archives(spark, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every page, from its text, markup, address and host."""
    return language_id.identify(table(spark, root, "pages"), language_id.fit(table(spark, root, "documents")))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain benchmark items, a row for each document and item."""
    return decontamination.find_leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))


def token_digests(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and SHA-256 of every document's BPE tokens, and SHA-256 of what they decode to."""
    ranks = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{RANKS_FILE}"
    decoded = bpe.decode_documents(bpe.encode_documents(table(spark, root, "documents"), ranks), ranks)
    return decoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts by kind, all spans, and a digest of those found by fixed patterns."""
    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    fixed = F.filter("spans", lambda s: s["kind"] != "entropy")
    return secrets.scan(table(spark, root, "documents")).select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(joined(fixed), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"), count("entropy"))


def without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """All documents, without the passages that an earlier document has too."""
    return line_dedup.drop_repeated_passages(table(spark, root, "documents"))


def vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Links and near-duplicate group of every embedding, at a cosine of 0.9."""
    return embedding_dedup.near_duplicates(table(spark, root, "embeddings"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them; the last fifth is held out."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scores = toxicity.score(docs, toxicity.fit(docs, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def text_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document: three-word shingles, three bits."""
    found = simhash.near_duplicates(table(spark, root, "documents"), shingle_words=3, max_distance=3)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """Licences that every document names or whose notice it carries."""
    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    named, places = F.transform("phrases", lambda p: p["label"]), F.transform("phrases", lambda p: p["word"])
    best = F.coalesce(F.array_max(F.map_values("notices")), F.lit(0.0))
    return licenses.scan(table(spark, root, "documents")).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"), joined(named).alias("base_labels"),
        joined(F.concat(named, F.map_keys("notices"))).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.least(F.lit(1.0), best)).alias("score"))


def source_differences(spark: SparkSession, root: str) -> DataFrame:
    """How far the words of each source are from those of others of its language, and its 200 most characteristic words."""
    return source_divergence.source_divergence(table(spark, root, "documents"))


def piece_digests(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and SHA-256 of every document's SentencePiece tokens, and SHA-256 of what they decode to."""
    model = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{PIECES_FILE}"
    decoded = piece_bpe.decode_documents(piece_bpe.encode_documents(table(spark, root, "documents"), model), model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
