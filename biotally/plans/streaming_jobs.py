"""Continuously maintained window reports over the landed occurrence table.

The table is read as a file stream (new files become new micro-batches), the
reports are stored under a fresh folder of the session's checkpoint root
together with the query checkpoint, and each job returns the stored report
after everything available has been processed (``trigger(availableNow)``).
Run with ``processing_time`` instead to keep them running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biotally.operators.aggregate import kingdom_measures
from biotally.session import use_utc, work_dir
from biotally.sources.tables import MAX_FILES, OCCURRENCE_SCHEMA, read_messages, read_stream, table_path
from biotally.streaming.catalog import CATALOG_KEYS, CATALOG_SCHEMA, maintain_catalog
from biotally.streaming.window_state import KeyedResult, SummaryStore, maintain_counts, maintain_summary


def run_summary(spark: SparkSession, occurrences_path: str, out: str, max_files_per_trigger: int = MAX_FILES,
                processing_time: str | None = None) -> SummaryStore:
    """Maintain the per-source window summary of the occurrence table at
    ``occurrences_path`` in ``out``; returns the store. Restarting on the
    same ``out`` resumes from the checkpoint."""
    stream = read_stream(spark, occurrences_path, OCCURRENCE_SCHEMA, max_files_per_trigger)
    store = SummaryStore(spark, f"{out}/store")
    query = maintain_summary(stream, store, f"{out}/checkpoint", available_now=processing_time is None,
                             processing_time=processing_time)
    if processing_time is None:
        query.awaitTermination()
    return store


def streaming_per_source_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-source window summary with exact distinct names, kept current."""
    use_utc(spark)
    return run_summary(spark, table_path(root, "occurrences"), work_dir(spark, "streaming_summary")).read()


def report_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The stored per-source summary, merged batch by batch: each batch
    rewrites only the windows it touches."""
    use_utc(spark)
    return run_summary(spark, table_path(root, "occurrences"), work_dir(spark, "report_upsert")).read()


def streaming_species_counts(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct names per window and source, kept current."""
    summary = streaming_per_source_summary(spark, root)
    return summary.select("window_start", "window_end", "source", "unique_species")


def _counts(spark: SparkSession, root: str, job: str, by: list[str], measures, schema: str) -> DataFrame:
    use_utc(spark)
    out = work_dir(spark, job)
    stream = read_stream(spark, table_path(root, "occurrences"), OCCURRENCE_SCHEMA)
    result = KeyedResult(spark, f"{out}/result", ["window_start", *by], schema)
    query = maintain_counts(stream, by, measures, result, f"{out}/checkpoint", available_now=True)
    query.awaitTermination()
    return result.read()


def streaming_source_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records per window and source (null source its own group), kept
    current by a stateful streaming aggregation."""
    return _counts(spark, root, "streaming_source_counts", ["source"], [F.count(F.lit(1)).alias("record_count")],
                   "window_start timestamp, window_end timestamp, source string, record_count bigint")


def streaming_kingdom_counts(spark: SparkSession, root: str) -> DataFrame:
    """Plant, animal and fungus rows per window, kept current."""
    return _counts(spark, root, "streaming_kingdom_counts", [],
                   kingdom_measures(("plant_count", "animal_count", "fungi_count")),
                   "window_start timestamp, window_end timestamp, plant_count bigint, animal_count bigint, "
                   "fungi_count bigint")


def run_messages_to_summary(spark: SparkSession, messages_path: str, out: str,
                            max_files_per_trigger: int = MAX_FILES) -> SummaryStore:
    """Two chained continuous queries: the tolerant ingest lands messages in
    ``out/ingest/occurrences`` (a checkpointed file sink), and the summary
    query streams that landed table, through its commit log, into the store
    under ``out/summary``. Each resumes from its own checkpoint."""
    from biotally.plans.message_jobs import run_ingest

    landed = run_ingest(spark, messages_path, f"{out}/ingest", "tolerant", max_files_per_trigger)
    return run_summary(spark, landed, f"{out}/summary", max_files_per_trigger)


def streaming_messages_to_summary(spark: SparkSession, root: str) -> DataFrame:
    """Messages to the per-source window summary, continuously: ingest and
    summary run as two streams connected by the landed table."""
    use_utc(spark)
    return run_messages_to_summary(spark, table_path(root, "messages"), work_dir(spark, "messages_summary")).read()


def run_catalog(spark: SparkSession, messages_path: str, out: str, max_files_per_trigger: int = MAX_FILES) -> KeyedResult:
    """Bring the record catalog in ``out`` up to date with the messages at
    ``messages_path``; running it again on the same ``out`` resumes."""
    catalog = KeyedResult(spark, f"{out}/catalog", CATALOG_KEYS, CATALOG_SCHEMA)
    messages = read_messages(spark, path=messages_path, max_files_per_trigger=max_files_per_trigger)
    maintain_catalog(messages, catalog, f"{out}/checkpoint", available_now=True).awaitTermination()
    return catalog


def record_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every provider record ever delivered, in its latest version, kept
    current by a stateful stream of the messages."""
    use_utc(spark)
    return run_catalog(spark, table_path(root, "messages"), work_dir(spark, "record_catalog")).read()
