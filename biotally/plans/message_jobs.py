"""Jobs over provider messages: ingest, extraction checks, topic health.

Each job is a function of ``(spark, root)`` with ``root`` the folder holding
``messages.parquet`` (landed topic records of the topic reader's layout).
Streaming jobs read it as a file stream, land their output under a fresh
folder of the session's checkpoint root, and return what they landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biotally import config
from biotally.operators import messages as msg
from biotally.operators import aggregate as agg
from biotally.plans.occurrence_reports import SUMMARY_ORDER, labeled_summary, publish_summary
from biotally.session import use_utc, work_dir
from biotally.sinks.files import stored
from biotally.sinks.landed_table import read_landed
from biotally.sources.tables import MAX_FILES, read_messages, read_table, table_path
from biotally.streaming.ingest import ingest


def _messages(spark: SparkSession, root: str, partitions: int | None = None) -> DataFrame:
    """The messages table, in as many partitions as its scan gives or in
    ``partitions``: worth its shuffle where one file holds few row groups."""
    use_utc(spark)
    messages = read_table(spark, root, "messages")
    return messages.repartition(partitions) if partitions else messages


def subscribed_messages(spark: SparkSession, root: str) -> DataFrame:
    """Provider-topic messages decoded to source, publish time and JSON text."""
    return msg.subscribed_messages(_messages(spark, root))


def strict_fields(spark: SparkSession, root: str, partitions: int | None = None) -> DataFrame:
    """First-generation kingdom and name of every subscribed message."""
    return msg.strict_fields(_messages(spark, root, partitions))


def tolerant_fields(spark: SparkSession, root: str, partitions: int | None = None) -> DataFrame:
    """Current kingdom and name of every subscribed message."""
    return msg.tolerant_fields(_messages(spark, root, partitions))


def extraction_drift(spark: SparkSession, root: str, partitions: int | None = None) -> DataFrame:
    """How far the two extraction generations disagree, per provider."""
    return msg.extraction_drift(spark, _messages(spark, root, partitions))


def invalid_payloads(spark: SparkSession, root: str, partitions: int | None = None) -> DataFrame:
    """Subscribed messages whose value cannot yield a field, with the reason."""
    return msg.invalid_payloads(_messages(spark, root, partitions))


def payload_key_census(spark: SparkSession, root: str, partitions: int | None = None) -> DataFrame:
    """Key spellings per provider, top level and under ``data``."""
    return msg.payload_key_census(_messages(spark, root, partitions))


def replayed_messages(spark: SparkSession, root: str) -> DataFrame:
    """Byte-identical replays per provider topic."""
    return msg.replayed_messages(_messages(spark, root))


def late_message_census(spark: SparkSession, root: str) -> DataFrame:
    """Late publish times per topic partition."""
    return msg.late_message_census(_messages(spark, root))


def run_ingest(spark: SparkSession, messages_path: str, out: str, mode: str = "tolerant",
               max_files_per_trigger: int = MAX_FILES, partitions: int | None = None) -> str:
    """Run the continuous ingest over everything available at
    ``messages_path`` (``trigger(availableNow)``) into ``out/occurrences``
    with its checkpoint in ``out/checkpoint``; returns the table path.
    Running it again on the same ``out`` resumes from the checkpoint."""
    stream = read_messages(spark, path=messages_path, stream=True, max_files_per_trigger=max_files_per_trigger)
    stream = stream.repartition(partitions) if partitions else stream
    table = f"{out}/occurrences"
    query = ingest(stream, table, f"{out}/checkpoint", mode=mode, available_now=True)
    query.awaitTermination()
    return table


def ingest_tolerant(spark: SparkSession, root: str, partitions: int | None = None) -> DataFrame:
    """Continuous current-generation ingest; returns the landed rows."""
    use_utc(spark)
    table = run_ingest(spark, table_path(root, "messages"), work_dir(spark, "ingest_tolerant"), "tolerant",
                       partitions=partitions)
    return read_landed(spark, table)


def ingest_strict(spark: SparkSession, root: str, partitions: int | None = None) -> DataFrame:
    """Continuous first-generation ingest; returns the landed rows."""
    use_utc(spark)
    table = run_ingest(spark, table_path(root, "messages"), work_dir(spark, "ingest_strict"), "strict",
                       partitions=partitions)
    return read_landed(spark, table)


def messages_to_summary(spark: SparkSession, root: str, partitions: int | None = None) -> DataFrame:
    """End to end: land the messages with the tolerant ingest, then publish the
    per-source window summary of the landed table as CSV."""
    use_utc(spark)
    out = work_dir(spark, "messages_to_summary")
    table = run_ingest(spark, table_path(root, "messages"), out, "tolerant", partitions=partitions)
    labeled = stored(labeled_summary(agg.per_source_summary(read_landed(spark, table))), "window-report")
    publish_summary(labeled, f"{out}/summary", config.PROVIDERS)
    return labeled.orderBy(*SUMMARY_ORDER).drop("_window_time")


def registry_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per registered provider: active flag, topic messages, landed records
    and API fetches. Each big table is reduced to one count per key before it
    meets the registry."""
    registry = read_table(spark, root, "source_registry").select("source", "topic", "active")
    messages = read_table(spark, root, "messages").groupBy("topic").agg(F.count(F.lit(1)).alias("messages"))
    records = (read_table(spark, root, "occurrences").groupBy("source")
               .agg(F.count(F.lit(1)).alias("records")))
    fetches = read_table(spark, root, "api_pages").groupBy("source").agg(F.count(F.lit(1)).alias("fetches"))
    joined = (registry.join(messages, "topic", "left")
              .join(records, "source", "left")
              .join(fetches, "source", "left"))
    return joined.select("source", "active", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                               for c in ("messages", "records", "fetches")])


def darwin_core_table(spark: SparkSession, root: str, partitions: int | None = None) -> DataFrame:
    """All delivered records as a stored table with typed columns."""
    return stored(msg.darwin_core_table(_messages(spark, root, partitions)), "darwin-core")


def occurrence_map(spark: SparkSession, root: str, partitions: int | None = None) -> DataFrame:
    """Plants, animals, fungi and species per 5-degree cell of the map."""
    return msg.occurrence_map(_messages(spark, root, partitions))
