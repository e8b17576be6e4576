"""Continuous ingest: provider messages to the landed occurrence table.

Stateless Structured Streaming: subscribe, decode, extract, drop unidentified
records, and append each micro-batch to Parquet. The file sink's commit log
and the checkpoint make a restart resume exactly where the last committed
micro-batch ended, so rows are neither lost nor repeated.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from biotally import config
from biotally.operators.extract import ingest_frame
from biotally.sinks.landed_table import LANDED, landing_time


def write_occurrences(stream: DataFrame, path: str, checkpoint: str, available_now: bool = False,
                      processing_time: str | None = None, query_name: str | None = None,
                      partition_by_day: bool = False) -> StreamingQuery:
    """Append every micro-batch of ``stream`` to the Parquet table at ``path``,
    as a partition of its own (see :mod:`biotally.sinks.landed_table`).

    With ``partition_by_day`` the table is partitioned by the UTC day of the
    publish time (a ``day`` column), so reports over a time range read only
    the days they need; readers that select the four occurrence columns are
    unaffected."""
    stream = stream.withColumn(LANDED, landing_time())
    if partition_by_day:
        utc_day = F.floor(F.unix_seconds("timestamp") / F.lit(86400)).cast("int")
        stream = stream.withColumn("day", F.date_from_unix_date(utc_day))
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint)
              .partitionBy(*["day"] * partition_by_day, LANDED))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def ingest(messages: DataFrame, path: str, checkpoint: str, mode: str = "tolerant",
           topics: Iterable[str] = config.PROVIDERS, available_now: bool = False,
           processing_time: str | None = None, partition_by_day: bool = False) -> StreamingQuery:
    """Start the ingest job over a message stream; ``mode`` picks the
    extraction generation (``tolerant`` or ``strict``)."""
    return write_occurrences(ingest_frame(messages, mode, topics), path, checkpoint, available_now, processing_time,
                             partition_by_day=partition_by_day)
