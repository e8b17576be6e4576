"""Table sources: the landed occurrence table, message topics, API fetches.

Tables are Parquet, read by path. A table folder may hold a streaming file
sink's ``_spark_metadata`` log; reading the folder's root honours it, so
readers see only committed micro-batches.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biotally import config

OCCURRENCE_SCHEMA = "source string, timestamp timestamp, kingdom string, scientific_name string"
MESSAGE_SCHEMA = ("topic string, partition int, offset bigint, timestamp timestamp, timestamp_type int, "
                  "key binary, value binary")
API_PAGE_SCHEMA = "source string, page int, fetched_at timestamp, status int, body string"
CPU_SAMPLE_SCHEMA = "host string, timestamp timestamp, ticks array<bigint>"
REPORT_FILE_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"
REGISTRY_SCHEMA = ("source string, topic string, records_key string, page_size int, max_pages int, "
                   "restarts_at_end boolean, active boolean, added_at timestamp")
MAX_FILES = 1000  # in a micro-batch of a file stream


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` in folder ``root`` (``<root>/<name>.parquet``)."""
    return root.rstrip("/") + f"/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_occurrences(spark: SparkSession, path: str) -> DataFrame:
    """Batch scan of everything landed so far; a missing path is an error
    (Spark raises ``PATH_NOT_FOUND``)."""
    return spark.read.parquet(path).select("source", "timestamp", "kingdom", "scientific_name")


def read_stream(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int = MAX_FILES) -> DataFrame:
    """A Parquet table folder (or one Parquet file) as a file stream.

    New files are picked up as they land; ``max_files_per_trigger`` bounds a
    micro-batch. Spark streams folders only, so a single file is streamed as
    the one file of that name in its folder.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", str(max_files_per_trigger))
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        return reader.option("pathGlobFilter", os.path.basename(local)).parquet(os.path.dirname(path) or ".")
    return reader.parquet(path)


def read_messages(spark: SparkSession, topics: Iterable[str] = config.PROVIDERS, *, path: str | None = None,
                  bootstrap_servers: str | None = None, starting_offsets: str = "latest",
                  stream: bool = True, max_files_per_trigger: int = MAX_FILES,
                  min_partitions: int | None = None, max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The provider topics as one message stream (or batch).

    With ``bootstrap_servers`` this subscribes to the topics on the message
    brokers (needs Spark's Kafka connector); a first start skips existing
    messages unless ``starting_offsets`` says otherwise; ``min_partitions``
    splits large topic partitions over more tasks and
    ``max_offsets_per_trigger`` bounds a micro-batch. With ``path`` it reads
    landed messages of the same layout from Parquet. Either way, messages of
    other topics are never returned.
    """
    topics = list(topics)
    if bootstrap_servers:
        reader = spark.readStream if stream else spark.read
        reader = (reader.format("kafka")
                  .option("kafka.bootstrap.servers", bootstrap_servers)
                  .option("subscribe", ",".join(topics))
                  .option("startingOffsets", starting_offsets))
        if min_partitions:
            reader = reader.option("minPartitions", str(min_partitions))
        if max_offsets_per_trigger and stream:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        df = reader.load()
    elif path:
        df = (read_stream(spark, path, MESSAGE_SCHEMA, max_files_per_trigger) if stream
              else spark.read.parquet(path))
    else:
        raise ValueError("give bootstrap_servers or path")
    return df.where(F.col("topic").isin(topics))
