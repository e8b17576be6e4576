"""File sinks: headed CSV reports, per-provider report files, topic files.

Reports are small (one row per window and provider), so each is written as a
single file by one task at the very end; the aggregation before it stays
fully parallel.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotally.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder below ``spark.checkpoint.dir`` and read back.

    The result survives lost executors, holds no cache and has no lineage
    beyond its files. Rows and column types are unchanged.
    """
    path = work_dir(df.sparkSession, name) + "/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_report(df: DataFrame, path: str, order_by: Sequence[Column | str] = (), header: bool = True,
                 drop: Sequence[str] = ()) -> None:
    """Replace the report at ``path`` with one CSV file, rows in ``order_by``
    order; helper columns in ``drop`` are removed after sorting. Only this
    report's folder is replaced."""
    one = df.repartition(1)
    if order_by:
        one = one.sortWithinPartitions(*order_by)
    one.drop(*drop).write.mode("overwrite").option("header", header).csv(path)


def write_per_source(df: DataFrame, path: str, sources: Iterable[str], order_by: Sequence[Column | str] = (),
                     header: bool = True, drop: Sequence[str] = ()) -> None:
    """One CSV per listed source under ``path/file_source=<source>/``, rows in
    ``order_by`` order. A listed source without rows gets a file with only
    the header (or an empty file without header)."""
    sources = list(sources)
    subset = df.where(F.col("source").isin(sources)).withColumn("file_source", F.col("source"))
    (subset.repartition("file_source")
     .sortWithinPartitions("file_source", *order_by)
     .drop(*drop)
     .write.mode("overwrite").partitionBy("file_source").option("header", header).csv(path))
    present = {r[0] for r in subset.select("file_source").distinct().collect()}  # at most len(sources) rows
    empty = subset.drop("file_source", *drop).limit(0)
    for source in sources:
        if source not in present:
            empty.coalesce(1).write.mode("overwrite").option("header", header).csv(f"{path}/file_source={source}")


def publish_records(records: DataFrame, record_col: str = "record", topic_col: str = "source", *,
                    bootstrap_servers: str | None = None, path: str | None = None) -> None:
    """Publish each record as a keyless UTF-8 JSON message to the topic named
    by ``topic_col``: to the message brokers when ``bootstrap_servers`` is
    given (Spark's Kafka connector), else as topic-partitioned Parquet files
    of the same layout under ``path``."""
    messages = records.select(
        F.col(topic_col).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col(record_col), "UTF-8").alias("value"),
    )
    if bootstrap_servers:
        messages.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save()
    elif path:
        messages.write.mode("append").partitionBy("topic").parquet(path)
    else:
        raise ValueError("give bootstrap_servers or path")
