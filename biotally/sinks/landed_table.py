"""The landed occurrence table, with backfills that work beside a running ingest.

The ingest appends to the table's folder, one partition ``landed=<milliseconds>``
per micro-batch. A backfill leaves those files alone. It writes the cleaned rows
of everything landed so far as a version of its own beside the table, and the
version counts from the moment its marker file exists: a single step. Readers
take the newest version and what landed after it (see
:mod:`biotally.sinks.versions`). Merging the many small files of the ingest is a
backfill that changes no row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biotally.sinks.versions import Version, newest_version, publish_version

COLUMNS = ("source", "timestamp", "kingdom", "scientific_name")
LANDED = "landed"


def landing_time() -> Column:
    """The start of the micro-batch (or query) in milliseconds: equal for all
    its rows, and for a replay of it. Machines that take over a stopped ingest
    need clocks that are not behind by more than the time between batches."""
    return F.unix_millis(F.current_timestamp()).alias(LANDED)


def _current(landed: DataFrame, version: Version) -> DataFrame:
    later = landed.where(F.col(LANDED) > version.upto).select(*COLUMNS)
    if version.folder is None:
        return later
    return landed.sparkSession.read.schema(later.schema).parquet(version.folder).unionByName(later)


def adopt(spark: SparkSession, path: str, rows: DataFrame) -> int:
    """Begin a table, before its ingest starts, with rows that were landed elsewhere; their files stay as they are dealt."""
    return publish_version(spark, path, rows.select(*COLUMNS), newest_version(spark, path), 0, merge=False)


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """All rows of the table: the newest version and what landed after it."""
    version = newest_version(spark, path)
    return _current(spark.read.parquet(path), version)


def backfill(spark: SparkSession, path: str, clean: Callable[[DataFrame], DataFrame]) -> int:
    """Rewrite everything landed so far with ``clean``; returns the version's
    number. Rows that land meanwhile stay as they are, for the next backfill."""
    version = newest_version(spark, path)
    landed = spark.read.parquet(path)  # lists the files once: later batches are not among them
    last = max(version.upto, landed.agg(F.coalesce(F.max(LANDED), F.lit(0))).first()[0])
    return publish_version(spark, path, clean(_current(landed, version)), version, last)


def merge_files(spark: SparkSession, path: str) -> int:
    """Rewrite everything landed so far, unchanged, into few large files."""
    return backfill(spark, path, lambda rows: rows)
