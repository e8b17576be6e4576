"""Versions of a table that other jobs append to.

A version is a complete rewrite of what had been appended up to some point. It
lies beside the table and counts from the moment its marker file exists: a
single step. Nothing is moved or deleted, so running readers and writers never
find a file missing; what a newer version covers can be removed by the table's
owner.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from biotally.session import create_marker, matching_paths


class Version(NamedTuple):
    """``upto`` is the last landing time or batch that the version covers."""

    number: int = 0
    upto: int = -1
    folder: str | None = None


def newest_version(spark: SparkSession, path: str) -> Version:
    markers = matching_paths(spark, f"{path.rstrip('/')}.versions/*.done")
    if not markers:
        return Version()
    number, upto, _ = markers[-1].rsplit("/", 1)[1].split("-")
    return Version(int(number), int(upto), markers[-1].removesuffix("done") + "rows")


def publish_version(spark: SparkSession, path: str, rows: DataFrame, after: Version, upto: int,
                    partition_by: Sequence[str] = (), merge: bool = True) -> int:
    """Write ``rows`` as the version after ``after``; returns its number. Of two
    published at once readers take one, and each is complete.

    With ``merge`` Spark deals the rows into files by their size, however many
    files they come from; else each partition of ``rows`` becomes a file."""
    rows = rows.hint("rebalance", *partition_by) if merge else rows
    version = f"{path.rstrip('/')}.versions/{after.number + 1:08d}-{upto}-{uuid.uuid4().hex}"
    rows.write.partitionBy(*partition_by).parquet(f"{version}.rows")
    create_marker(spark, f"{version}.done")
    return after.number + 1
