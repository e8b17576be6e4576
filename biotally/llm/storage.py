"""Helpers for intermediate tables."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from biotally.sinks.files import stored

__all__ = ["free_name", "stored", "text_of"]


def text_of(value: pa.StringScalar) -> str | None:
    """A text from an Arrow column, with U+FFFD for bytes that are not UTF-8, which Spark's strings may hold."""
    data = value.as_buffer()
    return None if data is None else data.to_pybytes().decode("utf-8", "replace")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or the first of ``name_``, ``name__`` and so on that no column of ``df`` has in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
