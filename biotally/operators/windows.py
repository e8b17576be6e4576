"""Tumbling time windows and their labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotally import config
from biotally.functions.text import window_label


def tumbling_window(df: DataFrame, duration: str = config.WINDOW, ts: str = "timestamp") -> DataFrame:
    """Add ``window`` (``struct<start, end>``): epoch-aligned ``[start, end)``
    windows. Rows with a null timestamp belong to no window and are dropped."""
    return df.where(F.col(ts).isNotNull()).withColumn("window", F.window(F.col(ts), duration))


def window_bounds() -> list[Column]:
    """``window`` struct flattened to ``window_start``, ``window_end``."""
    return [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")]


def window_id(ts: Column | str, seconds: int = config.WINDOW_SECONDS) -> Column:
    """Epoch window number of a timestamp: ``floor(epoch micros / window)``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(seconds * 1_000_000)).cast("bigint")


def window_start_of(wid: Column, seconds: int = config.WINDOW_SECONDS) -> Column:
    return F.timestamp_micros(wid.cast("bigint") * F.lit(seconds * 1_000_000).cast("bigint"))


def label_windows(df: DataFrame, fmt: str = config.DATED_LABEL) -> DataFrame:
    """Format ``window_start`` and ``window_end`` as text labels."""
    return df.withColumns({
        "window_start": window_label("window_start", fmt),
        "window_end": window_label("window_end", fmt),
    })
