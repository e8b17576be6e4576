"""Jobs over host CPU counter samples (``<root>/cpu_samples.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from biotally.operators import cpu
from biotally.session import use_utc
from biotally.sources.tables import read_table


def _samples(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "cpu_samples")


def cpu_monitor(spark: SparkSession, root: str) -> DataFrame:
    """CPU utilisation per host and sample."""
    return cpu.cpu_utilization(_samples(spark, root))


def cpu_window_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean and peak utilisation per host and 2-minute window."""
    return cpu.cpu_window_profile(_samples(spark, root))


def cpu_counter_resets(spark: SparkSession, root: str) -> DataFrame:
    """Hosts whose counters went backwards."""
    return cpu.counter_resets(_samples(spark, root))
