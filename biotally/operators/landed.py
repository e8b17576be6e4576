"""Health and sizing reports over the landed occurrence table.

All are single-pass aggregations (partial aggregation before every shuffle);
none collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from biotally import config
from biotally.functions.text import clean_value
from biotally.operators.extract import ingest_frame
from biotally.operators.windows import tumbling_window, window_bounds, window_id, window_start_of


def arrival_rates(occ: DataFrame, duration: str = config.WINDOW, seconds: int = config.WINDOW_SECONDS) -> DataFrame:
    """Records per window and source, and records per second of window."""
    counted = (tumbling_window(occ.where(F.col("source").isNotNull()), duration)
               .groupBy("window", "source").agg(F.count(F.lit(1)).alias("records")))
    return counted.select(*window_bounds(), "source", "records",
                          (F.col("records") / F.lit(float(seconds))).alias("records_per_second"))


def busiest_windows(occ: DataFrame, top: int = 10, duration: str = config.WINDOW) -> DataFrame:
    """The ``top`` windows with the most rows across all sources, ranked most
    first, ties by earlier window. Spark keeps a running top-k per partition
    (``TakeOrderedAndProject``), so only ``top`` rows per task move."""
    counted = tumbling_window(occ, duration).groupBy("window").agg(F.count(F.lit(1)).alias("records"))
    best = counted.orderBy(F.col("records").desc(), F.col("window.start")).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("records").desc(), F.col("window.start"))))  # at most `top` rows
    return ranked.select(F.col("rank").cast("int"), *window_bounds(), "records")


def missing_windows(occ: DataFrame, seconds: int = config.WINDOW_SECONDS, windows_per_block: int = 720) -> DataFrame:
    """Windows without rows of a source between its first and last window.

    Works on the distinct (source, window) pairs: each present window looks at
    the next present one and emits the gap between them, so only missing
    windows are generated and no calendar of all windows is built. "Next" is
    found inside blocks of ``windows_per_block`` windows (a day), and for a
    block's last window from a small table of each block's first window, so no
    task holds a source's whole history.
    """
    present = (occ.where(F.col("source").isNotNull() & F.col("timestamp").isNotNull())
               .select("source", window_id("timestamp", seconds).alias("wid")).distinct()
               .withColumn("block", F.floor(F.col("wid") / F.lit(windows_per_block))))
    firsts = present.groupBy("source", "block").agg(F.min("wid").alias("first"))
    following = firsts.select("source", "block", F.lead("first").over(
        Window.partitionBy("source").orderBy("block")).alias("next_block_first"))  # one row per source and day
    nxt = F.coalesce(F.lead("wid").over(Window.partitionBy("source", "block").orderBy("wid")),
                     F.col("next_block_first"))
    gaps = present.join(following, ["source", "block"]).withColumn("next_wid", nxt) \
        .where(F.col("next_wid") > F.col("wid") + 1)
    # A gap may span centuries if one timestamp is wrong: it is cut into days,
    # and each day into windows on its own.
    first, last, size = F.col("wid") + 1, F.col("next_wid") - 1, F.lit(windows_per_block)
    days = (gaps.select("source", first.alias("first"), last.alias("last"),
                        F.explode(F.sequence(F.floor(first / size), F.floor(last / size))).alias("day"))
            .repartition("source", "day"))
    missing = days.select("source", F.explode(F.sequence(
        F.greatest("first", F.col("day") * size), F.least("last", (F.col("day") + 1) * size - 1))).alias("wid"))
    return missing.select(
        "source",
        window_start_of(F.col("wid"), seconds).alias("window_start"),
        window_start_of(F.col("wid") + 1, seconds).alias("window_end"),
    )


def cross_source_species(occ: DataFrame, duration: str = config.WINDOW) -> DataFrame:
    """Per window: distinct names, and names reported by two or more sources."""
    rows = tumbling_window(occ.where(F.col("source").isNotNull() & F.col("scientific_name").isNotNull()), duration)
    per_name = rows.groupBy("window", "scientific_name").agg(F.count_distinct("source").alias("sources"))
    return (per_name.groupBy("window")
            .agg(F.count(F.lit(1)).alias("species"), F.count_if(F.col("sources") >= 2).alias("shared_species"))
            .select(*window_bounds(), "species", "shared_species"))


def species_overall(occ: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct names per source over the whole table."""
    return (occ.where(F.col("source").isNotNull() & F.col("scientific_name").isNotNull())
            .groupBy("source").agg(F.approx_count_distinct("scientific_name", rsd).alias("species")))


def landed_repeats(occ: DataFrame) -> DataFrame:
    """Per source (null included): rows, distinct rows, and exact repeats."""
    per_row = occ.groupBy("source", "timestamp", "kingdom", "scientific_name").agg(F.count(F.lit(1)).alias("n"))
    return (per_row.groupBy("source")
            .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .withColumn("repeats", F.col("rows") - F.col("distinct_rows")))


def kingdom_value_census(occ: DataFrame, kingdoms: tuple[str, ...] = config.KINGDOMS) -> DataFrame:
    """Rows per source and stored kingdom value, and whether reports count it."""
    return (occ.groupBy("source", "kingdom").agg(F.count(F.lit(1)).alias("records"))
            .withColumn("counted", F.coalesce(F.col("kingdom").isin(*kingdoms), F.lit(False))))


def renormalize(occ: DataFrame) -> DataFrame:
    """Re-clean kingdom and name with the current rule; drop rows left with
    neither. Idempotent: clean rows are unchanged."""
    cleaned = occ.select("source", "timestamp",
                         clean_value("kingdom").alias("kingdom"),
                         clean_value("scientific_name").alias("scientific_name"))
    return cleaned.where(F.col("kingdom").isNotNull() | F.col("scientific_name").isNotNull())


def name_variants(occ: DataFrame) -> DataFrame:
    """Cleaned names stored in two or more exact spellings."""
    named = occ.where(F.col("scientific_name").isNotNull()).select(
        "scientific_name", clean_value("scientific_name").alias("cleaned_name"))
    return (named.where(F.col("cleaned_name").isNotNull())
            .groupBy("cleaned_name")
            .agg(F.count_distinct("scientific_name").alias("variants"), F.count(F.lit(1)).alias("records"))
            .where(F.col("variants") >= 2))


def first_seen_species(occ: DataFrame, duration: str = config.WINDOW) -> DataFrame:
    """Per window: how many names were landed for the first time in the whole
    table (their earliest record falls in the window). A name's first sighting
    is one aggregation keyed by name, so a very common name costs one partial
    row per task."""
    named = occ.where(F.col("timestamp").isNotNull() & F.col("scientific_name").isNotNull())
    first = named.groupBy("scientific_name").agg(F.min("timestamp").alias("first_seen"))
    firsts = tumbling_window(first.withColumnRenamed("first_seen", "timestamp"), duration)
    return (firsts.groupBy("window").agg(F.count(F.lit(1)).alias("new_species"))
            .select(*window_bounds(), "new_species"))


def extracted_anew(occ: DataFrame, messages: DataFrame, before: str = config.FIRST_GENERATION_END,
                   topics: Iterable[str] = config.PROVIDERS) -> DataFrame:
    """The landed rows, where those published before ``before`` come from the current extraction.

    Only windows of a provider for which its topic still holds messages are
    replaced, each as a whole; all other rows stay. Doing it again changes
    nothing.
    """
    topics = list(topics)
    early = F.col("timestamp") < F.lit(before).cast("timestamp")
    held = messages.where(early & F.col("topic").isin(topics))
    windows = held.select(F.col("topic").alias("source"), window_id("timestamp").alias("_window")).distinct()
    columns = ["source", "timestamp", "kingdom", "scientific_name"]
    replaceable = F.coalesce(early & F.col("source").isin(topics), F.lit(False))
    kept = occ.where(replaceable).withColumn("_window", window_id("timestamp")).join(windows, ["source", "_window"], "left_anti")
    return occ.where(~replaceable).select(*columns).union(kept.select(*columns)).union(ingest_frame(held, topics=topics))
