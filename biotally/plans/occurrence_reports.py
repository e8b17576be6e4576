"""Batch report jobs over the landed occurrence table.

Each job is a function of ``(spark, root)``: ``root`` is the folder holding
the input tables (``<root>/occurrences.parquet`` and friends). Jobs that
publish report files write them under ``out`` (by default a fresh folder in
the session's checkpoint root) and return the report as a DataFrame. Labels
are UTC.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from biotally import config
from biotally.operators import aggregate as agg
from biotally.operators import landed, taxa
from biotally.operators.windows import label_windows
from biotally.session import use_utc, work_dir
from biotally.sinks.files import stored, write_per_source, write_report
from biotally.sinks.landed_table import LANDED, backfill, landing_time, read_landed
from biotally.sources.tables import read_occurrences, read_table, table_path


def occurrences(spark: SparkSession, root: str) -> DataFrame:
    """The landed occurrence table (UTC session, four columns)."""
    use_utc(spark)
    return read_occurrences(spark, table_path(root, "occurrences"))


def source_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records per 2-minute window and source (null source its own group)."""
    return label_windows(agg.source_counts(occurrences(spark, root)))


def kingdom_counts(spark: SparkSession, root: str) -> DataFrame:
    """Plant, animal and fungus rows per 2-minute window, across sources."""
    return label_windows(agg.kingdom_counts(occurrences(spark, root)))


def species_counts_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct names per 2-minute window, across sources."""
    return label_windows(agg.species_counts_approx(occurrences(spark, root)))


def species_counts_exact(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct names per 2-minute window and source."""
    return label_windows(agg.species_counts_exact(occurrences(spark, root)))


def approx_species_per_source(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct names per 2-minute window and known source."""
    occ = occurrences(spark, root).where(F.col("source").isNotNull())
    return label_windows(agg.species_counts_approx(occ, by=["source"]))


def approx_species_overall(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct names per source over the whole table."""
    return landed.species_overall(occurrences(spark, root))


SUMMARY_ORDER = ("window_start", "source", "_window_time")


def labeled_summary(summary: DataFrame, fmt: str = config.CLOCK_LABEL) -> DataFrame:
    """Label a summary's windows, keeping the window time in ``_window_time``
    so equal labels of different days sort by time."""
    return label_windows(summary.withColumn("_window_time", F.col("window_start")), fmt)


def publish_summary(labeled: DataFrame, out: str, sources: Iterable[str], header_per_source: bool = True) -> None:
    """Write the whole report as one headed CSV under ``out/report`` and one
    CSV per provider under ``out/per_source``."""
    write_report(labeled, f"{out}/report", order_by=SUMMARY_ORDER, drop=["_window_time"])
    write_per_source(labeled, f"{out}/per_source", sources, order_by=SUMMARY_ORDER,
                     header=header_per_source, drop=["_window_time"])


def per_source_summary(spark: SparkSession, root: str, out: str | None = None,
                       sources: Iterable[str] = config.PROVIDERS) -> DataFrame:
    """The flagship report job.

    Per 2-minute window and source: plant, animal and fungus rows, exact
    distinct names, and all rows; labels ``HH:mm``; ordered by label, then
    source. Writes the report as one headed CSV, replacing the previous one,
    and one headed CSV per provider (header only when it has no rows).
    Fails when the occurrence table is missing.
    """
    labeled = stored(labeled_summary(agg.per_source_summary(occurrences(spark, root))), "window-report")
    publish_summary(labeled, out or work_dir(spark, "per_source_summary"), sources)
    return labeled.orderBy(*SUMMARY_ORDER).drop("_window_time")


def per_source_counts_report(spark: SparkSession, root: str, out: str | None = None,
                             sources: Iterable[str] = config.PROVIDERS) -> DataFrame:
    """Dated per-provider report: kingdom counts and exact distinct names per
    window and source, ordered by window, then source. Writes one headed CSV
    and one header-less CSV per provider in the same order."""
    labeled = stored(labeled_summary(agg.per_source_counts(occurrences(spark, root)), config.DATED_LABEL), "window-report")
    publish_summary(labeled, out or work_dir(spark, "per_source_counts"), sources, header_per_source=False)
    return labeled.orderBy(*SUMMARY_ORDER).drop("_window_time")


def window_reports_v1(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """First-generation report job: records per window and source, kingdom
    rows per window, and approximate distinct names per window, each written
    as one headed CSV in its own folder (replacing that report only).

    The occurrence table is scanned once: one aggregation per (window,
    source) keeps the counts and a mergeable HLL sketch of the names; the
    three reports are derived from that small result.

    Returns the three reports in one long table
    ``(report, window_start, window_end, source, measure, value)``.
    """
    out = out or work_dir(spark, "window_reports")
    base = stored(agg.window_source_sketches(occurrences(spark, root)), "window-report")
    sources = label_windows(base.select("window_start", "window_end", "source", "record_count"))
    kingdoms = label_windows(base.groupBy("window_start", "window_end").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("plant_count", "animal_count", "fungi_count")]))
    species = label_windows(agg.merged_species(base))
    for name, report in (("source_counts", sources), ("kingdom_counts", kingdoms), ("species_counts", species)):
        write_report(report, f"{out}/{name}")
    null_source = F.lit(None).cast("string")
    long_sources = sources.select(F.lit("source_counts").alias("report"), "window_start", "window_end", "source",
                                  F.lit("record_count").alias("measure"), F.col("record_count").alias("value"))
    long_kingdoms = kingdoms.select(
        F.lit("kingdom_counts").alias("report"), "window_start", "window_end", null_source.alias("source"),
        F.expr("stack(3, 'plant_count', plant_count, 'animal_count', animal_count, 'fungi_count', fungi_count)"
               " as (measure, value)"))
    long_species = species.select(F.lit("species_counts").alias("report"), "window_start", "window_end",
                                  null_source.alias("source"), F.lit("species").alias("measure"),
                                  F.col("species").alias("value"))
    return long_sources.unionByName(long_kingdoms).unionByName(long_species)


def split_summary_by_source(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The per-source summary split into one headed CSV per *active*
    registered provider (header only when it has no rows), numbered in the
    summary's order."""
    registry = read_table(spark, root, "source_registry")
    active = [r[0] for r in registry.where(F.col("active")).select("source").collect()]  # registry: small, bounded
    labeled = labeled_summary(agg.per_source_summary(occurrences(spark, root)))
    labeled = stored(labeled.where(F.col("source").isin(active)), "window-report")
    write_per_source(labeled, out or work_dir(spark, "split_summary"), active, order_by=SUMMARY_ORDER,
                     drop=["_window_time"])
    numbered = number_in_label_order(labeled)
    return numbered.select(F.col("source").alias("file_source"), "row_no",
                           *[c for c in agg.SUMMARY_COLUMNS if c != "source"])


def number_in_label_order(labeled: DataFrame) -> DataFrame:
    """Add ``row_no``: each source's rows numbered from 1 in report order
    (label, then window time), without putting a source's rows in one task.

    Rows are ranked inside (source, label) groups, which hold one row per day
    with that clock time; each group's offset is the row count of the
    source's earlier labels, from a small table of one row per source and
    label."""
    per_label = labeled.groupBy("source", "window_start").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("source").orderBy("window_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_label.select("source", "window_start",
                               F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    rank = F.row_number().over(Window.partitionBy("source", "window_start").orderBy("_window_time"))
    return (labeled.join(offsets, ["source", "window_start"])
            .withColumn("row_no", (F.col("offset") + rank).cast("int")).drop("offset"))


def arrival_rates(spark: SparkSession, root: str) -> DataFrame:
    """Records per second per window and source."""
    return label_windows(landed.arrival_rates(occurrences(spark, root)))


def busiest_windows(spark: SparkSession, root: str) -> DataFrame:
    """The ten windows with the most rows."""
    return label_windows(landed.busiest_windows(occurrences(spark, root)))


def missing_windows(spark: SparkSession, root: str) -> DataFrame:
    """Windows without rows of a provider inside its active span."""
    return landed.missing_windows(occurrences(spark, root))


def cross_source_species(spark: SparkSession, root: str) -> DataFrame:
    """Distinct names per window, and those reported by several providers."""
    return label_windows(landed.cross_source_species(occurrences(spark, root)))


def landed_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct rows and exact repeats per source."""
    return landed.landed_repeats(occurrences(spark, root))


def kingdom_value_census(spark: SparkSession, root: str) -> DataFrame:
    """Rows per source and stored kingdom value, and whether reports count it."""
    return landed.kingdom_value_census(occurrences(spark, root))


def landed_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Names stored in several spellings that cleaning would merge."""
    return landed.name_variants(occurrences(spark, root))


def renormalize_landed(spark: SparkSession, root: str) -> DataFrame:
    """Backfill a copy of the landed table with the current cleaning rule and
    return what its readers see afterwards; the given table stays as it is."""
    copy = work_dir(spark, "renormalize_landed") + "/occurrences"
    occurrences(spark, root).withColumn(LANDED, landing_time()).write.partitionBy(LANDED).parquet(copy)
    renormalize_table(spark, copy)
    return read_landed(spark, copy)


def renormalize_table(spark: SparkSession, path: str) -> int:
    """Backfill: re-clean the table that the ingest lands at ``path``, which
    may go on meanwhile; returns the number of the table's new version."""
    return backfill(spark, path, landed.renormalize)


def first_seen_species(spark: SparkSession, root: str) -> DataFrame:
    """Names seen for the first time, per window."""
    return label_windows(landed.first_seen_species(occurrences(spark, root)))


def complete_kingdoms(spark: SparkSession, root: str) -> DataFrame:
    """All landed rows; missing kingdoms come from other rows of the same name."""
    return taxa.complete_kingdoms(occurrences(spark, root))


def species_richness(spark: SparkSession, root: str) -> DataFrame:
    """Diversity of each provider's records and of all, with an estimate of the species still missing."""
    return taxa.species_richness(occurrences(spark, root))


def misspelled_species(spark: SparkSession, root: str) -> DataFrame:
    """Species names that are probably misspellings of a more frequent one."""
    return taxa.misspelled_species(occurrences(spark, root))


def restore_lost_names(spark: SparkSession, root: str) -> DataFrame:
    """Repair a copy of the landed table from the messages that the topics still hold, in one commit, and return what its
    readers see afterwards: names that the first-generation extraction lost are back. The given table stays as it is."""
    copy = work_dir(spark, "restore_lost_names") + "/occurrences"
    occurrences(spark, root).withColumn(LANDED, landing_time()).write.partitionBy(LANDED).parquet(copy)
    messages = read_table(spark, root, "messages")
    backfill(spark, copy, lambda rows: landed.extracted_anew(rows, messages))
    return read_landed(spark, copy)


def species_register(spark: SparkSession, root: str) -> DataFrame:
    """All species landed so far, with names merged across authors, spellings
    and Unicode forms."""
    return taxa.species_register(occurrences(spark, root))
