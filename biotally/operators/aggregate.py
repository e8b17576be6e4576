"""Window reports over the occurrence table.

Every report groups on the tumbling window (and usually the source) in one
aggregation, so Spark combines partial counts map-side before the shuffle. The
exact distinct count is the only distinct aggregate in its aggregation, which
Spark plans without an ``Expand``: a partial aggregate keyed by (window,
source, name) absorbs even a name that holds a large share of all rows.
Windows without rows are absent, never zero-filled.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotally import config
from biotally.operators.extract import require_name, require_source
from biotally.operators.windows import label_windows, tumbling_window, window_bounds


def kingdom_measures(names: Sequence[str] = ("plant_records", "animal_records", "fungi_records"),
                     kingdoms: Sequence[str] = config.KINGDOMS) -> list[Column]:
    """Rows whose kingdom equals each value exactly (case and spaces matter)."""
    return [F.count_if(F.col("kingdom") == F.lit(k)).alias(n) for k, n in zip(kingdoms, names)]


def window_aggregate(df: DataFrame, by: Iterable[str], measures: list[Column],
                     duration: str = config.WINDOW) -> DataFrame:
    """Group rows by tumbling window and ``by``; window bounds as timestamps."""
    grouped = tumbling_window(df, duration).groupBy("window", *by).agg(*measures)
    return grouped.select(*window_bounds(), *[c for c in grouped.columns if c != "window"])


def source_counts(occ: DataFrame, duration: str = config.WINDOW) -> DataFrame:
    """Rows per window and source; a null source is its own group."""
    return window_aggregate(occ, ["source"], [F.count(F.lit(1)).alias("record_count")], duration)


def kingdom_counts(occ: DataFrame, duration: str = config.WINDOW,
                   kingdoms: Sequence[str] = config.KINGDOMS) -> DataFrame:
    """Per window, across sources: plant, animal and fungus rows. Other and
    null kingdoms add to none, but their window still appears with zeros."""
    return window_aggregate(occ, [], kingdom_measures(("plant_count", "animal_count", "fungi_count"), kingdoms),
                            duration)


def species_counts_approx(occ: DataFrame, duration: str = config.WINDOW, rsd: float = 0.02,
                          by: Iterable[str] = ()) -> DataFrame:
    """Approximate distinct names (HyperLogLog++) per window and ``by``, after
    dropping null names, so an all-null window has no row."""
    return window_aggregate(require_name(occ), by,
                            [F.approx_count_distinct("scientific_name", rsd).alias("species")], duration)


def species_counts_exact(occ: DataFrame, duration: str = config.WINDOW, by: Iterable[str] = ("source",)) -> DataFrame:
    """Exact distinct non-null names per window and ``by``; 0 when all null."""
    return window_aggregate(occ, by, [F.count_distinct("scientific_name").alias("unique_species")], duration)


def window_source_sketches(occ: DataFrame, duration: str = config.WINDOW, lg_config_k: int = 12) -> DataFrame:
    """One pass over the table for the first-generation reports: per window
    and source (null its own group), rows, kingdom rows, named rows, and an
    HLL sketch of the names that merges across sources."""
    measures = [F.count(F.lit(1)).alias("record_count"),
                *kingdom_measures(("plant_count", "animal_count", "fungi_count")),
                F.count("scientific_name").alias("named"),
                F.hll_sketch_agg("scientific_name", lg_config_k).alias("names_sketch")]
    return window_aggregate(occ, ["source"], measures, duration)


def merged_species(sketches: DataFrame) -> DataFrame:
    """Approximate distinct names per window across sources, from
    :func:`window_source_sketches`; windows without names have no row."""
    return (sketches.where(F.col("named") > 0).groupBy("window_start", "window_end")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("names_sketch")).alias("species")))


def summary_measures() -> list[Column]:
    return [
        *kingdom_measures(),
        F.count_distinct("scientific_name").alias("unique_species"),
        F.count(F.lit(1)).alias("total_records"),
    ]


SUMMARY_COLUMNS = ("window_start", "window_end", "source", "plant_records", "animal_records",
                   "fungi_records", "unique_species", "total_records")


def per_source_summary(occ: DataFrame, duration: str = config.WINDOW) -> DataFrame:
    """Per window and source: kingdom rows, exact distinct names and all rows,
    in one aggregation. Rows without source or timestamp are left out.
    Window bounds stay timestamps; see :func:`summary_report` for labels."""
    return window_aggregate(require_source(occ), ["source"], summary_measures(), duration)


def per_source_counts(occ: DataFrame, duration: str = config.WINDOW) -> DataFrame:
    """The dated per-provider report: kingdom counts and exact distinct names
    per window and source, without totals."""
    measures = [*kingdom_measures(("plant_count", "animal_count", "fungi_count")),
                F.count_distinct("scientific_name").alias("species_count")]
    return window_aggregate(require_source(occ), ["source"], measures, duration)


def order_report(report: DataFrame, fmt: str, extra: Sequence[str] = ("source",)) -> DataFrame:
    """Label the windows with ``fmt`` and order by the *formatted*
    ``window_start``, then ``extra``; equal labels of different days follow
    window time."""
    labeled = label_windows(report.withColumn("_window_time", F.col("window_start")), fmt)
    return labeled.orderBy("window_start", *extra, "_window_time").drop("_window_time")


def summary_report(occ: DataFrame, duration: str = config.WINDOW, fmt: str = config.CLOCK_LABEL) -> DataFrame:
    """The flagship report: :func:`per_source_summary`, labelled ``HH:mm`` and
    ordered by label, then source."""
    return order_report(per_source_summary(occ, duration), fmt)
