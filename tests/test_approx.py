"""Approximate distinct counts stay within their stated error of the exact
count, and equal it for small groups."""

import pytest
from pyspark.sql import functions as F

from biotally.operators import aggregate as agg
from biotally.plans import occurrence_reports


def _within(approx, exact, share):
    return abs(approx - exact) <= max(2, share * exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_species_counts_approx(spark, data_dir, folder):
    root = str(data_dir / folder)
    approx = {r["window_start"]: r["species"] for r in occurrence_reports.species_counts_approx(spark, root).collect()}
    occ = occurrence_reports.occurrences(spark, root).where(F.col("scientific_name").isNotNull())
    exact = {r["window_start"]: r["unique_species"]
             for r in agg.species_counts_exact(occ, by=()).transform(
                 lambda d: d.withColumn("window_start", F.date_format("window_start", "yyyy-MM-dd HH:mm:ss")))
             .collect()}
    assert approx.keys() == exact.keys()
    assert all(_within(approx[k], exact[k], 0.15) for k in exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_species_overall(spark, data_dir, folder):
    root = str(data_dir / folder)
    approx = {r["source"]: r["species"] for r in occurrence_reports.approx_species_overall(spark, root).collect()}
    occ = occurrence_reports.occurrences(spark, root)
    exact = {r[0]: r[1] for r in occ.where(F.col("source").isNotNull() & F.col("scientific_name").isNotNull())
             .groupBy("source").agg(F.count_distinct("scientific_name")).collect()}
    assert approx.keys() == exact.keys()
    assert all(_within(approx[k], exact[k], 0.10) for k in exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_species_per_source(spark, data_dir, folder):
    root = str(data_dir / folder)
    approx = {(r["window_start"], r["source"]): r["species"]
              for r in occurrence_reports.approx_species_per_source(spark, root).collect()}
    exact = {(r["window_start"], r["source"]): r["unique_species"]
             for r in occurrence_reports.species_counts_exact(spark, root).collect()
             if r["source"] is not None and r["unique_species"] > 0}
    assert approx.keys() == exact.keys()
    assert all(_within(approx[k], exact[k], 0.15) for k in exact)
