"""Report jobs write their files: one headed CSV, per-provider files with a
header-only file for a provider without rows; backfills of the landed table."""

import csv
import glob
import os

import pytest
from pyspark.sql import functions as F

from biotally.operators.landed import renormalize
from biotally.plans import occurrence_reports
from biotally.sinks.landed_table import LANDED, landing_time, read_landed
from biotally.sources.tables import read_occurrences


def _csv(folder):
    files = glob.glob(os.path.join(folder, "*.csv"))
    assert len(files) == 1, files
    with open(files[0], newline="") as fh:
        return list(csv.reader(fh))


def test_summary_files(spark, data_dir, scratch):
    report = occurrence_reports.per_source_summary(spark, str(data_dir / "sf0.001"), out=scratch,
                                                   sources=("obis", "idigbio", "gbif", "reefwatch"))
    rows = [[str(v) for v in r] for r in report.collect()]
    whole = _csv(os.path.join(scratch, "report"))
    assert whole[0] == report.columns and whole[1:] == rows
    for source in ("obis", "idigbio", "gbif"):
        part = _csv(os.path.join(scratch, "per_source", f"file_source={source}"))
        assert part[0] == report.columns
        assert part[1:] == [r for r in rows if r[2] == source]
    assert _csv(os.path.join(scratch, "per_source", "file_source=reefwatch")) == [report.columns]


def test_missing_table_fails(spark, scratch):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        occurrence_reports.per_source_summary(spark, os.path.join(scratch, "nowhere"))


def test_window_reports_written(spark, data_dir, scratch):
    rows = occurrence_reports.window_reports_v1(spark, str(data_dir / "odd"), out=scratch)
    counts = {r["report"]: r["n"] for r in rows.groupBy("report").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert _csv(os.path.join(scratch, "source_counts"))[0] == ["window_start", "window_end", "source", "record_count"]
    assert len(_csv(os.path.join(scratch, "source_counts"))) - 1 == counts["source_counts"]
    assert 3 * (len(_csv(os.path.join(scratch, "kingdom_counts"))) - 1) == counts["kingdom_counts"]
    assert len(_csv(os.path.join(scratch, "species_counts"))) - 1 == counts["species_counts"]


def test_backfill_is_idempotent(spark, data_dir, scratch):
    table = os.path.join(scratch, "occurrences")
    rows = read_occurrences(spark, str(data_dir / "odd" / "occurrences.parquet"))
    rows.withColumn(LANDED, landing_time()).write.partitionBy(LANDED).parquet(table)
    want = sorted(map(tuple, renormalize(rows).collect()), key=repr)
    for version in (1, 2):
        assert occurrence_reports.renormalize_table(spark, table) == version
        assert sorted(map(tuple, read_landed(spark, table).collect()), key=repr) == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_window_reports_match_separate_reports(spark, data_dir, scratch, folder):
    root = str(data_dir / folder)
    rows = occurrence_reports.window_reports_v1(spark, root, out=scratch).collect()
    by = {}
    for r in rows:
        by.setdefault(r["report"], {})[(r["window_start"], r["source"], r["measure"])] = r["value"]
    sources = {(r["window_start"], r["source"], "record_count"): r["record_count"]
               for r in occurrence_reports.source_counts(spark, root).collect()}
    assert by["source_counts"] == sources
    kingdoms = {(r["window_start"], None, m): r[m] for r in occurrence_reports.kingdom_counts(spark, root).collect()
                for m in ("plant_count", "animal_count", "fungi_count")}
    assert by["kingdom_counts"] == kingdoms
    exact = {}
    for r in occurrence_reports.occurrences(spark, root).where("timestamp is not null and scientific_name is not null") \
            .selectExpr("date_format(window(timestamp, '2 minutes').start, 'yyyy-MM-dd HH:mm:ss') as w",
                        "scientific_name").distinct().groupBy("w").count().collect():
        exact[(r["w"], None, "species")] = r["count"]
    assert by["species_counts"].keys() == exact.keys()
    assert all(abs(by["species_counts"][k] - v) <= max(2, 0.15 * v) for k, v in exact.items())


def test_per_source_counts_files_have_no_header(spark, data_dir, scratch):
    report = occurrence_reports.per_source_counts_report(spark, str(data_dir / "odd"), out=scratch)
    rows = [[str(v) for v in r] for r in report.collect()]
    assert [r[0] for r in rows] == sorted(r[0] for r in rows)
    assert _csv(os.path.join(scratch, "report")) == [report.columns] + rows
    for source in ("obis", "idigbio", "gbif"):
        part = _csv(os.path.join(scratch, "per_source", f"file_source={source}"))
        assert part == [r for r in rows if r[2] == source]
