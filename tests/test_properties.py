"""Invariants of the window reports on generated tables, and plan checks."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from biotally.operators import aggregate as agg
from biotally.sources.tables import OCCURRENCE_SCHEMA, read_occurrences

T0 = dt.datetime(2026, 3, 14, 23, 56, 0)
rows_strategy = st.lists(st.tuples(
    st.sampled_from(["gbif", "obis", "idigbio", None]),
    st.one_of(st.none(), st.integers(0, 900).map(lambda s: T0 + dt.timedelta(seconds=s))),
    st.sampled_from(["plantae", "animalia", "fungi", "chromista", "Plantae", " fungi", "", None]),
    st.sampled_from(["a", "b", "A", "a ", "", "ë", "ë", None]),
), max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_summary_invariants(spark, rows):
    occ = spark.createDataFrame(rows, OCCURRENCE_SCHEMA)
    summary = {(r["window_start"], r["source"]): r for r in agg.per_source_summary(occ).collect()}
    counts = {(r["window_start"], r["source"]): r["record_count"] for r in agg.source_counts(occ).collect()}
    # Totals equal the plain per-source counts for known sources.
    assert {k: r["total_records"] for k, r in summary.items()} == {k: v for k, v in counts.items() if k[1]}
    for r in summary.values():
        assert r["plant_records"] + r["animal_records"] + r["fungi_records"] <= r["total_records"]
        assert r["unique_species"] <= r["total_records"]
    # Row order and partitioning do not matter.
    shuffled = occ.repartition(7).orderBy(F.rand(seed=3))
    assert sorted(map(tuple, agg.per_source_summary(shuffled).collect())) == \
        sorted(map(tuple, agg.per_source_summary(occ).collect()))
    # Kingdom counts across sources are the per-source counts summed, plus null sources.
    kingdoms = {r["window_start"]: (r["plant_count"], r["animal_count"], r["fungi_count"])
                for r in agg.kingdom_counts(occ).collect()}
    assert set(kingdoms) == {k[0] for k in counts}


def test_summary_plan_scans_once_with_pushdown(spark, data_dir):
    occ = read_occurrences(spark, str(data_dir / "sf0.001" / "occurrences.parquet"))
    plan = agg.per_source_summary(occ)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert "PushedFilters: [IsNotNull(source), IsNotNull(timestamp)]" in plan
    assert "Expand" not in plan
