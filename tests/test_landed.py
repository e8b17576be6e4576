"""Table health reports on hand-made rows."""

import datetime as dt

import pytest

import brute
from biotally.operators import landed
from biotally.sources.tables import MESSAGE_SCHEMA, OCCURRENCE_SCHEMA, read_occurrences

T0 = dt.datetime(2026, 3, 14, 23, 50, 0)


def test_missing_windows_across_days(spark):
    minutes = [0, 2, 8, 12, 60 * 24 + 4]  # gaps inside a day and across midnight
    rows = [("gbif", T0 + dt.timedelta(minutes=m), "plantae", "a") for m in minutes]
    rows += [("obis", T0, "fungi", None), (None, T0 + dt.timedelta(minutes=6), "fungi", "b")]
    got = landed.missing_windows(spark.createDataFrame(rows, OCCURRENCE_SCHEMA)).collect()
    present = {T0 + dt.timedelta(minutes=m) for m in minutes}
    want = {T0 + dt.timedelta(minutes=m) for m in range(0, 60 * 24 + 4, 2)} - present
    assert {r["window_start"] for r in got if r["source"] == "gbif"} == want
    assert all(r["source"] == "gbif" for r in got)
    assert all(r["window_end"] - r["window_start"] == dt.timedelta(minutes=2) for r in got)


def test_busiest_windows_ties_by_time(spark):
    rows = [("gbif", T0 + dt.timedelta(minutes=2 * i), "plantae", "a") for i in range(12)]
    rows += [(None, T0 + dt.timedelta(minutes=8), "fungi", None), ("obis", None, "fungi", "x")]
    got = landed.busiest_windows(spark.createDataFrame(rows, OCCURRENCE_SCHEMA)).collect()
    assert [r["rank"] for r in got] == list(range(1, 11))
    assert got[0]["window_start"] == T0 + dt.timedelta(minutes=8) and got[0]["records"] == 2
    assert [r["window_start"] for r in got[1:]] == sorted(r["window_start"] for r in got[1:])


def test_missing_windows_over_a_very_long_gap(spark):
    """One wrong timestamp, centuries before the others, gives its whole gap."""
    rows = spark.sql("select 'gbif' source, timestamp(t) timestamp, '' kingdom, '' scientific_name from values "
                     "('1826-01-01 00:00:00'), ('2026-01-01 00:00:00'), ('2026-01-01 00:06:00') as x(t)")
    gaps = landed.missing_windows(rows)
    between = spark.sql("select (unix_seconds(timestamp'2026-01-01') - unix_seconds(timestamp'1826-01-01')) div 120").first()[0]
    assert gaps.count() == between - 1 + 2


def repaired(occ, messages, before=dt.datetime(2026, 3, 15), topics=("obis", "idigbio", "gbif")):
    """Row by row: windows before ``before`` for which messages are held come from these messages."""
    def window(source, timestamp):
        return source, (timestamp - dt.datetime(2000, 1, 1)) // dt.timedelta(minutes=2)

    held = [m for m in messages if m["topic"] in topics and m["timestamp"] and m["timestamp"] < before]
    windows = {window(m["topic"], m["timestamp"]) for m in held}
    kept = [r for r in occ if not (r[0] in topics and r[1] and r[1] < before and window(r[0], r[1]) in windows)]
    anew = [(m["topic"], m["timestamp"], *brute.tolerant(m["value"])) for m in held]
    return sorted([*kept, *(r for r in anew if r[2] or r[3])], key=repr)


@pytest.mark.parametrize("source", ["made-up", "sf0.001", "odd"])
def test_rows_extracted_anew(spark, data_dir, source):
    if source == "made-up":
        cut = dt.datetime(2026, 3, 15)
        times = [cut - dt.timedelta(seconds=s) for s in (1, 119, 120, 121, 500, 0, -60)]
        occ = spark.createDataFrame([(s, t, "fungi", "old") for t in [*times, None] for s in ("obis", "gbif", "other", None)], OCCURRENCE_SCHEMA)
        messages = spark.createDataFrame(  # records made up for the test
            [(topic, 0, i, times[at], 0, None, value) for i, (topic, at, value) in enumerate([
                ("obis", 0, b'{"species": "new"}'), ("obis", 0, b'{"species": "new"}'), ("obis", 4, b"no record"), ("other", 2, b'{"species": "x"}'),
                ("idigbio", 2, b'{"kingdom": "plantae"}'), ("gbif", 5, b'{"species": "late"}'), ("gbif", 6, None)])], MESSAGE_SCHEMA)
    else:
        occ = read_occurrences(spark, str(data_dir / source / "occurrences.parquet"))
        messages = spark.read.parquet(str(data_dir / source / "messages.parquet"))
    once = landed.extracted_anew(occ, messages)
    got = sorted(map(tuple, once.collect()), key=repr)
    assert got == repaired([tuple(r) for r in occ.collect()], messages.collect())
    assert sorted(map(tuple, landed.extracted_anew(once, messages).collect()), key=repr) == got
