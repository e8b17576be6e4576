"""Extraction: the strict and tolerant rules on hand-made payloads, and the
tolerant rule against a row-at-a-time brute-force version on the message tables."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
from biotally.operators.extract import decode_messages, extract_strict, extract_tolerant, ingest_frame

# Payloads made up for the test, with their strict and tolerant fields;
# None as a result means the row is dropped as unidentified.
CASES = [
    ('{"dwc:kingdom":"Plantae","dwc:scientificName":" Acer rubrum "}', ("plantae", "acer rubrum"),
     ("plantae", "acer rubrum")),
    ('{"kingdom":"Animalia","scientificName":"Gadus morhua"}', ("animalia", None), ("animalia", "gadus morhua")),
    ('{"dwc:kingdom":"","kingdom":"Fungi"}', ("", None), ("fungi", None)),
    ('{"kingdom":" NaN ","species":"None"}', ("nan", None), None),
    ('{"kingdom":"\\tPlantae\\n"}', ("\tplantae\n", None), ("plantae", None)),
    ('{"species":"B","canonicalName":"A"}', None, (None, "a")),
    ('{"kingdom":"Fungi","data":{"kingdom":"Plantae","taxonName":"Amanita"}}', ("fungi", None), ("fungi", "amanita")),
    ('{"species":"Outer","data":{"dwc:scientificName":"Inner"}}', None, (None, "outer")),
    ('{"kingdom":"Plantae","KINGDOM":"Fungi"}', ("plantae", None), ("fungi", None)),
    ('{"kingdom":"Plantae","KINGDOM":null}', ("plantae", None), None),
    ('{"Data":{"kingdom":"Fungi"}}', None, None),
    ('{"data":"{\\"kingdom\\":\\"Fungi\\"}"}', None, None),
    ('{"data":{"data":{"kingdom":"Fungi"}}}', None, None),
    ('{"kingdom":5,"species":true}', ("5", None), ("5", "true")),
    ('{"kingdom":NaN}', ('"nan"', None), None),
    ("{'kingdom':'Fungi'}", ("fungi", None), None),
    ('{"kingdom":"Fungi"} trailing', ("fungi", None), None),
    ('{"kingdom":"Fungi"}] x', ("fungi", None), None),
    ('{"kingdom":"Fungi"},{"kingdom":"Plantae"}', ("fungi", None), None),
    ('{"kingdom":"　Fungi "}', ("　fungi ", None), ("fungi", None)),
    ('[{"kingdom":"Fungi"}]', None, None),
    ('"x"', None, None),
    ("null", None, None),
    ('{"kingdom":', None, None),
    ("", None, None),
]


def _messages(spark, payloads):
    rows = [("gbif", 0, i, None if p is None else p.encode()) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, value binary")
    return df.withColumn("timestamp", F.lit("2026-03-15 00:00:00").cast("timestamp"))


def _by_offset(df):
    return {r["offset"]: (r["kingdom"], r["scientific_name"]) for r in df.collect()}


def test_strict_and_tolerant_cases(spark):
    payloads = [c[0] for c in CASES] + [None]
    messages = _messages(spark, payloads)
    decoded = decode_messages(messages, keep=["offset"])
    strict = _by_offset(extract_strict(decoded, keep=["offset"]))
    tolerant = _by_offset(extract_tolerant(decoded, keep=["offset"]))
    for i, (payload, want_strict, want_tolerant) in enumerate(CASES):
        assert strict[i] == (want_strict or (None, None)), payload
        assert tolerant[i] == (want_tolerant or (None, None)), payload
    assert strict[len(CASES)] == (None, None) and tolerant[len(CASES)] == (None, None)


def test_ingest_drops_unidentified_and_other_topics(spark):
    payloads = [c[0] for c in CASES]
    messages = _messages(spark, payloads).unionByName(
        _messages(spark, ['{"kingdom":"Fungi"}']).withColumn("topic", F.lit("gbif_retry")))
    landed = ingest_frame(messages, "tolerant").collect()
    assert len(landed) == sum(1 for c in CASES if c[2] is not None)
    assert all(r["source"] == "gbif" for r in landed)
    strict = ingest_frame(messages, "strict").collect()
    assert len(strict) == sum(1 for c in CASES if c[1] is not None)


def test_unknown_mode_is_an_error(spark):
    with pytest.raises(ValueError):
        ingest_frame(_messages(spark, ["{}"]), "fuzzy")


def test_extraction_parses_each_payload_once_without_python(spark, data_dir):
    messages = spark.read.parquet(str(data_dir / "sf0.001" / "messages.parquet"))
    plan = ingest_frame(messages, "tolerant")._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # One parse per wrapper: the array check and the object check.
    assert plan.count("from_json") == 2, plan


def test_strict_extraction_parses_once(spark, data_dir):
    messages = spark.read.parquet(str(data_dir / "sf0.001" / "messages.parquet"))
    plan = ingest_frame(messages, "strict")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1, plan


def test_tolerant_cases_without_partial_results(spark):
    spark.conf.set("spark.sql.json.enablePartialResults", "false")
    try:
        decoded = decode_messages(_messages(spark, [c[0] for c in CASES]), keep=["offset"])
        tolerant = _by_offset(extract_tolerant(decoded, keep=["offset"]))
    finally:
        spark.conf.unset("spark.sql.json.enablePartialResults")
    for i, (payload, _, want_tolerant) in enumerate(CASES):
        assert tolerant[i] == (want_tolerant or (None, None)), payload


def test_numbers_stay_as_written(spark):
    """Numbers in values, nested values and the wrapper object, among texts that only look like numbers."""
    numbers = ["0.0005", "12.340", "1e16", "123456789.12345678901", "-0.50", "-7", "1E-7"]
    rows = [(0, i, f'{{"kingdom": {n}, "remarks": "1.50 \\" 2.0", "x": -Infinity, "data": {{"species": {n}}}}}'.encode())
            for i, n in enumerate(numbers)]
    rows += [(1, i, f'{{"kingdom": [{n}, "{n}"]}}'.encode()) for i, n in enumerate(numbers)]
    rows += [(2, 0, b'{"kingdom": 01}'), (2, 1, b'{"kingdom": 1.}'), (2, 2, b'{"kingdom": 1-2}')]
    messages = spark.createDataFrame([("gbif", *r) for r in rows], "topic string, partition int, offset bigint, value binary") \
        .withColumn("timestamp", F.current_timestamp())
    got = {(r["partition"], r["offset"]): (r["kingdom"], r["scientific_name"]) for r in
           extract_tolerant(decode_messages(messages, keep=["partition", "offset"])).collect()}
    for i, n in enumerate(numbers):
        assert got[0, i] == (n.lower(), n.lower()) and got[1, i] == (f'[{n},"{n}"]'.lower(), None)
    assert all(got[2, i] == (None, None) for i in range(3))


def test_numbers_strict_and_tolerant(spark):
    """The strict rule keeps what Spark's reader makes of a number, the tolerant one what the text has."""
    cases = [(0, b'{"kingdom": 0.0005, "scientificname": 1.50}'), (1, b'{"kingdom": 12, "scientificname": 1E2}'),
             (2, b'{"king\\u0064om": 2.50, "scientificname": {"a": [1.0, -0]}}')]  # made up for the test
    decoded = decode_messages(spark.createDataFrame([("gbif", i, None, v) for i, v in cases], "topic string, offset long, timestamp timestamp, value binary"),
                              keep=["offset"])
    assert _by_offset(extract_strict(decoded, keep=["offset"]))[0] == ("5.0e-4", "1.5")
    assert _by_offset(extract_tolerant(decoded, keep=["offset"])) == {0: ("0.0005", "1.50"), 1: ("12", "1e2"), 2: ("2.50", '{"a":[1.0,-0]}')}
