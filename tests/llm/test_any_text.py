"""Every operator on texts reads the same odd rows: bytes that are no UTF-8, null, empty and very long texts, repeated rows."""

import os

import pytest

from biotally.llm import (bpe, decontamination, language_id, licenses, line_dedup, piece_bpe, secrets, simhash, source_divergence,
                          spelling, toxicity)

FOLDER = os.environ["TOKENIZER_DIR"]
ROWS = [(1, None), (2, b""), (3, b"caf\xe9 au lait \xff\xfe password=abcdefghijkl1234 \xf0\x9f"), (4, b"\xc3"), (5, b"plain words in a text"),
        (5, b"plain words in a text"), (6, b"long " * 200_000), (7, b"x" * 1_000_000), (None, b"no id \x80")]  # made up for the test


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en", "a", f"http://example.org/{i}") for i, text in ROWS]
    return (spark.createDataFrame(rows, "doc_id long, text binary, lang string, source string, url string")
            .selectExpr("doc_id", "cast(text as string) text", "lang", "source", "url"))


def test_rows_stay(spark, docs):
    labels = spark.createDataFrame([(i, i % 2) for i in range(1, 8)], "doc_id long, toxic int")
    pages = docs.selectExpr("doc_id page_id", "url", "text html")
    results = {
        "tokens": bpe.encode_documents(docs, f"{FOLDER}/byte_bpe_50k.tiktoken"), "pieces": piece_bpe.encode_documents(docs, f"{FOLDER}/piece_bpe_32k.model"),
        "secrets": secrets.scan(docs), "licences": licenses.scan(docs), "fingerprints": simhash.near_duplicates(docs),
        "toxicity": toxicity.score(docs, toxicity.fit(docs, labels)), "languages": language_id.identify(pages, language_id.fit(docs)),
        "lines": line_dedup.drop_repeated_passages(docs)}
    assert {name: df.count() for name, df in results.items()} == dict.fromkeys(results, len(ROWS))


def test_other_results(spark, docs):
    items = spark.createDataFrame([(1, "plain words in a text"), (2, None)], "item_id long, text string")
    assert {r["doc_id"] for r in decontamination.find_leaks(docs, items).collect()} == {5}
    assert spelling.spelling_variants(docs).count() == 0
    assert {r["item"] for r in source_divergence.source_divergence(docs, min_docs=2).collect()} <= {"plain", "words", "in", "a", "text"}
