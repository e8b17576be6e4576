"""SentencePiece encoding and decoding against the library itself."""

import os
import random
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from biotally.llm.piece_bpe import Encoder, Pieces, decode_documents, encode_documents

MODEL = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
PARTS = ["a", "e", " ", "  ", "\n", "'s", "é", "ß", "1", "23", "\x00", "\xa0", "漢", "字", "😀", "!", "..", "=", "THE", "ing", " the",
         "▁", "é", "٣", "½", "_", "\t", "\r\n", "<s>", "</s>", "<0x41>", "<unk>", "한국", "²."]


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Pieces(MODEL.read_bytes()))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(MODEL))


def test_equals_the_library(encoder, library):
    rng = random.Random(2)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(25))) for _ in range(5000)]
    texts += ["".join(rng.choices("aeionrstlhd", k=rng.randrange(60))) for _ in range(5000)]
    texts += [" " * n for n in range(100)] + [" " * n + "word" + " " * n for n in range(60)]
    texts += ["a" * 5000, "ab" * 4000 + "c", "-" * 9000, "thereandthenation" * 900, "é 漢 x\n" * 50_000]
    for text in texts:
        ids = np.frombuffer(encoder.encode(text), "<i4").tolist()
        assert ids == library.encode(text)
        assert encoder.pieces.decode(ids) == library.decode(ids)


def test_decoding_any_ids(encoder, library):
    rng = random.Random(4)
    for _ in range(2000):
        ids = [rng.choice([0, 1, 2, 68, 132, 195 + 3, 169 + 3, 29871, 259, 260, rng.randrange(32000)]) for _ in range(rng.randrange(6))]
        if 0 not in ids and not any(3 <= i <= 258 for i in ids):
            assert encoder.pieces.decode(ids) == library.decode(ids)
    assert encoder.pieces.decode([3 + 0xC3, 3 + 0xA9]) == "é" and encoder.pieces.decode([3 + 0xC3]) == "�"


def test_given_documents(spark, data_dir, library):
    docs = spark.read.parquet(str(data_dir / "sf0.01" / "documents.parquet"))
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    got = decode_documents(encode_documents(docs, str(MODEL)), str(MODEL)).collect()
    assert len(got) == len(texts)
    for r in got:
        assert r["ids"] == library.encode(texts[r["doc_id"]]) and r["text"] == library.decode(r["ids"])


def test_odd_rows(spark):
    rows = [(1, None, 1), (2, "", 2), (3, "naïve 😀\n\n text", 3), (3, "naïve 😀\n\n text", 3), (None, " x" * 300_000, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    back = decode_documents(encode_documents(docs, str(MODEL)), str(MODEL)).collect()
    assert sorted(((r["doc_id"], r["text"]) for r in back), key=str) == sorted(((i, t or "") for i, t, _ in rows), key=str)
    assert encode_documents(docs.limit(0), str(MODEL)).count() == 0
