"""The text jobs over the given tables: digests and labels against independent libraries, and the pipeline's stages."""

import base64
import hashlib
import os
import re

import numpy as np
import tiktoken
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from biotally.llm import queries
from biotally.llm.bpe import SPLIT_PATTERN, read_ranks


def test_token_digests(spark, data_dir):
    ranks = read_ranks(f"{os.environ['TOKENIZER_DIR']}/{queries.RANKS_FILE}")
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    root = str(data_dir / "sf0.001")
    texts = {r["doc_id"]: r["text"] or "" for r in queries.table(spark, root, "documents").collect()}
    got = queries.token_digests(spark, root).collect()
    assert len(got) == len(texts)
    for r in got:
        ids = library.encode_ordinary(texts[r["doc_id"]])
        assert (r["n_tokens"], r["ids_sha256"]) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert r["decoded_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest()


def test_piece_digests(spark, data_dir):
    library = SentencePieceProcessor(model_file=f"{os.environ['TOKENIZER_DIR']}/{queries.PIECES_FILE}")
    root = str(data_dir / "sf0.001")
    texts = {r["doc_id"]: r["text"] or "" for r in queries.table(spark, root, "documents").collect()}
    got = queries.piece_digests(spark, root).collect()
    assert len(got) == len(texts)
    for r in got:
        ids = library.encode(texts[r["doc_id"]])
        assert (r["n_tokens"], r["ids_sha256"]) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert r["decoded_sha256"] == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_web_archive(spark, data_dir):
    root = str(data_dir / "sf0.001")
    pages = {r["page_id"]: (r["html"] or "").encode() for r in queries.table(spark, root, "pages").collect()}
    got = {r["page_id"]: r for r in queries.web_archive(spark, root).collect()}
    assert got.keys() == pages.keys()
    for page_id, data in pages.items():
        keeper, r = max(p for p, other in pages.items() if other == data), got[page_id]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r["record_type"], r["refers_to"]) == (("response", None) if keeper == page_id else ("revisit", keeper))


def test_secret_and_license_digests(spark, data_dir):
    root = str(data_dir / "sf0.001")
    texts = {r["doc_id"]: r["text"] or "" for r in queries.table(spark, root, "documents").collect()}
    for r in queries.secret_spans(spark, root).collect():
        fixed = ",".join(s for s in r["spans"].split(",") if s and not s.startswith("entropy"))
        assert r["base_sha256"] == hashlib.sha256(fixed.encode()).hexdigest()
        assert r["n_hex"] == len(re.findall(r"[0-9a-f]{16,}", texts[r["doc_id"]]))
    for r in queries.license_labels(spark, root).collect():
        assert ("apache" in r["base_labels"].split(",")) == bool(re.search(r"(?i)\bapache[^\w]+license\b", texts[r["doc_id"]]))
        assert (r["n_base"] == 0) == (r["first_word"] is None) and 0 <= r["score"] <= 1


def test_pipeline_stages_keep_columns_and_reject(spark, data_dir):
    root = str(data_dir / "sf0.01")
    docs = queries.table(spark, root, "documents")
    labels = {r["doc_id"]: r["toxic"] for r in queries.table(spark, root, "labels").collect()}
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, root), "stage")
        after = docs.count()
        assert 0.5 * before < after <= before
        before = after
        if name != "tokens":
            assert docs.columns == columns
        if name == "toxicity":
            kept = {r["doc_id"] for r in docs.select("doc_id").collect()}
            assert sum(labels.get(i) == 1 for i in kept) <= 0.05 * sum(labels.values())
            assert sum(i in kept for i, toxic in labels.items() if not toxic) >= 0.99 * sum(not x for x in labels.values())
