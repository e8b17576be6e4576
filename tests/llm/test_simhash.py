"""SimHash groups against comparing all pairs."""

import random

import numpy as np
import pytest
import xxhash

from biotally.llm.simhash import BUCKET, GrayIndex, bucket_masks, drop_near_duplicates, fingerprint, near_duplicates, near_links
from biotally.llm.components import connected_components


def slow_fingerprint(text, size=3):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\f\r":
        text = text.replace(c, " ")
    words = [w for w in text.split(" ") if w]
    if not words:
        return 0
    parts = [" ".join(words[i:i + size]) for i in range(len(words) - size + 1)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(marks):
    """Smallest key reachable over at most three differing bits, for a dict of key to fingerprint."""
    group = {k: k for k in marks}
    changed = True
    while changed:
        changed = False
        for a in marks:
            for b in marks:
                if (marks[a] ^ marks[b]).bit_count() <= 3 and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def texts():
    rng = random.Random(5)
    words = [f"word{i}" for i in range(300)]
    base = [" ".join(rng.choices(words, k=120)) for _ in range(12)]
    out = [None, "", " \n", "ONE", "one", "One two", "É é é", "x y z", "a b c " * 3000]
    for text in base:
        out += [text, text.upper(), text.replace(" ", "\n")]
        for _ in range(4):
            changed = text.split()
            changed[rng.randrange(len(changed))] = "other"
            out.append(" ".join(changed))
    return out


def test_fingerprint_matches_definition():
    for text in texts():
        got = fingerprint(None if text is None else text.encode()) & (1 << 64) - 1
        assert got == slow_fingerprint(text)


def test_groups_match_all_pairs(spark):
    rows = [(i * 3 + 1, t, "x", i) for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string, mark int")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(docs).collect()}
    assert got == slow_groups({r[0]: slow_fingerprint(r[1]) for r in rows})
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(got.values()))


def test_null_ids_repeated_rows_and_empty_table(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(None, "a b c d"), (5, "a b c d"), (5, "a b c d"), (None, "alone in here")], schema)
    got = sorted(((r["doc_id"], r["component_id"]) for r in near_duplicates(docs).collect()), key=str)
    assert got == [(5, 5), (5, 5), (None, 5), (None, None)]
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0


def crowd(count, seed=3):
    """Distinct fingerprints around a few centres, so that buckets are crowded."""
    rng = random.Random(seed)
    centres = [rng.getrandbits(64) for _ in range(4)]
    marks = set()
    while len(marks) < count:
        mark = rng.choice(centres)
        for bit in rng.sample(range(64), rng.randrange(7)):
            mark ^= 1 << bit
        marks.add(mark)
    return sorted(marks)


def test_index_finds_all_neighbours():
    marks = np.array(crowd(700), dtype=np.uint64)
    index = GrayIndex(marks)
    for mark in marks[::7]:
        want = np.flatnonzero(np.bitwise_count(marks ^ mark) <= 3)
        assert sorted(index.near(mark, 3)) == list(want)


@pytest.mark.parametrize("unit", [20, 4096])
def test_split_buckets_connect_the_same(spark, unit):
    marks = dict(enumerate(crowd(260)))
    rows = [(k, m - (1 << 64) if m >> 63 else m) for k, m in marks.items()]
    links = near_links(spark.createDataFrame(rows, "node long, mark long"), unit=unit)
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert {k: got.get(k, k) for k in marks} == slow_groups(marks)


@pytest.mark.parametrize("n", [0, 2000, 10**4, 10**6, 10**9, 10**12])
def test_near_fingerprints_share_a_bucket(n):
    rng, masks = random.Random(n), bucket_masks(n, 3)
    for _ in range(2000):
        mark = rng.getrandbits(64)
        other = mark
        for bit in rng.sample(range(64), 3):
            other ^= 1 << bit
        assert any(mark & mask == other & mask for mask in masks)
    assert all(n / 2 ** mask.bit_count() <= BUCKET for mask in masks)  # and not far fewer: the index has work to do
    assert n <= BUCKET or all(n / 2 ** mask.bit_count() > BUCKET / 2 for mask in masks)
