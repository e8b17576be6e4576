"""Divergence of sources against a version that counts terms one by one."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from biotally.llm.source_divergence import count_terms, source_divergence

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def brute(rows, min_docs, scale, top):
    texts = [(lang or "", source or "", terms_of(text)) for text, lang, source in rows]
    in_docs, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, terms in texts:
        in_docs[lang].update(set(terms))
        counts[lang, source].update(terms)
    out = []
    for lang in {t[0] for t in texts}:
        kept = [t for t, n in in_docs[lang].items() if n >= min_docs]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + scale * (count[t] + 1) // (total + len(kept)) for t in kept}

        p = {source: shares(counts[lang, source]) for own, source in counts if own == lang}
        whole = shares(sum((counts[lang, source] for source in p), Counter()))
        for s in p:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in p if o != s]
            own = [(-((p[s][t] - whole[t]) ** 2 // whole[t]), t) for t in kept if counts[lang, s][t] and p[s][t] > whole[t]]
            for part, found, limit in (("pair", pairs, None), ("term", own, top)):
                found.sort(key=lambda x: (x[0], x[1].encode()))
                out += [(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(found[:limit], 1)]
    return sorted(out)


def test_equals_counting_one_by_one(spark):
    rng = random.Random(3)
    words = ["a", "Bc", "ÉÀ", "漢字", "abcdefgh", "abcdefghi", "sixteen-letters", "sixteenlettersab", "seventeenlettersx",
             "A" * 16, "a" * 17, "b" * 40, "😀", "x y", "1", "ß", "ﬁ", "of", "the", "the", "the"]
    rows = [(None, "en", "a"), ("", None, None), ("the the THE", "en", None), ("1 2 3", "xx", "lonely"), ("zz " * 70_000 + "b" * 300_000, "de", "b")]
    for _ in range(300):
        text = rng.choice([" ", ", ", "\n"]).join(rng.choices(words, k=rng.randrange(12)))
        rows.append((text, rng.choice(["en", "en", "de", None]), rng.choice(["a", "a", "a", "b", "c", None])))
    rows += rows[:40]
    docs = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "text string, lang string, source string, term int").repartition(5)
    for min_docs, scale, top in ((3, 1_000_000_000, 200), (1, 1000, 4)):
        got = source_divergence(docs, min_docs, scale, top).collect()
        assert sorted(map(tuple, got)) == brute(rows, min_docs, scale, top)


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def test_many_groups():
    texts, groups = [b"word " * 2, b"Word other"] * 3, np.array([70_000, 1, 70_000, 2, 70_001, 1])
    found = [(int(g), t.as_py(), int(n), int(d)) for part in count_terms(texts, groups) for g, t, n, d in zip(*part)]
    assert sorted(found) == [(1, b"other", 2, 2), (1, b"word", 2, 2), (2, b"other", 1, 1), (2, b"word", 1, 1),
                             (70_000, b"word", 4, 2), (70_001, b"word", 2, 1)]
