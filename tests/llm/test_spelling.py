"""Spelling variants against comparing every word with every other."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from biotally.llm import spelling
from biotally.llm.spelling import BitIndex, near_words, spelling_variants


def is_near(a, b):
    """Whether two words differ by exactly one added, missing or replaced letter."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def brute(counts, ratio):
    near = {w: [v for v in counts if is_near(w, v)] for w in counts}
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= ratio * counts[w] else None
    out = []
    for w in counts:
        root = w
        while forms[root]:
            root = forms[root]
        out.append((w, forms[w], root, counts[w], len(near[w]), counts.get(forms[w])))
    return sorted(out)


def words_of(rng, n, letters="abé"):
    return {"".join(rng.choices(letters, k=rng.choice([5, 6, 6, 7, 7, 8, 9, 12]))) for _ in range(n)}


def test_equals_comparing_all_words(spark):
    rng = random.Random(5)
    texts = []
    for word in sorted(words_of(rng, 500)):
        texts += [word.upper() if rng.random() < 0.1 and "é" not in word else word] * rng.choice([1, 4, 5, 9, 26, 130, 700])
    rng.shuffle(texts)
    texts += ["straße-Straßen2straßen ÷÷÷×××"] * 6 + ["q" * 70_000, "q" * 69_999] * 5
    joined = [rng.choice([" ", ", ", "\n", "漢", "1"]).join(texts[i:i + 40]) for i in range(0, len(texts), 40)] + [None, ""]
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in joined for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(joined)], "text string, word int").repartition(3)
    got = spelling_variants(docs).collect()
    assert sorted(map(tuple, got), key=lambda r: r[0]) == brute({w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}, 5)


def test_crowded_buckets_change_nothing(spark):
    rng = random.Random(6)
    counts = {w: rng.randrange(5, 20) for w in words_of(rng, 700) if len(w) >= 6}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    for unit in (4, 30, spelling.BLOCK):
        got = {r["word"]: (r["n_near"], r["best"]) for r in near_words(words, unit=unit).collect()}
        for w in counts:
            near = [v for v in counts if is_near(w, v)]
            assert got[w] == (len(near), min(near, key=lambda v: (-counts[v], v), default=None))


def test_index_of_words_in_any_script():
    words = np.array(["漢字仮名", "漢字仮", "漢字", "abc", "漢x仮名", "字漢仮名"])
    index = BitIndex(words.view(np.uint32).reshape(len(words), -1))
    for query in ["漢字仮名", "漢字仮", "xyz", "ab", "漢字仮名交", "abcde"]:
        _, found = index.near(np.array([query]).view(np.uint32).reshape(1, -1))
        assert sorted(words[found]) == sorted(w for w in words if is_near(str(w), query))


def test_empty_table_and_circles(spark):
    docs = spark.createDataFrame([], "text string")
    assert spelling_variants(docs).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(docs, ratio=1)
