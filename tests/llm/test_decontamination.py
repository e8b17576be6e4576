"""Benchmark search against checking every item in every passage."""

import random

from biotally.llm.decontamination import (BenchmarkIndex, drop_contaminated, find_leaks, most_lost, shingles,
                                          split_items, words_of)

ITEMS = "item_id long, question string, answer string"


def made_up():
    """Made-up items, and texts that hold some of them whole, changed a little, or in part."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)] + ["the", "of", "and"] * 60
    items = [(i, " ".join(rng.choices(words, k=rng.randrange(4, 50))), " ".join(rng.choices(words, k=rng.randrange(1, 12))))
             for i in range(120)]
    texts = []
    for i in range(400):
        text = rng.choices(words, k=rng.randrange(300))
        if i % 3:
            _, question, answer = rng.choice(items)
            leak = (question.upper() + "; " + answer).split()
            for _ in range(rng.randrange(4)):
                leak[rng.randrange(len(leak))] = "changed"
            leak = leak[:rng.choice([len(leak), len(leak), 6])]
            at = rng.randrange(len(text) + 1)
            text[at:at] = leak
        texts.append((i, " ".join(text)))
    return items, texts


def slow_leaks(items, text, whole=False):
    longest = max(len(words_of(q)) + len(words_of(a)) for _, q, a in items)
    words, out = words_of(text), set()
    for item, *parts in items:
        for at in range(0, max(1, len(words) - longest), longest):
            passage = words[at:at + 2 * longest]
            have = {n: {tuple(passage[i:i + n]) for i in range(len(passage) - n + 1)} for n in range(1, 6)}
            wanted = [[shingles(words_of(p)) for p in parts], *([[shingles(words_of(" ".join(parts)))]] if whole else [])]
            if any(all(sum(s in have[len(s)] for s in w) >= 0.8 * len(w) for w in way) for way in wanted):
                out.add(item)
    return out


def test_search_misses_nothing(spark):
    items, texts = made_up()
    found = {}
    rows = find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, ITEMS))
    for r in rows.collect():
        found.setdefault(r["doc_id"], set()).add(r["item_id"])
    want = {i: slow_leaks(items, text) for i, text in texts}
    assert {i: found.get(i, set()) for i in want} == want and sum(map(len, want.values())) > 60


def test_items_without_separate_answers_are_found_by_their_whole_text(spark):
    items, texts = made_up()
    texts += [(1000 + i, f"{question} and so on") for i, question, _ in items]  # stop before the last sentence
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    joined = spark.createDataFrame([(i, f"{question}. {answer}") for i, question, answer in items], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in find_leaks(docs, joined).collect()}
    assert found == {(i, item) for i, text in texts for item in slow_leaks(items, text, whole=True)}
    assert len(found) > 20 + sum(len(slow_leaks(items, text)) for _, text in texts)
    assert {r["doc_id"] for r in drop_contaminated(docs, joined).collect()} == {i for i, _ in texts} - {i for i, _ in found}


def test_wand_finds_what_full_scores_give():
    items, texts = made_up()
    index, rng = BenchmarkIndex(items, blocks=10), random.Random(8)
    for _, text in texts[:150]:
        terms = {index.terms[w] for w in words_of(text) if w in index.terms} | set(rng.sample(range(300), 60))
        scores = [sum(w for t in terms for at, w in zip(*index.postings[t][:2]) if at == item) for item in range(len(items))]
        assert sorted(index.search(terms)) == [i for i, s in enumerate(scores) if s >= 1]


def test_most_lost():
    assert most_lost([1.0] * 8) == 0 and most_lost([3.0, 1, 1, 1, 1, 1, 1, 1, 1, 2.0]) == 3
    assert most_lost([1.0] * 10 + [9.0] + [1.0] * 23) == 9 + 1  # six missing shingles free two words within


def test_odd_rows(spark):
    item = "which bird sings at night in june. the nightingale"
    items = spark.createDataFrame([(1, item), (1, item), (2, None), (3, ""), (4, "too short"), (None, item)],
                                  "item_id long, text string")
    split = split_items(items)
    assert ("which bird sings at night in june.", "the nightingale") in {tuple(r)[1:] for r in split.collect()}
    docs = spark.createDataFrame([(1, None, 1), (2, "", 2), (3, "So: WHICH bird sings at night\n in June? The nightingale", 3),
                                  (None, "too short", 4), (5, "word " * 200_000 + item, 5), (5, "which bird sings", 6)],
                                 "doc_id long, text string, item_id int")
    assert sorted((r["doc_id"], r["item_id"]) for r in find_leaks(docs, split).collect()) == [(3, 1), (5, 1)]
    kept = drop_contaminated(docs, split)
    assert kept.columns == docs.columns and sorted(r["item_id"] for r in kept.collect()) == [1, 2, 4, 6]
    assert find_leaks(docs, split.limit(0)).count() == 0 and drop_contaminated(docs, split.limit(0)).count() == 6
