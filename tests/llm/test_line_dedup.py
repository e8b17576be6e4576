"""Line de-duplication against planted passages and a plain statement of what may go."""

import random

from biotally.llm.line_dedup import drop_repeated_passages

SCHEMA = "doc_id long, text string"


def sentence(rng, words):
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(words))


def passage(rng, at_least=51):
    lines = []
    while sum(len(x.split()) for x in lines) < at_least:
        lines.append(sentence(rng, rng.randrange(1, 25)))
    return lines


def corpus(seed):
    """Made-up documents: ten passages, each in several of them, between lines of their own."""
    rng = random.Random(seed)
    passages = [passage(rng) for _ in range(10)]
    docs = []
    for i in range(60):
        own = [sentence(rng, rng.randrange(1, 20)) for _ in range(rng.randrange(2, 9))]
        used = rng.sample(range(10), rng.randrange(3))
        at, lines = sorted(rng.randrange(len(own) + 1) for _ in used), []
        for k in range(len(own) + 1):
            for u, a in zip(used, at):
                lines += passages[u] if a == k else []
            lines += own[k:k + 1]
        docs.append((100 + i, "\n".join(lines), used, own))
    return passages, docs


def test_planted_passages_go_from_all_but_the_first(spark):
    left = total = 0
    for seed in range(3):
        passages, docs = corpus(seed)
        result = {r["doc_id"]: r["text"] for r in drop_repeated_passages(
            spark.createDataFrame([d[:2] for d in docs], SCHEMA)).collect()}
        first = {u: min(d[0] for d in docs if u in d[2]) for d in docs for u in d[2]}
        for doc_id, text, used, own in docs:
            lines = result[doc_id].split("\n")
            assert [x for x in lines if x in own] == own
            for u in used:
                if first[u] == doc_id:
                    assert "\n".join(passages[u]) in result[doc_id]
                else:
                    total += len(passages[u])
                    left += sum(x in lines for x in passages[u])
                    assert "\n".join(passages[u]) not in result[doc_id]
            if not used:
                assert result[doc_id] == text
    assert left <= 0.03 * total


def test_short_repeats_copies_and_odd_rows(spark):
    rng = random.Random(9)
    short, long = [sentence(rng, 6), sentence(rng, 7)], "\n".join(passage(rng, 80))
    own = [sentence(rng, 12) for _ in range(4)]
    rows = [(1, "\n".join([own[0], *short])), (2, "\n".join([own[1], *short])), (3, long), (4, long), (4, long),
            (5, None), (6, ""), (7, "\n\n"), (8, "\n\n"), (None, long), (9, "x " * 200_000), (10, own[2] + "\n" + long)]
    docs = spark.createDataFrame([(i, t, "a") for i, t in rows], "doc_id long, text string, runs string")
    result = drop_repeated_passages(docs)
    assert result.columns == docs.columns
    want = [(i, "" if i == 4 else own[2] if i == 10 else t) for i, t in rows]
    assert sorted(((r[0], r[1]) for r in result.collect()), key=str) == sorted(want, key=str)
    assert drop_repeated_passages(docs.limit(0)).count() == 0


def test_no_python_in_the_plan(spark):
    plan = drop_repeated_passages(spark.createDataFrame([(1, "a\nb")], SCHEMA))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
