"""Language identification on made-up pages: held-out accuracy, weak texts helped by their host, odd rows."""

import random

from biotally.llm.language_id import TrigramModel, fit, identify, visible_text

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "ach"], "cc": ["eau", "oi", "tre", "que"]}


def words(rng, language, count):
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randrange(1, 4))) for _ in range(count))


def test_held_out_pages_and_host_priors(spark):
    rng = random.Random(3)
    docs = spark.createDataFrame([(words(rng, x, 60), x) for x in SYLLABLES for _ in range(30)], "text string, lang string")
    rows, truth = [], {}
    for i in range(300):
        language = rng.choice(list(SYLLABLES))
        text = words(rng, language, 40) if i % 10 else "12345"
        rows.append((i, f"https://{language}{i % 3}.example.org/x/{i}", f"<html><script>{words(rng, 'aa', 30)}</script><p>{text}</p>"))
        truth[i] = language
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, host int")
    got = {r["page_id"]: r for r in identify(pages, fit(docs)).collect()}
    assert all(got[i]["lang"] == truth[i] and 0 < got[i]["probability"] <= 1 for i in truth)
    assert all(got[i]["text_lang"] is None for i in range(0, 300, 10))


def test_declared_language_decides_between_equal_texts(spark):
    rng = random.Random(4)
    model = fit(spark.createDataFrame([(words(rng, x, 60), x) for x in SYLLABLES for _ in range(30)], "text string, lang string"))
    rows = [(i, None, f'<html lang="{x}"><p>{words(rng, x, 30)}') for i, x in enumerate(list(SYLLABLES) * 20)]
    rows += [(100, None, '<html lang="bb-XY"><p>1'), (101, None, "<html lang=cc>"), (102, None, None), (102, None, None), (None, "", "")]
    got = identify(spark.createDataFrame(rows, "page_id long, url string, html string"), model).collect()
    named = {r["page_id"]: r["lang"] for r in got}
    assert len(got) == 65 and named[100] == "bb" and named[101] == "cc" and named[102] is not None


def test_empty_inputs(spark):
    pages = spark.createDataFrame([(1, "u", "<p>text")], "page_id long, url string, html string")
    assert identify(pages, TrigramModel()).first()["lang"] is None
    none = spark.createDataFrame([], "text string, lang string")
    assert fit(none).languages == [] and identify(pages.limit(0), fit(none)).count() == 0
    assert visible_text("<p>a&amp;b<!-- x --><nav>menu</nav>").split() == ["a&b"]
