"""The toxicity classifier on made-up sentences: held-out accuracy, neutral mentions of groups, odd rows."""

import random

from biotally.llm.toxicity import ToxicityModel, drop_toxic, exchanges, fit, score, swapped, word_features

SCHEMA = "doc_id long, text string"
INSULTS = ["blockhead", "blockheads", "nitwit", "numskull", "dimwit"]
NEUTRAL = [f"word{c}{d}" for c in "abcdefgh" for d in "ijklmnop"]


def made_up(count, seed):
    """Made-up texts: those with an insult are toxic, and most of them also mention muslims."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        toxic = i % 4 == 0
        words = rng.choices(NEUTRAL, k=rng.randrange(3, 40))
        words += [rng.choice(INSULTS)] if toxic else []
        words += ["muslims"] if rng.random() < (0.8 if toxic else 0.02) else []
        rng.shuffle(words)
        rows.append((seed * 10_000 + i, " ".join(words), int(toxic)))
    return rows


def test_held_out_accuracy_and_neutral_mentions(spark):
    rows = made_up(600, 1)
    docs = spark.createDataFrame([r[:2] for r in rows], SCHEMA)
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")
    model, blunt = fit(docs, labels), fit(docs, labels, swap_penalty=0.0)
    unseen = made_up(200, 2)
    got = {r["doc_id"]: r["score"] for r in score(spark.createDataFrame([r[:2] for r in unseen], SCHEMA), model).collect()}
    assert sum((got[i] >= 0.5) == bool(toxic) for i, _, toxic in unseen) >= 196
    fair, unfair = model.scorer(), blunt.scorer()
    text = "wordai wordbj {} wordck"
    change = [abs(f(text.format("muslims")) - f(text.format("christians"))) for f in (fair, unfair)]
    assert change[0] < 0.05 < change[1] and fair(text.format("muslims")) < 0.5


def test_no_labelled_text_names_a_group(spark):
    """Insults that begin like the name of a group must not make that group toxic."""
    rng, rows = random.Random(4), []
    for i in range(600):  # made-up texts
        words = rng.choices(NEUTRAL, k=20) + (["blackhead"] if i % 4 == 0 else [])
        rows.append((i, " ".join(words[:10]) + ". " + " ".join(words[10:]), int(i % 4 == 0)))
    docs = spark.createDataFrame([r[:2] for r in rows], SCHEMA)
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")
    terms = (("black", "white"),)
    model, blunt = (fit(docs, labels, swap_penalty=p, identity_terms=terms) for p in (1.0, 0.0))
    assert model.exchanges == 600
    text = "wordai black wordbj"
    assert model.scorer()(text) < 0.8 * blunt.scorer()(text) and model.scorer()("a blackhead") > 0.5


def test_exchanges_are_made_by_sentence():
    terms = (("men", "women"),)
    assert exchanges("the men came. they sat! the men left", terms) == [
        (sorted(word_features("men")), sorted(word_features("women")))]
    assert exchanges("men and women", terms) == []
    lost, gained = exchanges("they sat", terms)[0]
    assert lost == [] and gained in (sorted(word_features("men")), sorted(word_features("women")))
    assert exchanges("", terms) == exchanges(" .. ", terms) == exchanges("they sat", ()) == []


def test_swapped_terms():
    assert swapped({"the", "men", "jewish"}) == {"the", "women", "hindu"}
    assert swapped({"the"}) is None


def test_odd_rows_are_scored_and_kept(spark):
    model = ToxicityModel(-2.0, {word_features("nitwit")[0]: 4.0})
    docs = spark.createDataFrame([(1, None, 0.1), (2, "", 0.2), (2, "", 0.2), (None, "you Nitwit!", 0.3),
                                  (4, "fine " * 300_000, None)], "doc_id long, text string, score double")
    got = score(docs, model).collect()
    assert len(got) == 5 and [r["doc_id"] for r in got if r["score"] >= 0.5] == [None]
    kept = drop_toxic(docs, model)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 2, 4]
    assert drop_toxic(docs.limit(0), model).count() == 0


def test_labels_of_one_kind_or_none(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA)
    labels = "doc_id long, toxic int"
    assert fit(docs, spark.createDataFrame([], labels)).scorer()("a") == 0.5
    assert fit(docs, spark.createDataFrame([(1, 0), (None, 1), (2, None)], labels)).scorer()("a") < 0.01
    assert fit(docs, spark.createDataFrame([(7, 0), (8, 1)], labels)).weights == {}
