"""Licence phrases against a plain search, notices in changed surroundings, odd rows."""

import random
import re

from biotally.llm.licenses import NOTICES, PHRASES, LicenseIndex, count_words, scan, words_of


def slow_phrases(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    out = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
           if words[i:i + len(phrase.split())] == phrase.split()]
    return len(words), sorted(out)


def test_phrases_match_a_plain_search():
    rng, index = random.Random(6), LicenseIndex()
    parts = ["MIT", "mit", "License", "license", "apache", "General", "public", "é", "ÉMIT", "x1", ",", "\n", "_", "-", "\x7f", "the"]
    for _ in range(5000):
        text = " ".join(rng.choices(parts, k=rng.randrange(14))).replace(" _ ", "_")
        assert index.find(text.encode())[:2] == slow_phrases(text)


def test_notices_are_found_and_others_are_not():
    index = LicenseIndex()
    for label, notice, _ in NOTICES:
        text = "# Some words of a file.\n# " + notice.replace(" ", "\n# ").upper() + ". More of it " * 50
        assert label in index.find(text.encode())[2]
    words = " ".join(notice for _, notice, _ in NOTICES).split()
    random.Random(1).shuffle(words)
    assert index.find(" ".join(words).encode())[2] == {}
    assert index.find(b"Licensed under the Apache Tomcat, Version 2.0")[2] == {}


def test_notices_are_found_in_long_prose_and_beside_each_other():
    index, rng = LicenseIndex(), random.Random(5)
    common = sorted({w for _, notice, _ in NOTICES for w in re.findall("[a-z]+", notice)} | {"bird", "river", "night"})
    for label, notice, _ in NOTICES:
        before, after = (" ".join(rng.choices(common, k=3000)) for _ in range(2))
        assert index.find(f"{before}. {notice}. {after}".encode())[2].get(label, 0) > 0.999
    together = "\n\n".join(notice for _, notice, _ in NOTICES)
    assert index.find(together.encode())[2].keys() == {label for label, _, _ in NOTICES}


def test_one_other_word_outside_the_key_phrases_changes_no_label():
    index = LicenseIndex()
    for label, notice, keys in NOTICES:
        words = [w.decode() for w in words_of(notice.encode())]
        keyed = [w.decode() for key in keys for w in words_of(key.encode())]
        for at in (i for i, word in enumerate(words) if word not in keyed):
            changed = " ".join([*words[:at], "heron", *words[at + 1:]])
            assert label in index.find(changed.encode())[2], changed


def test_headers_of_files():
    index = LicenseIndex()
    header = """/* frob.c -- makes frobs
 * This file is part of Frob.
 *
 * Frob is free software; you can redistribute it and/or modify it under the terms
 * of the GNU {} as published by the Free Software
 * Foundation; either version {} of the License, or (at your option) any later version.
 */ int main() {{}}"""
    for name, version, label in (("General Public License", "2", "gpl-2.0"), ("General Public License", "3", "gpl-3.0"),
                                 ("Lesser General Public License", "2.1", "lgpl-2.1"),
                                 ("Affero General Public License", "3", "agpl-3.0")):
        assert index.find(header.format(name, version).encode())[2].keys() == {label}
    text = "This work is licensed under the Creative Commons Attribution 3.0 Unported License. To view a copy, write to us."
    assert index.find(text.encode())[2].keys() == {"cc-by-3.0"}


def test_rarity_of_words_follows_from_all_texts(spark):
    docs = spark.createDataFrame([("the license",), ("The licence the",), (None,), ("warranty",)], "text string")
    counts = count_words(docs.repartition(3))
    assert (counts.texts, counts.having) == (4, {b"the": 2, b"license": 1, b"warranty": 1})
    assert counts.idf(b"the") < counts.idf(b"license") < counts.idf(b"mozilla")


def test_creative_commons_short_forms():
    index = LicenseIndex()
    for text, label in (("Licensed under CC BY-NC 4.0.", "cc-by-nc-4.0"), ("license: cc-by-4.0", "cc-by-4.0"),
                        ("(CC BY-NC-SA 3.0)", "cc-by-nc-sa-3.0"), ("CC0 1.0", "cc0-1.0")):
        assert index.find(text.encode())[2] == {label: 1.0}
    assert index.find(b"Sent with cc by Ann, 4 0")[2] == {}


def test_odd_rows(spark):
    rows = [(1, None, 1), (2, "", 2), (3, "The MIT License", 3), (3, "The MIT License", 3), (None, "mit " * 300_000 + "license", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, phrases int")
    got = sorted(((r["doc_id"], r["n_words"], [tuple(p) for p in r["phrases"]]) for r in scan(docs).collect()), key=str)
    assert got == sorted([(1, 0, []), (2, 0, []), (3, 3, [(1, "mit")]), (3, 3, [(1, "mit")]), (None, 300_001, [(299_999, "mit")])], key=str)
    assert scan(docs.limit(0)).count() == 0
