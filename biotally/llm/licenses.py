"""Licence notices in texts, found by a positional index of the notices' rarest words.

How rare a word is follows from all documents. Each notice is listed under its rarest words, with their places in it. Where
a text has several of these words as far from each other as the notice has them, the notice is compared with the text there:
its key phrases must stand there word for word, and most of its other words in place. Words elsewhere in the text, and other
notices, change nothing.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Phrases that name a licence by themselves, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
GNU_HEADER = ("is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free "
              "Software Foundation, either version {version} of the License, or (at your option) any later version.")
GNU_LICENSES = {"gpl-2.0": ("General Public License", "2"), "gpl-3.0": ("General Public License", "3"),
                "lgpl-2.1": ("Lesser General Public License", "2.1"), "lgpl-3.0": ("Lesser General Public License", "3"),
                "agpl-3.0": ("Affero General Public License", "3")}
CC_VERSIONS = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}
CC_KINDS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
            "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
            "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
# Notices: label, the text that files carry, and phrases that must be in it word for word.
NOTICES = [
    ("mit-grant", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to "
     "use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
     ["free of charge", "to deal in the software without restriction"]),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
     "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
     ["apache license version 2 0", "in compliance with the license"]),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", ["apache license version 2 0"]),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
     "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.", ["mozilla public license v 2 0"]),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
     "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions "
     "and the following disclaimer.", ["source and binary forms", "with or without modification"]),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
     "provided that the above copyright notice and this permission notice appear in all copies.",
     ["for any purpose with or without fee"]),
    ("zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable "
     "for any damages arising from the use of this software.", ["in no event will the authors be held liable"]),
    ("boost-1.0", "Distributed under the Boost Software License, Version 1.0.", ["boost software license version 1 0"]),
    ("unlicense", "This is free and unencumbered software released into the public domain.", ["unencumbered software"]),
    *((label, "This program " + GNU_HEADER.format(name=name, version=version),
       [f"gnu {name}", f"version {version} of the license"]) for label, (name, version) in GNU_LICENSES.items()),
    *((label, f"licensed under the GNU {name}, version {version}", [f"gnu {name} version {version}"])
      for label, (name, version) in GNU_LICENSES.items()),
    *((f"cc-{kind.lower()}-{version}", f"This work is licensed under a Creative Commons {name} {version} {area} License",
       [f"creative commons {name} {version}"]) for kind, name in CC_KINDS.items() for version, area in CC_VERSIONS.items()),
]
# Short forms that stand for a whole notice, word for word, and their licences: CC BY-NC 4.0 and the like.
SHORT_FORMS = {f"CC {kind} {version}": f"cc-{kind.lower()}-{version}" for version in CC_VERSIONS for kind in CC_KINDS} | {
    "CC0 1.0": "cc0-1.0"}
ANCHORS = 8  # rarest words by which a notice is looked up
AGREEING = 3  # of them that must stand in the right distance from each other
SLACK = 5  # words that may be missing or added within a notice
MIN_SHARE = 0.6  # of a notice's word weight
LOWER = bytes((c + 32 if 0x41 <= c <= 0x5A else c if c >= 0x80 or chr(c).isdigit() or 0x61 <= c <= 0x7A else 0x20) for c in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text: runs of digits, letters and all characters beyond ASCII, with A-Z in lower case."""
    return (text or b"").translate(LOWER).split()


def _spaced(words: list[bytes]) -> bytes:
    return b" %b " % b" ".join(words)


@dataclass
class WordCounts:
    """In how many of ``texts`` texts each word of the notices occurs."""

    texts: int = 0
    having: dict[bytes, int] = field(default_factory=dict)

    def idf(self, word: bytes) -> float:
        return log(1 + (1 + self.texts) / (1 + self.having.get(word, 0)))


@dataclass
class Notice:
    label: str
    words: list[bytes]
    keys: list[bytes]
    weights: list[float]
    anchors: dict[bytes, list[int]]


class LicenseIndex:
    """Postings of the notices' rarest words, and of the rarest word of each phrase that stands for itself."""

    def __init__(self, counts: WordCounts | None = None, phrases: dict[str, str] = PHRASES,
                 notices: list[tuple[str, str, list[str]]] = NOTICES, short_forms: dict[str, str] = SHORT_FORMS):
        self.idf = (counts or WordCounts()).idf
        self.notices = [self.notice(label, words_of(text.encode()), keys) for label, text, keys in notices]
        self.phrases, self.short_forms = (self.by_rarest((label, words_of(phrase.encode())) for phrase, label in given.items())
                                          for given in (phrases, short_forms))
        self.by_anchor: dict[bytes, list[int]] = defaultdict(list)
        for number, notice in enumerate(self.notices):
            for word in notice.anchors:
                self.by_anchor[word].append(number)
        self.known = self.phrases.keys() | self.short_forms.keys() | self.by_anchor.keys()

    def rarity(self, word: bytes) -> tuple[float, int, bytes]:
        return self.idf(word), len(word), word

    def notice(self, label: str, words: list[bytes], keys: list[str]) -> Notice:
        rarest = sorted(set(words), key=self.rarity, reverse=True)[:ANCHORS]
        return Notice(label, words, [_spaced(words_of(key.encode())) for key in keys], [self.idf(w) for w in words],
                      {w: [at for at, x in enumerate(words) if x == w] for w in rarest})

    def by_rarest(self, phrases: Iterable[tuple[str, list[bytes]]]) -> dict[bytes, list[tuple[str, int, list[bytes]]]]:
        """``(label, place of the word, phrase)`` by the rarest word of each phrase."""
        out = defaultdict(list)
        for label, words in phrases:
            rarest = max(range(len(words)), key=lambda i: self.rarity(words[i]))
            out[words[rarest]].append((label, rarest, words))
        return out

    def starts(self, notice: Notice, places: dict[bytes, list[int]]) -> Iterator[int]:
        """Where the notice may begin: enough of its rarest words agree on that place, up to ``SLACK`` words."""
        hits = sorted((at - shift, word) for word, shifts in notice.anchors.items() for at in places.get(word, ()) for shift in shifts)
        need, first, last, inside = min(AGREEING, len(notice.anchors)), 0, None, Counter()
        for start, word in hits:
            inside[word] += 1
            while hits[first][0] < start - SLACK:
                inside[hits[first][1]] -= 1
                inside += Counter()
                first += 1
            if len(inside) >= need and start != last:
                yield start
                last = start

    def share(self, notice: Notice, words: list[bytes], start: int) -> float:
        """Share of the notice's word weight that stands in place from ``start`` on; 0 if a key phrase is not there."""
        first = max(0, start - SLACK)
        part = words[first:start + len(notice.words) + SLACK]
        if not all(key in _spaced(part) for key in notice.keys):
            return 0.0
        there = sum(weight for shift, (word, weight) in enumerate(zip(notice.words, notice.weights), start - first)
                    if word in part[max(0, shift - SLACK):shift + SLACK + 1])
        return there / sum(notice.weights)

    def find(self, text: bytes | None) -> tuple[int, list[tuple[int, str]], dict[str, float]]:
        """Number of words; ``(word, label)`` of all phrases by place; notices found and the share of their words there."""
        words, known = words_of(text), self.known
        places = defaultdict(list)
        for at, word in enumerate(words):
            if word in known:
                places[word].append(at)

        def matches(index: dict[bytes, list[tuple[str, int, list[bytes]]]]) -> list[tuple[int, str]]:
            return [(at - shift, label) for word in places.keys() & index.keys() for label, shift, phrase in index[word]
                    for at in places[word] if at >= shift and words[at - shift:at - shift + len(phrase)] == phrase]

        found = {label: 1.0 for _, label in sorted(matches(self.short_forms))}
        present = Counter(number for word in places.keys() & self.by_anchor.keys() for number in self.by_anchor[word])
        likely = sorted(n for n, seen in present.items() if seen >= min(AGREEING, len(self.notices[n].anchors)))
        whole = _spaced(words) if likely else b""
        for notice in (self.notices[n] for n in likely if all(key in whole for key in self.notices[n].keys)):
            for start in self.starts(notice, places):
                if found.get(notice.label, 0.0) > 0.999:
                    break
                share = self.share(notice, words, start)
                if share >= max(MIN_SHARE, found.get(notice.label, 0.0)):
                    found[notice.label] = share
        return len(words), sorted(matches(self.phrases)), found


def count_words(docs: DataFrame, notices: list[tuple[str, str, list[str]]] = NOTICES) -> WordCounts:
    """Count the texts of ``docs`` that have each word of the notices; only these words reach the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, having, texts = {w for _, text, _ in notices for w in words_of(text.encode())}, Counter(), 0
        for batch in batches:
            texts += len(batch)
            for text in batch.column(0):
                having.update(wanted.intersection(words_of(text.as_py())))
        yield pa.record_batch([pa.array([None, *having], pa.binary()), pa.array([texts, *having.values()], pa.int64())], ["word", "n"])

    counted = docs.select(F.col("text").cast("binary")).mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    having = {None if r["word"] is None else bytes(r["word"]): r["n"] for r in counted.collect()}
    return WordCounts(having.pop(None, 0), having)


def scan(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: list[tuple[str, str, list[str]]] = NOTICES,
         short_forms: dict[str, str] = SHORT_FORMS) -> DataFrame:
    """``(doc_id, n_words, phrases, notices)`` for each row of ``docs``.

    ``phrases`` is an array of ``(word, label)``, one for every place, with words counted from 0; ``notices`` maps the
    licences whose notice was found to the share of its words, weighted by rarity, that stand in place,
    or to 1 for a short form. Whole texts are read; null and empty texts have no words; repeated rows give repeated results.
    """
    rarity = count_words(docs, notices)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = LicenseIndex(rarity, phrases, notices, short_forms)
        for batch in batches:
            counts, named, found = zip(*(index.find(text.as_py()) for text in batch.column(1))) if len(batch) else ((), (), ())
            kind = pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string())]))
            yield pa.record_batch(
                [batch.column(0), pa.array(counts, pa.int64()),
                 pa.array([[{"word": at, "label": label} for at, label in x] for x in named], kind),
                 pa.array([list(x.items()) for x in found], pa.map_(pa.string(), pa.float64()))],
                ["doc_id", "n_words", "phrases", "notices"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, n_words long, phrases array<struct<word: long, label: string>>, notices map<string, double>")
