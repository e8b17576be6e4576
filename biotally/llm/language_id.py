"""Language of web pages from several kinds of evidence.

A text's trigrams give a likelihood per language. The language that the markup declares, the address's suffix and the host
are further evidence: what they say about the language is counted over all pages, each weighed by its text's likelihood,
and smoothed from the host over its domain to all pages. The evidence is then joined by Bayes' rule.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotally.llm.storage import stored, text_of

HIDDEN = re.compile(r"(?is)<!--.*?-->|<(script|style|noscript|template|nav|aside|footer)\b.*?</\1\s*>|<[^>]*>")
WORD = re.compile(r"[^\W\d_]+")
MEMO = 300_000  # words whose likelihoods a task remembers at once
TEXT_TRIGRAMS = 60  # trigrams are not independent: a longer text counts as so many at most
PRIOR_PAGES = 5.0  # pages that a smoothed prior weighs as much as


@dataclass
class TrigramModel:
    """Languages, and each trigram's log-likelihoods relative to their mean; other trigrams tell nothing."""

    languages: list[str] = field(default_factory=list)
    likelihoods: dict[str, np.ndarray] = field(default_factory=dict)

    def scorer(self):
        """Function from a text to its log-likelihood per language."""
        memo: dict[str, tuple[int, np.ndarray]] = {}
        none = np.zeros(len(self.languages))

        def score(text: str) -> np.ndarray:
            count, total = 0, none
            for word, times in Counter(WORD.findall(text.lower())).items():
                if word not in memo:
                    if len(memo) >= MEMO:
                        memo.clear()
                    parts = trigrams(word)
                    memo[word] = len(parts), sum((self.likelihoods.get(p, none) for p in parts), none)
                count, total = count + times * memo[word][0], total + times * memo[word][1]
            return total * min(1.0, TEXT_TRIGRAMS / max(1, count))

        return score


def trigrams(word: str) -> list[str]:
    padded = f" {word} "
    return [padded[i:i + 3] for i in range(len(padded) - 2)]


def fit(docs: DataFrame, max_per_language: int = 2000, max_trigrams: int = 20_000) -> TrigramModel:
    """Trigram likelihoods from texts with a known ``lang``: at most ``max_per_language`` each, chosen by a hash.

    Copies of a text count once.
    """
    known = docs.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("place"))
    languages = sorted(r["lang"] for r in known.select("lang").distinct().collect())
    if not languages:
        return TrigramModel()
    places = None  # only hashes are sorted, not texts
    for language in languages:
        some = known.where(F.col("lang") == language).select("lang", "place").distinct().orderBy("place").limit(max_per_language)
        places = some if places is None else places.union(some)
    sample = known.join(F.broadcast(places), ["lang", "place"]).groupBy("lang", "place").agg(F.first("text").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts.update((language, part) for word in WORD.findall(text_of(text).lower()) for part in trigrams(word))
            rows = [(*key, n) for key, n in counts.items()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows) if rows else ((), (), ()), (pa.string(), pa.string(), pa.int64()))],
                                  ["lang", "trigram", "n"])

    counts = sample.select("lang", "text").mapInArrow(count, "lang string, trigram string, n long")
    table = (counts.groupBy("trigram").pivot("lang", languages).agg(F.sum("n")).fillna(0)
             .orderBy(F.desc(sum((F.coalesce(F.col(f"`{x}`"), F.lit(0)) for x in languages), F.lit(0))), "trigram").limit(max_trigrams).collect())
    if not table:
        return TrigramModel(languages)
    numbers = np.array([list(r)[1:] for r in table], dtype=float) + 0.5
    logs = np.log(numbers / numbers.sum(axis=0))
    return TrigramModel(languages, dict(zip((r["trigram"] for r in table), logs - logs.mean(axis=1, keepdims=True))))


def visible_text(html: str | None) -> str:
    """Text of a page without markup, scripts, styles, comments, navigation and margins."""
    return unescape(HIDDEN.sub(" ", html or ""))


def _address() -> dict[str, Column]:
    """Host, its domain, and the address's suffix: the host's last label and a two-letter first folder."""
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    folder = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^:]+://[^/?#]+/([A-Za-z]{2})(?:[/?#-]|$)", 1))
    return {"host": host, "domain": F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1), "suffix": F.concat_ws("/", F.regexp_extract(host, r"([^.]+)$", 1), folder),
            "declared": F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([a-z]{2,3})""", 1))}


def identify(pages: DataFrame, model: TrigramModel) -> DataFrame:
    """``(page_id, lang, probability, text_lang, declared)`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    ``text_lang`` is what the text alone says. Missing evidence says nothing; a page without any gets the most common
    language. A page's own text does not count among the pages that its host, suffix or declared language are judged by.
    Repeated rows give repeated results; without languages in the model ``lang`` is null.
    """
    count = len(model.languages)
    if not count:
        return pages.select(F.col("page_id").cast("long"), F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("probability"),
                            F.lit(None).cast("string").alias("text_lang"), _address()["declared"].alias("declared"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = model.scorer()
        for batch in batches:
            logs = [score(visible_text(text_of(html))).tolist() for html in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(logs, pa.list_(pa.float64())), *batch.columns[2:]],
                                  ["page_id", "logs", "host", "domain", "suffix", "declared"])

    address = [column.alias(name) for name, column in _address().items()]
    scored = pages.select(F.col("page_id").cast("long"), "html", *address).mapInArrow(
        read, "page_id long, logs array<double>, host string, domain string, suffix string, declared string")
    total = F.aggregate("logs", F.lit(0.0), lambda a, x: a + F.exp(x))
    texts = stored(scored.withColumn("own", F.transform("logs", lambda x: F.exp(x) / total)), "page-languages")
    sums = [F.sum(F.col("own")[i]) for i in range(count)]
    overall = texts.agg(*sums).first()
    pages_in_all = sum(x or 0.0 for x in overall)
    share = [((x or 0.0) + 0.5) / (pages_in_all + 0.5 * count) for x in overall]
    for key in ("declared", "suffix", "domain", "host"):
        seen = stored(texts.where(F.col(key) != "").groupBy(key).agg(F.array(*sums).alias(f"{key}_pages")), "language-counts")
        texts = texts.join(seen, key, "left")

    def smoothed(key: str, i: int, prior: Column) -> Column:
        """Share of a language among the other pages with the same key, mixed with a prior."""
        there = F.greatest(F.lit(0.0), F.col(f"{key}_pages")[i] - F.col("own")[i])
        every = F.greatest(F.lit(0.0), F.aggregate(f"{key}_pages", F.lit(-1.0), lambda a, x: a + x))
        return F.coalesce((there + PRIOR_PAGES * prior) / (every + PRIOR_PAGES), prior)

    final = [F.col("logs")[i] + F.log(smoothed("host", i, smoothed("domain", i, F.lit(share[i]))))
             + F.log(smoothed("declared", i, F.lit(share[i])) / share[i]) + F.log(smoothed("suffix", i, F.lit(share[i])) / share[i])
             for i in range(count)]
    names = F.array(*map(F.lit, model.languages))
    best = lambda column: F.get(names, (F.array_position(column, F.array_max(column)) - 1).cast("int"))
    judged = texts.select("page_id", "logs", "declared", F.array(*final).alias("all"))
    return judged.select("page_id", best(F.col("all")).alias("lang"),
                         (1 / F.aggregate("all", F.lit(0.0), lambda a, x: a + F.exp(x - F.array_max("all")))).alias("probability"),
                         F.when(F.exists("logs", lambda x: x != 0), best(F.col("logs"))).alias("text_lang"),
                         F.nullif("declared", F.lit("")).alias("declared"))
