"""Toxicity classifier that does not mind which group of people a text mentions.

A logistic model over the words and word beginnings that occur in a text is fitted to labelled documents. Their sentences
that mention a group of people are also read with the group exchanged for another one, and the fit is penalised for
any change of score between the two readings. Documents that mention no group lend a sentence that is read with and
without one. Neutral mentions of a group therefore do not raise the score, neither where the labelled texts often insult
that group nor where its name begins like an insult.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biotally.llm.storage import stored, text_of

# Terms of one line stand for groups of the same kind and replace each other in counterfactual texts.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("female", "male"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino"), ("gay", "straight", "lesbian", "bisexual"),
    ("immigrants", "refugees", "natives"), ("africans", "americans", "europeans", "asians"),
    ("moroccans", "turks", "mexicans", "syrians", "somalis"), ("moroccan", "turkish", "mexican", "syrian", "somali"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"),
)
SENTENCE_END = re.compile(r"[.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")
PREFIXES = (4, 5, 6)
MEMO = 500_000  # words whose features a task remembers at once


@dataclass
class ToxicityModel:
    """Bias, one weight per feature (hash of a word or word beginning), and how many exchanged sentences the fit compared."""

    bias: float = 0.0
    weights: dict[int, float] = field(default_factory=dict)
    exchanges: int = 0

    def scorer(self):
        """Function from a text (or null) to a score from 0 to 1."""
        memo: dict[str, tuple[int, ...]] = {}

        def score(text: str | None) -> float:
            hits = set()
            for word in set(WORD.findall((text or "").lower())):
                known = memo.get(word)
                if known is None:
                    if len(memo) >= MEMO:
                        memo.clear()
                    known = memo[word] = tuple(f for f in word_features(word) if f in self.weights)
                hits.update(known)
            return float(_sigmoid(self.bias + sum(self.weights[f] for f in sorted(hits))))

        return score


def word_features(word: str) -> list[int]:
    """Signed 32-bit hashes of a word and of its first letters."""
    names = [f"={word}", *(word[:n] for n in PREFIXES if len(word) >= n)]
    return [h - (1 << 32) if h >> 31 else h for h in (crc32(name.encode()) for name in names)]


def swapped(words: set[str], terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> set[str] | None:
    """The words with each identity term replaced by the next of its line, or None if there is none."""
    change = {a: line[(i + 1) % len(line)] for line in terms for i, a in enumerate(line) if a in words}
    return {change.get(w, w) for w in words} if change else None


def _features(words: set[str]) -> set[int]:
    return {f for word in words for f in word_features(word)}


def exchanges(text: str, terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> list[tuple[list[int], list[int]]]:
    """Features that sentences of a lower-case text lose and gain when the groups they mention are exchanged.

    Equal changes count once. A text that mentions no group gives one change: a sentence chosen by its hash gains a term
    chosen in the same way.
    """
    named = {term for line in terms for term in line}
    if named.isdisjoint(WORD.findall(text)):
        sentences = [s for s in SENTENCE_END.split(text) if WORD.search(s)] if named else []
        if not sentences:
            return []
        chosen = min(sentences, key=lambda s: (crc32(s.encode()), s))
        words = set(WORD.findall(chosen))
        pairs = [(words, words | {sorted(named)[crc32(chosen.encode()) % len(named)]})]
    else:
        sentences = (set(WORD.findall(s)) for s in SENTENCE_END.split(text))
        pairs = [(words, swapped(words, terms)) for words in sentences if not named.isdisjoint(words)]
    changes = {(frozenset(old - new), frozenset(new - old)) for old, new in ((_features(a), _features(b)) for a, b in pairs)}
    return sorted((sorted(lost), sorted(gained)) for lost, gained in changes if lost or gained)


TRAINING = "toxic int, features array<int>, lost array<array<int>>, gained array<array<int>>"


def _training_batch(rows: list[tuple[int, list[int], list, list]]) -> pa.RecordBatch:
    nested = pa.list_(pa.list_(pa.int32()))
    columns = zip(*rows) if rows else ((),) * 4
    return pa.record_batch([pa.array(x, kind) for x, kind in zip(columns, (pa.int32(), pa.list_(pa.int32()), nested, nested))],
                           ["toxic", "features", "lost", "gained"])


def fit(docs: DataFrame, labels: DataFrame, max_per_class: int = 10_000, max_features: int = 4096,
        swap_penalty: float = 1.0, identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> ToxicityModel:
    """Fit a model to the texts of ``docs`` that ``labels`` (``doc_id``, ``toxic`` 0 or 1) mark.

    At most ``max_per_class`` documents of either label are read, chosen by a hash of their id; both labels weigh the
    same in all, as toxic texts are rare. A document with several labels is toxic if one says so; null labels are ignored. The
    ``max_features`` features whose share differs most clearly between the labels are kept. Without labels, or with
    one kind only, the model has no weights and gives every text that kind's share. Terms of one line of
    ``identity_terms`` (lower case) replace each other in the sentences that the penalty compares.
    """
    marked = (labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id")
              .agg(F.max("toxic").cast("int").alias("toxic")))
    totals = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return ToxicityModel({0: -8.0, 1: 8.0}.get(next(iter(totals), None), 0.0))
    sample = None
    for kind in (0, 1):
        some = marked.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_per_class)
        sample = some if sample is None else sample.union(some)
    chosen = F.broadcast(sample.select(F.col("doc_id").alias("labelled_id"), "toxic"))
    texts = docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("labelled_id"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                lower = (text_of(text) or "").lower()
                changes = exchanges(lower, identity_terms)
                rows.append((toxic, sorted(_features(set(WORD.findall(lower)))), [x[0] for x in changes], [x[1] for x in changes]))
            yield _training_batch(rows)

    read = stored(texts.select("toxic", "text").mapInArrow(features, TRAINING), "toxicity-training")
    sizes = {r["toxic"]: r["count"] for r in read.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(_logit(totals[1] / sum(totals.values())))
    with_one, without = F.sum("toxic"), F.sum(1 - F.col("toxic"))
    rate, other = with_one / sizes[1], without / sizes[0]
    mean = (with_one + without) / sum(sizes.values())
    clear = F.abs(rate - other) / F.sqrt(mean * (1 - mean) * (1 / sizes[1] + 1 / sizes[0]) + 1e-12)
    kept = (read.select("toxic", F.explode("features").alias("feature")).groupBy("feature")
            .agg(clear.alias("clear"), F.count("*").alias("n")).where("n >= 3")
            .orderBy(F.desc("clear"), "feature").limit(max_features))
    vocabulary = np.sort(np.array([r["feature"] for r in kept.collect()], dtype=np.int32))

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def places(features: list[int]) -> np.ndarray:
            return np.flatnonzero(np.isin(vocabulary, np.array(features, dtype=np.int32)))

        for batch in batches:
            yield _training_batch([(r["toxic"], places(r["features"]), *([places(x) for x in r[c]] for c in ("lost", "gained")))
                                   for r in batch.to_pylist()])

    rows = read.mapInArrow(select, read.schema).collect()
    share = np.array([0.5 / sizes[r["toxic"]] for r in rows])
    bias, weights = _train(rows, len(vocabulary), share, swap_penalty)
    return ToxicityModel(bias, dict(zip(vocabulary.tolist(), weights.tolist())), sum(len(r["lost"]) for r in rows))


def _logit(share: float) -> float:
    return float(np.log(share / (1 - share)))


def _sigmoid(x):
    return 0.5 + 0.5 * np.tanh(np.asarray(x) / 2)


def _sparse(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    rows = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    return rows, np.array([c for x in lists for c in x], dtype=np.int64)


def _train(rows: list, width: int, share: np.ndarray, swap_penalty: float, steps: int = 400) -> tuple[float, np.ndarray]:
    """Weighted logistic regression by Adam, with a penalty on squared changes of the log-odds under swaps."""
    labels = np.array([r["toxic"] for r in rows], dtype=float)
    at, columns = _sparse([r["features"] for r in rows])
    at_new, columns_new = _sparse([x for r in rows for x in r["gained"]])
    at_old, columns_old = _sparse([x for r in rows for x in r["lost"]])
    pairs = sum(len(r["lost"]) for r in rows)
    weights, bias = np.zeros(width), _logit(float(share @ labels))
    mean, square = np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, steps + 1):
        wrong = share * (_sigmoid(bias + np.bincount(at, weights[columns], len(rows))) - labels)
        slope = np.bincount(columns, wrong[at], width) + 1e-5 * weights
        if pairs:
            change = (np.bincount(at_new, weights[columns_new], pairs)
                      - np.bincount(at_old, weights[columns_old], pairs))
            force = 2 * swap_penalty / pairs * change
            slope += np.bincount(columns_new, force[at_new], width) - np.bincount(columns_old, force[at_old], width)
        slope = np.append(slope, wrong.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        move = 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
        weights, bias = weights - move[:-1], bias - move[-1]
    return float(bias), weights


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs``; a score of 0.5 or more calls the text toxic.

    Whole texts are read; null and empty texts get the score of a text without known words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rate = model.scorer()
        for batch in batches:
            scores = [rate(text_of(text)) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``docs``, all columns as they are, without the rows whose text scores ``threshold`` or more."""
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rate = model.scorer()
        for batch in batches:
            yield batch.filter(pa.array([rate(text_of(text)) < threshold for text in batch.column(place)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
