"""Search for benchmark items in training texts: BM25 with block-max WAND, then a check of question and answer.

The items are indexed, the training texts are the queries. Every text is read in overlapping passages, each long enough
to hold any item whole. An item's score threshold is the least BM25 score that a passage can have which passes the
overlap check, so that the search loses nothing that the check would accept.
"""

from __future__ import annotations

import math
import string
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biotally.llm.storage import text_of

SHINGLE_WORDS = 5
MIN_OVERLAP = 0.8
GROUP_BYTES = 32_000_000  # of items that are indexed, and sent to the executors, at once
PLAIN = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words; ASCII punctuation and white space separate them."""
    return (text or "").lower().encode("utf-8", "replace").translate(PLAIN).split()


def shingles(words: list) -> set[tuple]:
    """Runs of five words, or the whole sequence if it is shorter; nothing for no words."""
    last = max(len(words) - SHINGLE_WORDS, 0)
    return {tuple(words[i:i + SHINGLE_WORDS]) for i in range(last + 1)} if len(words) else set()


def most_lost(weights: list[float]) -> float:
    """The most that a part's words can weigh which a passage lacks though it has enough of the part's shingles.

    A run of missing shingles takes the words that no other shingle covers: all of them at an edge of the part, all
    but four within it.
    """
    count = len(weights) - SHINGLE_WORDS + 1
    spare = int((1 - MIN_OVERLAP) * max(0, count) + 1e-9)
    if not spare:
        return 0.0
    before = [0.0]
    for weight in weights:
        before.append(before[-1] + weight)
    best = [[0.0] * (spare + 1) for _ in range(count + 2)]  # by shingles seen, the last of them present, and missing
    for seen in range(1, count + 2):
        for missing in range(spare + 1):
            for run in range(min(missing, seen - 1) + 1):
                start = seen - 1 - run
                first = 0 if start == 0 else start + SHINGLE_WORDS - 1
                last = len(weights) if seen == count + 1 else seen - 1
                lost = before[last] - before[first] if run and last > first else 0.0
                best[seen][missing] = max(best[seen][missing], best[start][missing - run] + lost)
    return best[-1][spare]


class BenchmarkIndex:
    """Inverted index of ``(item_id, question, answer)`` with block maxima.

    With ``whole``, an item also counts as found by the shingles of question and answer as one text.

    Items of fewer than five words in all identify nothing and are left out. Stored weights are BM25 weights divided
    by the item's threshold: a passage has to be checked against an item if its score is 1 or more.
    """

    def __init__(self, items: list[tuple], blocks: int = 64, k1: float = 1.2, b: float = 0.75, whole: bool = False):
        read = [(i, words_of(q), words_of(a)) for i, q, a in items]
        read = [(i, q, a) for i, q, a in read if len(q) + len(a) >= SHINGLE_WORDS]
        counts = [Counter(q + a) for _, q, a in read]
        found = Counter(w for c in counts for w in c)
        self.terms = {w: k for k, w in enumerate(sorted(found))}
        rarity = {w: math.log(1 + (len(read) - n + 0.5) / (n + 0.5)) for w, n in found.items()}
        mean = sum(c.total() for c in counts) / max(1, len(read))
        self.longest = max((c.total() for c in counts), default=1)
        self.items, postings = [], defaultdict(list)
        for at, ((item_id, question, answer), count) in enumerate(zip(read, counts)):
            damp = k1 * (1 - b + b * count.total() / mean)
            weights = {w: rarity[w] * n * (k1 + 1) / (n + damp) for w, n in count.items()}
            parts = [shingles([self.terms[w] for w in part]) for part in (question, answer, question + answer)[:3 if whole else 2]]
            loss = sum(most_lost([weights[w] for w in part]) for part in (question, answer))
            loss = max(loss, most_lost([weights[w] for w in question + answer])) if whole else loss
            least = max(min(weights.values()), sum(weights.values()) - loss) * (1 - 1e-6)
            self.items.append((item_id, *parts))
            for w, weight in weights.items():
                postings[self.terms[w]].append((at, weight / least))
        self.block = max(1, -(-len(read) // blocks))
        self.maxima = np.zeros((len(self.terms) + 1, blocks), dtype=np.float32)  # the last row is for other words
        self.postings = {}
        for term, pairs in postings.items():
            self.postings[term] = [at for at, _ in pairs], [w for _, w in pairs], max(w for _, w in pairs)
            for at, weight in pairs:
                self.maxima[term, at // self.block] = max(self.maxima[term, at // self.block], weight)

    def search(self, terms: set[int]) -> list[int]:
        """Positions of all items with a score of 1 or more for a passage's terms, by block-max WAND."""
        cursors, found = [[self.postings[t][0][0], 0, t] for t in terms], []
        while True:
            cursors.sort()
            bound = 0.0
            for pivot, (item, _, term) in enumerate(cursors):
                bound += self.postings[term][2]
                if bound >= 1:
                    break
            else:
                return found
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            ahead, block = cursors[:pivot + 1], item // self.block
            if sum(float(self.maxima[term, block]) for _, _, term in ahead) < 1 - 1e-4:
                goal = (block + 1) * self.block
                goal = min(goal, cursors[pivot + 1][0]) if pivot + 1 < len(cursors) else goal
            else:
                goal = item
                if cursors[0][0] == item:
                    if sum(self.postings[term][1][at] for _, at, term in ahead) >= 1:
                        found.append(item)
                    goal = item + 1
            for cursor in ahead:
                listed = self.postings[cursor[2]][0]
                cursor[1] = bisect_left(listed, goal, cursor[1])
                cursor[0] = listed[cursor[1]] if cursor[1] < len(listed) else len(self.items)
            cursors = [c for c in cursors if c[0] < len(self.items)]

    def leaks(self, text: str | None) -> dict[int, tuple[float, float]]:
        """For each item found in a text: the shares of its question's and answer's shingles in the best passage."""
        words = words_of(text)
        if not words or not self.items:
            return {}
        terms = np.fromiter(map(self.terms.get, words, repeat(len(self.terms))), np.int32, len(words))
        step = self.longest
        sums = np.add.reduceat(self.maxima[terms], np.arange(0, len(terms), step), axis=0)
        passages = sums[:-1] + sums[1:] if len(sums) > 1 else sums  # bounds by block, repeated words counting again
        out: dict[int, tuple[float, float]] = {}
        for k in np.flatnonzero((passages >= 1 - 1e-4).any(axis=1)):
            distinct = np.unique(terms[k * step:(k + 2) * step])
            if not (self.maxima[distinct].sum(axis=0) >= 1 - 1e-4).any():
                continue
            passage, present = terms[k * step:(k + 2) * step].tolist(), None
            for at in self.search(set(distinct.tolist()) - {len(self.terms)}):
                present = present or {n: {tuple(passage[i:i + n]) for i in range(len(passage) - n + 1)}
                                      for n in range(1, SHINGLE_WORDS + 1)}
                item_id, *parts = self.items[at]
                shares = tuple(sum(s in present[len(s)] for s in part) / len(part) if part else 1.0 for part in parts)
                if min(shares[:2]) >= MIN_OVERLAP or max(shares[2:], default=0.0) >= MIN_OVERLAP:
                    out[item_id] = max(out.get(item_id, shares[:2]), shares[:2])
        return out


def split_items(benchmark: DataFrame) -> DataFrame:
    """``(item_id, question, answer)`` from ``(item_id, text)``: the last sentence is the answer.

    A text of one sentence is a question without answer.
    """
    text, cut = F.trim("text"), r"(?s)^(.*[.!?\n])\s+(\S.*)$"
    whole = F.regexp_extract(text, cut, 1) == ""
    return benchmark.select("item_id", F.when(whole, text).otherwise(F.regexp_extract(text, cut, 1)).alias("question"),
                            F.regexp_extract(text, cut, 2).alias("answer"))


def _indexes(items: DataFrame) -> Iterator[BenchmarkIndex]:
    """Indexes of all items, each of a bounded size."""
    whole = "answer" not in items.columns
    items = split_items(items) if whole else items
    read = items.select(F.col("item_id").cast("long"), F.col("question").cast("string"), F.col("answer").cast("string"))
    size = read.agg(F.sum(F.coalesce(F.octet_length("question"), F.lit(0)) + F.coalesce(F.octet_length("answer"), F.lit(0))))
    groups = 1 + (size.first()[0] or 0) // GROUP_BYTES
    for group in range(groups):
        rows = read.where(F.pmod(F.xxhash64("question", "answer"), F.lit(groups)) == group).where("item_id is not null")
        yield BenchmarkIndex(sorted(map(tuple, rows.distinct().collect()), key=str), whole=whole)


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``(doc_id, item_id, question_overlap, answer_overlap)`` for each item that a text contains.

    ``items`` has ``item_id``, ``question`` and ``answer``. Overlaps are the shares of five-word shingles found in one
    passage; both are 0.8 or more. If it has ``item_id`` and ``text`` instead, the last sentence is taken for the answer,
    and 0.8 of the shingles of the whole text are enough too, as the answer may stand elsewhere in it. Null and empty texts contain nothing, an empty question or answer overlaps wholly.
    Repeated documents give repeated rows. A large benchmark is searched in groups, each against all texts.
    """
    def search(index: BenchmarkIndex):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(doc_id, item, *shares) for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))
                        for item, shares in sorted(index.leaks(text_of(text)).items())]
                columns = list(zip(*rows)) or [(), (), (), ()]
                kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      ["doc_id", "item_id", "question_overlap", "answer_overlap"])
        return run

    texts, found = docs.select(F.col("doc_id").cast("long"), "text"), None
    for index in _indexes(items):
        part = texts.mapInArrow(search(index), "doc_id long, item_id long, question_overlap double, answer_overlap double")
        found = part if found is None else found.union(part)
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs``, all columns as they are, without the rows whose text contains an item."""
    place = docs.columns.index("text")

    def clean(index: BenchmarkIndex):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not index.leaks(text_of(text)) for text in batch.column(place)], pa.bool_()))
        return run

    for index in _indexes(items):
        docs = docs.mapInArrow(clean(index), docs.schema)
    return docs
