"""Spelling variants: words of a corpus that are one letter away from a much more frequent word.

Words that differ by one letter agree in their first or in their last half, so they meet in buckets by either half. Each
bucket is searched with a bit-sliced index: for every place and letter, a bit per word tells whether the word has that
letter there. All words are then compared with a query at once, letter by letter, in a few operations on 64 words each.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biotally.llm.storage import stored

# By Latin-1 code: letters with A-Z in lower case; anything else separates words.
LETTERS = bytes(c + 32 if 0x41 <= c <= 0x5A else c if 0x61 <= c <= 0x7A or c >= 0xC0 else 0x20 for c in range(256))
BLOCK = 4096  # words that are indexed together
QUERIES = 512  # words that are looked up together
HELD = 1 << 20  # different words that a task holds before it passes their counts on


def count_words(docs: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``(word, n)``: words of at least ``min_length`` letters that occur ``min_count`` times or more in all texts.

    Words are runs of ASCII and Latin-1 letters (U+00C0 to U+00FF); only A-Z are lower-cased. Null texts have none.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def passed_on() -> pa.RecordBatch:
            words = [w.decode("latin-1") for w in counts]
            return pa.record_batch([pa.array(words, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                letters = (text.as_py() or b"").decode("utf-8", "replace").encode("latin-1", "replace").translate(LETTERS)
                counts.update(w for w in letters.split() if len(w) >= min_length)
                if len(counts) >= HELD:
                    yield passed_on()
                    counts.clear()
        yield passed_on()

    return (docs.select(F.col("text").cast("binary")).mapInArrow(run, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


class BitIndex:
    """A set of words as one bit each, by place and letter. Words are rows of code points, filled up with zeros."""

    def __init__(self, letters: np.ndarray):
        self.sizes = np.count_nonzero(letters, axis=1)
        self.alphabet = np.unique(letters[letters != 0])
        self.width, places = -(-len(letters) // 64), letters.shape[1] + 2
        bits = np.zeros((places, len(self.alphabet) + 1, self.width * 8), dtype=np.uint8)  # the last letter stands for unknown ones
        codes, one = np.searchsorted(self.alphabet, letters), np.uint8(1) << np.arange(len(letters), dtype=np.uint8) % 8
        for place in range(letters.shape[1]):
            here = np.flatnonzero(letters[:, place])
            np.bitwise_or.at(bits[place], (codes[here, place], here // 8), one[here])
        self.at = bits.view(np.uint64)
        self.of_size = {int(size): np.packbits(np.pad(self.sizes == size, (0, self.width * 64 - len(letters))), bitorder="little").view(np.uint64)
                        for size in np.unique(self.sizes)}

    def near(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, indexed word) that differ by exactly one replaced, added or missing letter.

        ``queries`` are words of one length without filling. Four sets per query go along its letters: words that agree so
        far, and words that have had one replaced letter, one more or one less, whose places are shifted from there on.
        """
        n, size = queries.shape
        codes = np.searchsorted(self.alphabet, queries).astype(np.int64)
        codes[(codes == len(self.alphabet)) | (np.append(self.alphabet, 0)[codes] != queries)] = len(self.alphabet)
        none = np.zeros(self.width, dtype=np.uint64)
        agree = np.full((n, self.width), ~np.uint64(0))
        replaced, more, less = (np.zeros_like(agree) for _ in range(3))
        for place in range(min(size, len(self.at) - 1)):
            code = codes[:, place]
            here = self.at[place][code]
            more = (more | agree) & self.at[place + 1][code]
            less = (less & self.at[place - 1][code] if place else less) | agree
            replaced = (replaced & here) | (agree & ~here)
            agree = agree & here
        found = replaced & self.of_size.get(size, none)
        found |= (more | agree) & self.of_size.get(size + 1, none)
        found |= less & self.of_size.get(size - 1, none)
        query, word = np.nonzero(found)
        bits = np.unpackbits(found[query, word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        hit, bit = np.nonzero(bits)
        return query[hit], word[hit] * 64 + bit


def _block_neighbours(block: pa.Table) -> pa.RecordBatch:
    """For each word looked up in a block of buckets: how many near words its bucket has, and the most frequent of them."""
    words = np.array(block.column("word").to_pylist())
    letters = words.view(np.uint32).reshape(len(words), -1)
    sizes = np.count_nonzero(letters, axis=1)
    indexed, looked_up, bucket, half, shorter, n = (block.column(c).to_numpy() for c in ("indexed", "looked_up", "bucket", "half", "shorter", "n"))
    known = np.flatnonzero(indexed)
    index, pairs = BitIndex(letters[known]), []
    for size in np.unique(sizes):
        queries = np.flatnonzero(looked_up & (sizes == size))
        for start in range(0, len(queries), QUERIES):
            some = queries[start:start + QUERIES]
            query, word = index.near(letters[some, :size])
            pairs.append(np.stack([some[query], known[word]]))
    query, near = np.concatenate(pairs, axis=1) if pairs else np.empty((2, 0), dtype=np.int64)
    # A pair counts in one bucket: words of equal length in that of their own length, and by the last half only if the first differs.
    once = (bucket[query] == bucket[near]) & ((sizes[query] != sizes[near]) | (sizes[query] == shorter[query]))
    query, near = query[once], near[once]
    first_half = np.arange(letters.shape[1]) < (shorter[query] // 2)[:, None]
    once = (half[query] == 0) | ((letters[query] != letters[near]) & first_half).any(axis=1)
    query, near = query[once], near[once]
    order = np.lexsort((np.argsort(np.argsort(words))[near], -n[near], query))
    query, near = query[order], near[order]
    first = np.flatnonzero(np.diff(query, prepend=-1))
    best = near[first]
    return pa.record_batch([pa.array(words[query[first]].tolist(), pa.string()), pa.array(n[query[first]], pa.int64()),
                            pa.array(np.diff(np.append(first, len(query))), pa.int64()),
                            pa.array(n[best], pa.int64()), pa.array(words[best].tolist(), pa.string())],
                           ["word", "n", "n_near", "best_n", "best"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packs whole buckets, which come one after another, into blocks of about :data:`BLOCK` words of similar length."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*rest, batch])
        bucket, shorter = table.column("bucket").to_numpy(), table.column("shorter").to_numpy()
        starts = np.flatnonzero(np.diff(bucket, prepend=bucket[0] - 1))
        begin = 0
        for start, stop in zip(starts, starts[1:]):
            if start > begin and (stop - begin > BLOCK or shorter[start] > shorter[begin] + 4):
                yield _block_neighbours(table.slice(begin, start - begin))
                begin = start
        rest = table.slice(begin).combine_chunks().to_batches()
    if rest:
        yield _block_neighbours(pa.Table.from_batches(rest))


def near_words(words: DataFrame, min_length: int = 6, unit: int = BLOCK) -> DataFrame:
    """``(word, n, n_near, best_n, best)`` for each word: its near words and the most frequent one (ties: the first by code points).

    ``words`` has distinct words and their counts. Both a word and a word one letter longer are in the bucket of the
    shorter one's length. A bucket of more than ``unit`` words is dealt into parts, and each part is looked up in each part
    on its own, so no bucket meets in one task.
    """
    size = F.char_length("word")
    halves = [F.struct((size - less).alias("shorter"), F.lit(half).alias("half"),
                       (F.substring("word", F.lit(1), length) if half == 0 else F.substring("word", size - length + 1, length)).alias("letters"))
              for less in (0, 1) for length in [F.floor((size - less) / 2).cast("int")] for half in (0, 1)]
    keyed = words.select("word", "n", F.explode(F.array(*halves)).alias("key")).select("word", "n", "key.*").where(F.col("shorter") >= min_length)
    key = ["shorter", "half", "letters"]
    crowded = keyed.groupBy(*key).count().where(F.col("count") > unit).select(*key, F.ceil(F.col("count") * 2 / unit).alias("parts"))
    dealt = keyed.join(crowded, key, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("word"), F.col("parts"))
    roles = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda other: F.array(
        F.struct(F.col("own").alias("index"), other.alias("query"), F.lit(True).alias("indexed"), (other == F.col("own")).alias("looked_up")),
        F.struct(other.alias("index"), F.col("own").alias("query"), F.lit(False).alias("indexed"), F.lit(True).alias("looked_up"))))
    roles = F.filter(F.flatten(roles), lambda r: r["indexed"] | (r["index"] != r["query"]))
    unit_key = [*key, "index", "query"]
    units = dealt.withColumn("own", own).select("word", "n", *key, F.explode(roles).alias("role")).select("word", "n", *key, "role.*")
    ordered = units.repartition(*unit_key).sortWithinPartitions(*unit_key)
    found = ordered.select("word", "n", "shorter", "half", F.xxhash64(*unit_key).alias("bucket"), "indexed", "looked_up").mapInArrow(
        _neighbours, "word string, n long, n_near long, best_n long, best string")
    alone = words.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("long").alias("best_n"), F.lit(None).cast("string").alias("best"))
    best = F.min(F.when(F.col("best").isNotNull(), F.struct((-F.col("best_n")).alias("n"), F.col("best").alias("word"))))
    return (found.union(alone).groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("near"))
            .select("word", "n", "n_near", (-F.col("near.n")).alias("best_n"), F.col("near.word").alias("best")))


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Every frequent word of ``docs`` with the word that it is probably a misspelling of.

    Returns ``(word, form, root, n, n_near, form_n)``. ``form`` is the most frequent word one letter away (ties: the first
    by code points), if it is at least ``ratio`` (2 or more) times as frequent, else null. ``root`` is where following the
    forms ends: the word itself if it has none. Repeated rows count each time; null and empty texts have no words.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, else forms could go in circles")
    words = stored(count_words(docs, min_length, min_count), "words")
    is_form = F.col("best_n") >= F.col("n") * ratio
    found = stored(near_words(words, min_length).select(
        "word", F.when(is_form, F.col("best")).alias("form"), "n", "n_near", F.when(is_form, F.col("best_n")).alias("form_n")), "forms")
    roots, steps = found.where("form is not null").select("word", F.col("form").alias("root")), 1
    most = found.agg(F.max("n")).first()[0] or 0
    while min_count * ratio ** (steps + 1) <= most:  # each step multiplies the count, so chains are short; each round doubles their reach
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
        steps *= 2
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
