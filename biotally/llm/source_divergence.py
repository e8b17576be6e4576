"""How far the sources of a corpus differ in their words, and which words set each source apart.

Counting every word of every source is the heavy part. Words are packed by length: up to eight bytes fit one 64-bit word
and up to sixteen fit two, so that a radix sort brings equal ones together and runs of them can be counted without making
a string of any occurrence. Longer words go to buckets by their length, which are sorted as bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biotally.llm.storage import stored

# Letters are A-Z in lower case and all bytes beyond ASCII; any other byte ends a term.
LETTERS = bytes(c + 32 if 0x41 <= c <= 0x5A else c if c >= 0x80 or 0x61 <= c <= 0x7A else 0 for c in range(256))
CHUNK = 12 << 20  # bytes of text that are sorted at once; a longer text is a chunk of its own
PARTIAL = "lang string, source string, term binary, n long, docs long"


def _radix_order(digits: list[np.ndarray]) -> np.ndarray:
    """Stable order by 16-bit digits, given from the least to the most significant."""
    order = np.argsort(digits[0], kind="stable")
    for digit in digits[1:]:
        order = order[np.argsort(digit[order], kind="stable")]
    return order


def _digits(values: np.ndarray, n: int, skip: int = 0) -> list[np.ndarray]:
    """``n`` 16-bit digits of unsigned integers from the least significant on, without the ``skip`` lowest."""
    return [(values >> np.uint64(16 * k)).astype(np.uint16) for k in range(skip, skip + n)]


def _runs(columns: list[np.ndarray], docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First places, lengths and distinct documents of the runs of rows that are equal in all (sorted) columns."""
    new = np.ones(len(docs), dtype=bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    first = np.flatnonzero(new)
    new[1:] |= docs[1:] != docs[:-1]
    return first, np.diff(np.append(first, len(docs))), np.add.reduceat(new, first, dtype=np.int64)


def _unpacked(words: list[np.ndarray]) -> pa.Array:
    """Packed words as binary values; terms hold no zero byte, so zeros are padding."""
    data = np.stack(words, axis=1).astype(">u8").view(np.uint8).reshape(len(words[0]), -1)
    used = data != 0
    ends = np.concatenate([[0], np.cumsum(used.sum(axis=1))]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(data), [None, pa.py_buffer(ends), pa.py_buffer(data[used])])


def count_terms(texts: list[bytes], groups: np.ndarray) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]]:
    """``(groups, terms, occurrences, documents)`` of a few texts with a group number each, a row per group and term."""
    data = (b"\0" + b"\0".join(texts) + bytes(16)).translate(LETTERS)
    letters = np.frombuffer(data, np.uint8) != 0
    edges = np.flatnonzero(letters[1:] != letters[:-1]) + 1
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return
    docs = np.searchsorted(np.cumsum([1, *(len(t) + 1 for t in texts)]), starts, side="right") - 1
    words = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))  # the eight bytes from each place on
    group_digits = 1 if len(groups) == 0 or groups.max() < 1 << 16 else 4
    for size in range(2, 18, 2):  # a bucket for each number of 16-bit digits
        at = np.flatnonzero((sizes == size) | (sizes == size - 1))
        if not len(at):
            continue
        packed = [words[starts[at] + 8 * k].astype(np.uint64) for k in range(1 + (size > 8))]
        last = sizes[at] - 8 * (len(packed) - 1)
        packed[-1] &= ~np.uint64(0) << (64 - 8 * last).astype(np.uint64)
        in_last = size // 2 - 4 * (len(packed) - 1)
        digits = _digits(packed[-1], in_last, 4 - in_last) + (_digits(packed[0], 4) if len(packed) == 2 else [])
        own = groups[docs[at]]
        order = _radix_order(digits + _digits(own.astype(np.uint64), group_digits))
        packed, own = [w[order] for w in packed], own[order]
        first, n, n_docs = _runs([own, *packed], docs[at][order])
        yield own[first], _unpacked([w[first] for w in packed]), n, n_docs
    long = np.flatnonzero(sizes > 16)
    for size in np.unique(sizes[long]):
        at = long[sizes[long] == size]
        terms = np.frombuffer(b"".join([data[s:s + size] for s in starts[at].tolist()]), f"S{size}")
        own = groups[docs[at]]
        order = np.argsort(terms, kind="stable")
        order = order[np.argsort(own[order], kind="stable")]
        terms, own = terms[order], own[order]
        first, n, n_docs = _runs([own, terms], docs[at][order])
        yield own[first], pa.array(terms[first].tolist(), pa.binary()), n, n_docs


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs, sources, texts = (batch.column(k) for k in range(3))
        pairs = pa.StructArray.from_arrays([langs, sources], ["lang", "source"]).to_pylist()
        known: dict[tuple[str, str], int] = {}
        groups = np.array([known.setdefault((p["lang"], p["source"]), len(known)) for p in pairs], dtype=np.int64)
        names = [pa.array([name[k] for name in known], pa.string()) for k in range(2)]
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(batch):
            stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + CHUNK, side="right")))
            for own, terms, n, docs in count_terms(texts[start:stop].to_pylist(), groups[start:stop]):
                yield pa.record_batch([*(name.take(pa.array(own)) for name in names), terms, pa.array(n), pa.array(docs)],
                                      ["lang", "source", "term", "n", "docs"])
            start = stop


def _named(docs: DataFrame) -> DataFrame:
    return docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")),
                       F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))


def kept_terms(docs: DataFrame, min_docs: int = 3) -> DataFrame:
    """``(lang, source, term, n, n_lang, leads)``: occurrences of each term in each source that has it, and in its language.

    Only terms in at least ``min_docs`` documents of the language are kept; each row of ``docs`` is a document. ``leads``
    marks one source of each term, so that a language's terms can be counted without comparing them.
    """
    # All that is known of a term of a language comes together in one shuffle: a row for each source and chunk at most.
    counted = (_named(docs).mapInArrow(_count_batches, PARTIAL).repartition("lang", "term")
               .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    term = Window.partitionBy("lang", "term")
    return (counted.withColumns({"all_docs": F.sum("docs").over(term), "n_lang": F.sum("n").over(term),
                                 "leads": F.min("source").over(term) == F.col("source")})
            .where(F.col("all_docs") >= min_docs)
            .select("lang", "source", F.col("term").cast("string").alias("term"), "n", "n_lang", "leads"))


def _share(n: str, total: str, scale: int) -> Column:
    """Smoothed share of ``n`` of ``total`` occurrences; decimals, as counts times ``scale`` may exceed a long."""
    return F.expr(f"1 + cast({n} + 1 as decimal(20, 0)) * {scale} div ({total} + terms)")


def _difference(p: str, q: str) -> str:
    """SQL for the squared difference of two shares, divided by the second one."""
    return f"(({p} - {q}) * ({p} - {q}) div {q})"


def _pairs(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """``(lang, source, item, value)``: summed differences of every source's shares from every other source's.

    Most terms are missing in most sources, where their share is the same, ``none``. So the sum begins as if both sources
    lacked all terms. What one source's terms change follows from how many of them have each share; only terms that both
    have are joined. Shares sum up to about ``scale``, so no part of the sum exceeds a long.
    """
    both_lack, other_lacks, lacks = (_difference(p, q) for p, q in (("none", "other_none"), ("p", "other_none"), ("other_none", "p")))
    other = sources.select("lang", F.col("source").alias("item"), F.col("none").alias("other_none"))
    base = sources.join(other, "lang").where("source <> item").select(
        "lang", "source", "item", F.expr(f"coalesce(terms * {both_lack}, 0)").alias("value"))
    alike = shares.groupBy("lang", "source", "none", "p").agg(F.count("*").alias("n")).join(other, "lang").where("source <> item")
    from_own = alike.select("lang", "source", "item", F.expr(f"n * ({other_lacks} - {both_lack})"))
    from_other = alike.select("lang", F.col("item"), F.col("source"), F.expr(f"n * ({lacks} - {_difference('other_none', 'none')})"))
    partner = shares.select("lang", "term", F.col("source").alias("item"), F.col("p").alias("other_p"), F.col("none").alias("other_none"))
    shared = shares.join(partner, ["lang", "term"]).where("source <> item").select("lang", "source", "item", F.expr(
        f"{_difference('p', 'other_p')} - {other_lacks} - {_difference('none', 'other_p')} + {both_lack}"))
    return (base.union(from_own).union(from_other).union(shared)
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def source_divergence(docs: DataFrame, min_docs: int = 3, scale: int = 1_000_000_000, top: int = 200) -> DataFrame:
    """How far each source's words are from those of other sources of its language, and its most characteristic terms.

    Takes ``text``, ``lang`` and ``source``, null ones as empty; returns ``(lang, source, part, item, value, rank)``.
    A term's share in a source is ``1 + floor(scale * (n + 1) / (N + V))``, with ``N`` occurrences of the language's ``V``
    kept terms there. Part ``pair`` has every other source, with the squared differences of all terms' shares, each divided
    by the other source's share and rounded down, summed up; part ``term`` the ``top`` terms whose share is above the
    language's. Ranks begin at 1 with the largest value; equal values go by item. Sources without terms have pairs too (of
    value 0 if the language has no kept terms); a language with a single source has none. Repeated rows count each time.
    """
    kept = stored(kept_terms(docs, min_docs), "kept-terms")
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = kept.groupBy("lang").agg(F.count_if("leads").alias("terms"), F.sum("n").alias("lang_total"))
    sources = stored(_named(docs).select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
                     .withColumn("total", F.coalesce("total", F.lit(0)))
                     .withColumn("none", _share("0", "total", scale)), "sources")
    shares = kept.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", "none", _share("n", "total", scale).alias("p"), _share("n_lang", "lang_total", scale).alias("q"))
    own_terms = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                             F.expr(_difference("p", "q")).alias("value"))
    pairs = _pairs(shares, sources).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", ranked).union(own_terms.select("*", ranked).where(F.col("rank") <= top))
