"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

Each text gets a 64-bit fingerprint of its word shingles; texts whose fingerprints differ in few bits are linked.
Distinct fingerprints are dealt into buckets of about two thousand in which some bits agree: of more blocks of bits than
may differ, at least one is equal in any linked pair, so no pair is missed. Inside a bucket, :class:`GrayIndex` finds the
neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations
from math import ceil, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biotally.llm.components import connected_components
from biotally.llm.storage import stored

SEED = 42
BUCKET = 2048  # fingerprints in a bucket on average, if they were random
UNIT = 4096  # fingerprints of one bucket that are compared in one piece


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit integer.

    A-Z are lower-cased, words are split at ASCII white space. A shingle is ``shingle_words`` words joined by spaces,
    repeats count; a shorter text is one shingle, a text without words (or null) has fingerprint 0. A bit is set if it
    is set in more than half of the shingles' XXH64 hashes.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = [end - 1 for end in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(end + 1 for end in ends[:-1])]
    spans = zip(starts, ends[shingle_words - 1:]) if len(words) >= shingle_words else [(0, len(line))]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in spans], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` of every whole text of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(marks, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, fingerprint long")


class GrayIndex:
    """Search tree over 64-bit fingerprints in Gray-code order.

    Neighbours in that order differ in few bits, so a run of ``fan`` fingerprints agrees in many. A node keeps those
    common bits (mask and pattern), with the bits that its parent has already factored out removed. A search adds up
    the differences from the root down and drops a whole node as soon as they exceed the allowed distance.
    """

    def __init__(self, marks: np.ndarray, fan: int = 16):
        self.order = np.argsort(gray_rank(marks), kind="stable")
        leaves = marks[self.order]
        every = np.bitwise_and.reduceat, np.bitwise_or.reduceat
        levels = [(np.full(len(leaves), ~np.uint64(0)), leaves)]
        low, high = leaves, leaves
        while len(low) > fan:
            cuts = np.arange(0, len(low), fan)
            low, high = every[0](low, cuts), every[1](high, cuts)
            levels.append((~(low ^ high), low))
        self.fan, self.levels = fan, []
        for k, (mask, pattern) in enumerate(levels):
            if k + 1 < len(levels):
                mask = mask & ~levels[k + 1][0][np.arange(len(mask)) // fan]
            self.levels.append((mask, pattern))

    def near(self, mark: np.uint64, distance: int) -> np.ndarray:
        """Positions (in the array given) of all fingerprints within ``distance`` bits of ``mark``."""
        nodes = np.arange(len(self.levels[-1][0]))
        spent = np.zeros(len(nodes), dtype=np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            mask, pattern = self.levels[level]
            spent = spent + np.bitwise_count((pattern[nodes] ^ mark) & mask[nodes])
            nodes, spent = nodes[spent <= distance], spent[spent <= distance]
            if level:
                below = (nodes[:, None] * self.fan + np.arange(self.fan)).ravel()
                inside = below < len(self.levels[level - 1][0])
                nodes, spent = below[inside], np.repeat(spent, self.fan)[inside]
        return self.order[nodes]


def gray_rank(marks: np.ndarray) -> np.ndarray:
    """Position of each 64-bit pattern in the reflected Gray code."""
    rank = marks.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _tree_links(marks: np.ndarray, nodes: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that join each group of ``nodes`` connected within ``distance`` bits, one fewer than its members."""
    index, seen, links = GrayIndex(marks), np.zeros(len(marks), dtype=bool), []
    for root in np.argsort(nodes, kind="stable"):
        if seen[root]:
            continue
        seen[root], front = True, [root]
        while front:
            near = index.near(marks[front.pop()], distance)
            new = near[~seen[near]]
            seen[new] = True
            front.extend(new)
            links.extend((int(nodes[root]), int(nodes[x])) for x in new)
    return links


def _bucket_links(distance: int):
    """Function from Arrow batches sorted by bucket ``(band, pattern, unit)`` to links between nodes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            keys = np.stack([table.column(c).to_numpy() for c in ("band", "pattern", "unit")])
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            last = int(cuts[-1]) if len(cuts) else 0
            yield from links(table.slice(0, last), cuts[:-1])
            rest = table.slice(last)
        if rest is not None:
            yield from links(rest, np.array([], dtype=np.int64))

    def links(table: pa.Table, cuts: np.ndarray) -> Iterator[pa.RecordBatch]:
        if not len(table):
            return
        marks = table.column("mark").to_numpy().view(np.uint64)
        nodes = table.column("node").to_numpy()
        starts = np.concatenate([[0], cuts])
        sizes = np.diff(np.concatenate([starts, [len(table)]]))
        found = []
        for start, size in zip(starts[sizes > 1], sizes[sizes > 1]):
            pairs = _tree_links(marks[start:start + size], nodes[start:start + size], distance)
            found.append(np.array(pairs, dtype=np.int64).reshape(-1, 2))
        pairs = np.concatenate(found) if found else np.empty((0, 2), dtype=np.int64)
        if len(pairs):
            yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return run


def bucket_masks(n: int, distance: int) -> list[int]:
    """Masks of the bits in which the fingerprints of a bucket agree, a mask for each way of dealing ``n`` of them.

    The 64 bits are cut into ``distance`` blocks and one more, so one block of any two fingerprints within ``distance`` is
    equal. Only as many of its bits are used as :data:`BUCKET` asks for. If a block has too few, there is another block
    more and two of them are equal, and so on.
    """
    bits = max(0, ceil(log2(max(n, 1) / BUCKET)))
    for equal in range(1, 4):
        blocks = np.array_split(np.arange(64), distance + equal)
        agreeing = [np.concatenate(some) for some in combinations(blocks, equal)]
        if bits <= min(map(len, agreeing)):
            break
    return sorted({sum(1 << int(bit) for bit in some[:bits]) for some in agreeing})


def near_links(marks: DataFrame, max_distance: int = 3, unit: int = UNIT) -> DataFrame:
    """Links ``(a, b)`` that connect all nodes whose fingerprints differ in at most ``max_distance`` bits.

    ``marks`` has one row ``(node, mark)`` per distinct fingerprint. Nodes connected by near fingerprints are
    connected by the links; not every near pair has its own. Buckets of more than ``unit`` fingerprints are split into
    parts, and each pair of parts is compared on its own, so that no bucket meets in one task.
    """
    signed = [m - (1 << 64) if m >> 63 else m for m in bucket_masks(marks.count(), max_distance)]
    banded = marks.select("node", "mark", F.explode(F.array(*[
        F.struct(F.lit(k).cast("long").alias("band"), F.col("mark").bitwiseAND(F.lit(m)).alias("pattern"))
        for k, m in enumerate(signed)])).alias("bucket")).select("node", "mark", "bucket.*")
    crowded = (banded.groupBy("band", "pattern").count().where(F.col("count") > unit)
               .select("band", "pattern", F.ceil(F.col("count") * 2 / unit).alias("parts")))
    dealt = banded.join(crowded, ["band", "pattern"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    units = (dealt.withColumn("part", F.pmod(F.xxhash64("mark"), F.col("parts")))
             .select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
             .where("other <> part or parts = 1")
             .withColumn("unit", F.greatest("part", "other") * (1 << 31) + F.least("part", "other")))
    columns = ["band", "pattern", "unit"]
    return (units.select(*columns, "mark", "node").repartition(*columns).sortWithinPartitions(*columns)
            .mapInArrow(_bucket_links(max_distance), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or over others.

    Takes ``doc_id`` and ``text``; returns ``(doc_id, fingerprint, component_id)`` per row, ``component_id`` being the
    smallest ``doc_id`` of the group. Null and empty texts have fingerprint 0 and are linked like any other; repeated
    rows give repeated results; a row whose ``doc_id`` is null belongs to its text's group but never names it.
    """
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    nodes = stored(marked.groupBy(F.col("fingerprint").alias("mark")).agg(F.min("doc_id").alias("node"))
                   .where("node is not null"), "nodes")
    groups = connected_components(near_links(nodes, max_distance))
    named = nodes.join(groups, "node", "left").select(
        F.col("mark").alias("fingerprint"), F.coalesce("component", "node").alias("component_id"))
    return marked.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest ``doc_id``.

    All columns stay as they are. Rows without a ``doc_id`` stay if no row with one is in their group.
    """
    kept = near_duplicates(docs, shingle_words, max_distance).where(
        "component_id is null or doc_id = component_id").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")
