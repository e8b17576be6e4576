"""Near-duplicate vectors by cosine, compared in cells found by spherical k-means.

Each vector belongs to the cell of its nearest centre. A vector near the border of another cell is a guest there, so that
links across borders are found as well. Cells are compared in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biotally.llm.components import connected_components
from biotally.llm.storage import stored

CELL = 4096  # vectors per cell that the number of centres aims at
MAX_CENTRES = 1024
SAMPLE = 8192  # vectors that the centres are fitted to
BLOCK = 4096  # members of a cell that are compared at once
CHUNK = 8192  # with so many members and guests of the cell


def unit_rows(vectors: list, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors scaled to length 1, in double precision, and which of them have a direction.

    Null and zero vectors and those with null or non-finite components have none. Shorter vectors end in zeros.
    """
    rows, valid = np.zeros((len(vectors), width)), np.zeros(len(vectors), dtype=bool)
    for i, vector in enumerate(vectors):
        if vector is None or any(x is None for x in vector):
            continue
        row = np.array(vector, dtype=float)
        top = np.abs(row).max(initial=0.0)
        if top > 0 and np.isfinite(top):
            row = row / top
            rows[i, :len(row)], valid[i] = row / np.sqrt(row @ row), True
    return rows, valid


def spherical_kmeans(rows: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """``count`` centres of length 1, or fewer if a cell stays empty; the first ones are spread over the rows."""
    centres = rows[np.linspace(0, len(rows) - 1, count).astype(int)]
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        size = np.sqrt((sums ** 2).sum(axis=1))
        centres = sums[size > 1e-9] / size[size > 1e-9, None]
    return centres


def cells_of(rows: np.ndarray, centres: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centre of each row, and a matrix of the other cells in which it is a guest.

    A row cannot have a cosine of ``least`` with any row beyond the plane between two centres if it is further from it
    than the sine of that angle. One side has guests only: the row whose cell has the smaller number visits.
    """
    dots = rows @ centres.T
    own = dots.argmax(axis=1)
    gaps = np.sqrt(np.maximum(0.0, 2 - 2 * centres @ centres.T))[own]
    behind = dots[np.arange(len(rows)), own][:, None] - dots
    guests = behind <= (np.sqrt(max(0.0, 1 - least ** 2)) + 1e-9) * gaps
    return own, guests & (np.arange(len(centres)) > own[:, None])


def _compare(least: float):
    """Function from one block of a cell and one chunk of its members and guests to their links.

    Gives ``(a, null, n)`` for ``n`` links of ``a``, and rows ``(a, b, 0)`` that join what is connected. Two members meet
    twice, once as block and once as chunk, and count for the one in the block; a guest is counted as well.
    """
    def run(table: pa.Table) -> pa.Table:
        node, copies = (table.column(c).to_numpy() for c in ("node", "copies"))
        role = table.column("role").to_numpy()
        rows = np.frombuffer(b"".join(table.column("unit_vector").to_pylist())).reshape(len(node), -1)
        block, chunk = np.flatnonzero(role == 0), np.flatnonzero(role > 0)
        linked = np.zeros((len(block), len(chunk)), dtype=bool)
        for at in range(0, len(block), 256):
            some = block[at:at + 256]
            linked[at:at + 256] = (rows[some] @ rows[chunk].T >= least) & (node[some, None] != node[chunk])
        guests = role[chunk] == 2
        counts = np.concatenate([linked @ copies[chunk].astype(float), (copies[block].astype(float) @ linked) * guests])
        nodes = np.concatenate([node[block], node[chunk]])
        out = [(int(nodes[i]), None, int(counts[i])) for i in np.flatnonzero(counts)]
        fresh = np.ones(len(chunk), dtype=bool), np.ones(len(block), dtype=bool)
        for first in np.flatnonzero(linked.any(axis=1)):
            front = [(0, first)] if fresh[1][first] else []
            fresh[1][first] = False
            while front:
                side, at = front.pop()
                new = np.flatnonzero((linked[:, at] if side else linked[at]) & fresh[side])
                fresh[side][new] = False
                front.extend((1 - side, i) for i in new)
                out.extend((int(node[block[first]]), int(node[(block if side else chunk)[i]]), 0) for i in new)
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*out) if out else ((), (), ()))], ["a", "b", "n"])

    return run


def near_duplicates(embeddings: DataFrame, least: float = 0.9) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for each row of ``embeddings`` (``vec_id``, ``embedding``).

    ``n_links`` counts the other rows with a cosine of at least ``least``; ``component_id`` is the smallest ``vec_id``
    that links reach, and only that vector of a group is kept. Vectors without a direction link with nothing. Equal
    vectors are compared once and counted as often as they occur. The centres are fitted to a sample of at most
    ``SAMPLE`` vectors; all rows are compared, and none of the links is missed. The work grows with the square of a
    cell's size, and cells shrink only as far as the vectors really form clusters.
    """
    read = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    nodes = stored(read.where("vec_id is not null and embedding is not null").groupBy("embedding")
                   .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vectors")
    width, total = nodes.agg(F.coalesce(F.max(F.size("embedding")), F.lit(0)), F.count("*")).first()
    sample = nodes.orderBy(F.xxhash64("node"), "node").limit(SAMPLE).select("embedding").collect()
    rows, valid = unit_rows([r[0] for r in sample], width)
    rows = rows[valid] if valid.any() else np.zeros((1, width))
    centres = spherical_kmeans(rows, min(len(rows), MAX_CENTRES, 1 + total // CELL)) if valid.any() else rows

    def visits(vectors: list) -> tuple[np.ndarray, ...]:
        """Unit vectors, and the row, cell and role of each visit: 1 for a member, 2 for a guest."""
        rows, valid = unit_rows(vectors, width)
        own, guests = cells_of(rows, centres, least)
        guests[np.arange(len(own)), own] = True
        row, cell = np.nonzero(guests & valid[:, None])
        return rows, row, cell, np.where(own[row] == cell, 1, 2)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, _, cell, role = visits(batch.column(0).to_pylist())
            yield pa.record_batch([pa.array(cell, pa.int64()), pa.array(role, pa.int64())], ["cell", "role"])

    columns = nodes.select("embedding", "node", "copies")
    sizes = np.zeros((len(centres), 3), dtype=np.int64)
    for r in columns.mapInArrow(count, "cell long, role long").groupBy("cell", "role").count().collect():
        sizes[r["cell"], r["role"]] = r["count"]
    blocks, chunks = -(-sizes[:, 1] // BLOCK), -(-sizes.sum(axis=1) // CHUNK)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each member goes to its block once per chunk, each member and guest to its chunk once per block."""
        for batch in (whole.slice(at, 256) for whole in batches for at in range(0, len(whole), 256)):
            rows, row, cell, role = visits(batch.column(0).to_pylist())
            node, copies = (batch.column(i).to_numpy()[row] for i in (1, 2))
            place = (node ^ node >> 15) * 0x9E3779B1 >> 12 & 0xFFFFFF
            dealt = [(c, p % blocks[c], k, 0, n, m, r) for c, p, q, n, m, r in zip(cell, place, role, node, copies, row) if q == 1
                     for k in range(chunks[c])]
            dealt += [(c, k, p % chunks[c], q, n, m, r) for c, p, q, n, m, r in zip(cell, place, role, node, copies, row)
                      for k in range(blocks[c])]
            numbers = np.array(dealt, dtype=np.int64).reshape(-1, 7)
            yield pa.record_batch([*(pa.array(numbers[:, i]) for i in range(6)), pa.array([rows[r].tobytes() for r in numbers[:, 6]], pa.binary())],
                                  ["cell", "block", "chunk", "role", "node", "copies", "unit_vector"])

    dealt = columns.mapInArrow(deal, "cell long, block long, chunk long, role long, node long, copies long, unit_vector binary")
    found = stored(dealt.groupBy("cell", "block", "chunk").applyInArrow(_compare(least), "a long, b long, n long"), "vector-links")
    groups = connected_components(found.where("b is not null").select("a", "b"))
    counts = found.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("near"))
    directed = F.exists("embedding", lambda x: x != 0) & ~F.exists(
        "embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    described = stored(nodes.where(directed).join(counts, "node", "left").join(groups, "node", "left").select(
        "embedding", (F.coalesce("near", F.lit(0)) + F.col("copies")).alias("group_links"),
        F.coalesce("component", "node").alias("component")), "vector-groups")
    component = F.coalesce("component", "vec_id")
    return read.join(described, "embedding", "left").select(
        "vec_id", F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce(F.col("group_links") - 1, F.lit(0))).cast("long").alias("n_links"),
        component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
