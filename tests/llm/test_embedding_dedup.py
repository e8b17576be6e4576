"""Vector groups against comparing all pairs."""

import numpy as np

from biotally.llm import embedding_dedup
from biotally.llm.embedding_dedup import cells_of, near_duplicates, spherical_kmeans


def made_up(count, width=16, seed=1):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, width))
    rows = centres[rng.integers(5, size=count)] * rng.uniform(0.5, 2, size=(count, 1)) + 0.35 * rng.normal(size=(count, width))
    rows[count // 2:count // 2 + 40] = rows[0]
    return rows


def slow(vectors, least=0.9):
    ids = [i for i, v in vectors.items() if v is not None and None not in v and np.isfinite(v).all() and np.any(v)]
    rows = np.array([np.array(vectors[i]) / np.linalg.norm(vectors[i]) for i in ids])
    near = rows @ rows.T >= least
    np.fill_diagonal(near, False)
    group = {i: i for i in vectors}
    changed = True
    while changed:
        changed = False
        for k, i in enumerate(ids):
            low = min([group[i], *(group[ids[j]] for j in np.flatnonzero(near[k]))])
            changed, group[i] = changed or low < group[i], low
    links = {i: 0 for i in vectors} | {i: int(near[k].sum()) for k, i in enumerate(ids)}
    return {i: (links[i], group[i], group[i] == i) for i in vectors}


def test_links_and_groups_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "CELL", 60)
    monkeypatch.setattr(embedding_dedup, "BLOCK", 50)
    monkeypatch.setattr(embedding_dedup, "CHUNK", 70)
    vectors = {3 * i + 2: row.tolist() for i, row in enumerate(made_up(420))}
    vectors |= {1: None, 4: [0.0] * 16, 7: [1.0, None] * 8, 10: [float("nan")] * 16, 13: [float("inf")] + [0.0] * 15, 16: []}
    frame = spark.createDataFrame([(i, v, "x") for i, v in vectors.items()], "vec_id long, embedding array<double>, node string")
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in near_duplicates(frame).collect()}
    assert got == slow({i: v or None for i, v in vectors.items()})
    assert near_duplicates(frame.limit(0)).count() == 0


def test_every_linked_pair_meets_in_one_cell():
    rows = made_up(600, 8)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    own, guests = cells_of(rows, spherical_kmeans(rows, 20), 0.9)
    for a, b in zip(*np.nonzero(rows @ rows.T >= 0.9)):
        if own[a] < own[b]:
            assert guests[a, own[b]] and not guests[b, own[a]]
