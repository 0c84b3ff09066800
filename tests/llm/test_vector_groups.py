"""Near-duplicate vectors, against the cosines of all pairs."""

from __future__ import annotations

import numpy as np

from airtide.llm import vector_groups

SCHEMA = "vec_id long, embedding array<float>, cell string"


def expected(rows, similar=0.95):
    """Links and smallest reachable ids from every pair of vectors."""
    sound = {i: np.array(v, np.float32).astype(float) for i, v in rows
             if v and None not in v and np.isfinite(np.array(v, float)).all() and np.any(v)}
    near = {i: [j for j, w in sound.items() if i != j and len(v) == len(w)
                and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= similar] for i, v in sound.items()}
    out = {}
    for i, _ in rows:
        seen, todo = {i}, [i]
        while todo:
            new = set(near.get(todo.pop(), [])) - seen
            seen |= new
            todo += new
        out[i] = (len(near.get(i, [])), min(seen))
    return out


def made_up_vectors(seed: int, size: int = 16):
    """Lone vectors, groups of near copies, chains whose ends are not alike, and equal ones."""
    rng = np.random.default_rng(seed)
    vectors = [*rng.normal(size=(300, size))]
    for spread, count in ((0.05, 120), (0.08, 40), (0.12, 40)):
        vectors += [*(rng.normal(size=size) + spread * rng.normal(size=(count, size)))]
    step, at = rng.normal(size=(2, size))
    vectors += [at + k / 6 * step for k in range(30)] + [vectors[3]] * 20 + [vectors[3] * 2]
    return [(int(i), np.round(vectors[k], 5).tolist()) for k, i in enumerate(rng.permutation(len(vectors)))]


def check(spark, rows):
    found = vector_groups.near_duplicate_vectors(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)).collect()
    assert len(found) == len(rows)
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected(rows)


def test_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_groups, "BLOCK", 50)
    monkeypatch.setattr(vector_groups, "CHUNK", 32)
    monkeypatch.setattr(vector_groups, "MARGIN", 0.45)
    check(spark, made_up_vectors(1))


def test_hardly_any_link_is_missed(spark):
    rows = made_up_vectors(2, 64)
    found = vector_groups.near_duplicate_vectors(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA))
    links = {r.vec_id: r.n_links for r in found.collect()}
    wanted = {i: n for i, (n, _) in expected(rows).items()}
    assert all(links[i] <= n for i, n in wanted.items())
    assert sum(links.values()) >= 0.99 * sum(wanted.values())


def test_odd_vectors(spark):
    rows = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [1.0, float("nan")]), (6, [float("inf"), 1.0]),
            (7, [1.0, 0.0]), (8, [1e-30, 0.0]), (9, [1.0, 0.0, 0.0]), (10, [2.0, 0.0, 0.0]), (11, [1.0, 0.01])]
    check(spark, rows)
    check(spark, rows[:3])
    nameless = spark.createDataFrame([(None, [1.0, 0.0], "x"), (1, [1.0, 0.0], "x")], SCHEMA)
    assert {tuple(r) for r in vector_groups.near_duplicate_vectors(nameless).collect()} == {(None, 0, None), (1, 0, 1)}
    assert vector_groups.near_duplicate_vectors(nameless.limit(0)).count() == 0
