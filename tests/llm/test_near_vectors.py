"""Near-duplicate embeddings against all pairs."""

from __future__ import annotations

import numpy as np

import pytest

from dealerlens.llm.near_vectors import near_vectors
from tests.llm.test_similar_sets import smallest_reachable

SCHEMA = "vec_id long, embedding array<float>, label int, copies int"


def test_links_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((700, 16))
    crowd = base[0] + 0.12 * rng.standard_normal((250, 16))
    near = base[:200] + 0.2 * rng.standard_normal((200, 16))
    vectors = np.concatenate([base, crowd, near, np.repeat(base[5:6], 300, axis=0), 3 * base[:20]]).astype(np.float32)
    labels = rng.integers(0, 3, len(vectors))
    labels[[0, *range(700, 950)]] = 1
    rows = [(3 * k, v.tolist(), int(x), 9) for k, (v, x) in enumerate(zip(vectors, labels, strict=True))]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1.0] * 3]
    rows += [(10000 + k, v, 1, 9) for k, v in enumerate(odd)] + [(10100 + k, vectors[0].tolist(), None, 9) for k in range(2)]
    found = {r["vec_id"]: r for r in near_vectors(spark.createDataFrame(rows, SCHEMA).repartition(6), 0.93).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(links, False)
    expected = smallest_reachable([r[0] for r in rows], [(3 * a, 3 * b) for a, b in np.argwhere(np.triu(links))])
    assert len(found) == len(rows)
    right = sum(found[3 * k]["n_links"] for k in range(len(vectors)))
    assert right <= links.sum() and right >= 0.99 * links.sum()
    assert np.mean([found[i]["component_id"] == c for i, c in expected.items()]) > 0.99
    assert all(found[r[0]]["n_links"] == 0 and found[r[0]]["component_id"] == r[0] for r in rows[len(vectors):])


def test_no_vectors(spark):
    assert near_vectors(spark.createDataFrame([], SCHEMA), 0.93).count() == 0


def test_pairs_beside_a_large_group_are_found(spark):
    rng = np.random.default_rng(8)
    base = rng.standard_normal((12000, 32))
    pairs = base[:3000] + 0.34 * rng.standard_normal((3000, 32))
    crowd = base[-1] + 0.1 * rng.standard_normal((2000, 32))
    vectors = np.concatenate([base, pairs, crowd]).astype(np.float32)
    rows = [(k, v.tolist(), 1, 0) for k, v in enumerate(vectors)]
    found = {r["vec_id"]: r["n_links"] for r in near_vectors(spark.createDataFrame(rows, SCHEMA).repartition(6), 0.93).collect()}
    a, b = base[:3000].astype(np.float32), pairs.astype(np.float32)
    linked = np.flatnonzero((a * b).sum(axis=1) / np.linalg.norm(a, axis=1) / np.linalg.norm(b, axis=1) >= 0.9301)
    assert len(linked) > 1000
    assert np.mean([found[k] > 0 for k in linked.tolist()]) > 0.98


def test_a_search_that_misses_links_fails(spark):
    rows = [(k, [1.0, k / 1000], 1, 0) for k in range(50)]
    with pytest.raises(RuntimeError, match="searches found"):
        near_vectors(spark.createDataFrame(rows, SCHEMA), 0.93, recall=1.01, searches=1)


def test_a_longer_vector_leaves_the_links_of_others(spark):
    rows = [(k, [1.0, k / 1000, 0.5], 1, 0) for k in range(20)] + [(30, [1.0] * 4, 1, 0), (31, [1.0, 1.0, 1.0, 1.1], 1, 0), (32, [1.0] * 5, 1, 0)]
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors(spark.createDataFrame(rows, SCHEMA), 0.93).collect()}
    assert found == {k: (19, 0) for k in range(20)} | {30: (1, 30), 31: (1, 30), 32: (0, 32)}
