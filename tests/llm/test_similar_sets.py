"""The Jaccard join and connected components against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from dealerlens.llm.components import components
from dealerlens.llm.similar_sets import set_keys, shingle_groups
from tests.llm.conftest import prose


def smallest_reachable(ids, edges) -> dict:
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {i: root(i) for i in ids}


def test_components(spark):
    rng = random.Random(1)
    edges = [(k, k + 1) for k in range(200)] + [(300, 300 + k) for k in range(50)] + [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(120)]
    found = {r["id"]: r["component"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    expected = smallest_reachable({i for e in edges for i in e}, edges)
    assert {i: c for i, c in expected.items() if any(i in e and e[0] != e[1] for e in edges)} == found
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset()


def edited(rng, text, edits):
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = rng.choice(["neu", "other", ""])
    return " ".join(words)


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_groups_match_brute_force(spark, odd_docs, no_docs, width, percent):
    rng = random.Random(width)
    texts = [r["text"] for r in odd_docs.collect()]
    passage = prose(1234, 60)
    for k in range(60):
        base = prose(1000 + k, rng.choice([5, 9, 12, 14, 18, 22, 30, 60, 150, 400]))
        texts += [base, base.upper(), *[edited(rng, base, rng.randrange(1, 1 + len(base) // 150 + 1)) for _ in range(4)]]
        texts.append(prose(2000 + k, 40) + passage)
    crowd = prose(77, 120)
    texts += [edited(rng, crowd, 1 + k % 3) for k in range(150)]
    sets = [shingles(t, width) for t in texts]
    edges = [
        (a, b) for a in range(len(sets)) for b in range(a)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    expected = smallest_reachable(range(len(sets)), edges)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)
    found = {r["doc_id"]: r for r in shingle_groups(docs, width, percent / 100).collect()}
    assert {i: r["n_shingles"] for i, r in found.items()} == {i: len(s) for i, s in enumerate(sets)}
    assert {i: r["component_id"] for i, r in found.items()} == expected
    assert shingle_groups(no_docs, width, percent / 100).count() == 0


@pytest.mark.parametrize("similarity", [0.8, 0.9])
def test_unrelated_sets_share_no_list_and_linked_ones_do(similarity):
    rng = np.random.default_rng(4)
    for size in (30, 60, 111, 300, 420, 1500):
        sets = [np.unique(rng.integers(0, 2**64, size, dtype=np.uint64)) for _ in range(60)]
        keys = [set(set_keys(x, similarity, 12).tolist()) for x in sets]
        shared = sum(bool(a & b) for k, a in enumerate(keys) for b in keys[:k])
        assert shared <= 0.001 * 60 * 59 / 2, size
        for x, own in zip(sets, keys, strict=True):
            common = int(np.ceil(2 * size * similarity / (1 + similarity)))  # of two equally large sets that just link
            other = np.concatenate([rng.permutation(x)[:common], rng.integers(0, 2**64, size - common, dtype=np.uint64)])
            assert own & set(set_keys(np.unique(other), similarity, 12).tolist())
            smaller = np.sort(rng.permutation(x)[: int(np.ceil(similarity * size))])
            assert own & set(set_keys(smaller, similarity, 12).tolist())
