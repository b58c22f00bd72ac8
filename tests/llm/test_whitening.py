"""Whitening against a direct decomposition in exact and extended arithmetic."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from dealerlens.llm.queries import whitened_vectors
from dealerlens.llm.whitening import fit_whitening, identity_error, usable_vectors, whiten


def vectors_of(spark, block):
    rows = [(k, [int(x) for x in row], "x") for k, row in enumerate(block)]
    return spark.createDataFrame(rows, "vec_id long, vector array<long>, whitened_by string").repartition(5)


def check(spark, block, most=8):
    """Components are eigenvectors, and whitened rows have the identity as covariance."""
    vectors = vectors_of(spark, block)
    fitted = fit_whitening(vectors)
    assert (fitted.rows, fitted.sums) == (len(block), [int(x) for x in block.sum(axis=0)])
    centred = (block - block.mean(axis=0)).astype(np.longdouble)
    covariance = centred.T @ centred / len(block)
    v, e = fitted.components, fitted.variances
    assert np.abs(covariance @ v - v * e).max() < 1e-12 * e[0]
    assert np.abs(v.T @ v - np.eye(v.shape[1])).max() < 1e-12
    assert fitted.total_variance == pytest.approx(float(np.trace(covariance)), rel=1e-12)
    assert identity_error(vectors, fitted, most) < 1e-9
    found = sorted((r["vec_id"], r["whitened"]) for r in whiten(vectors, fitted, most).collect())
    assert np.allclose([x for _, x in found], np.asarray(centred @ (v[:, :most] / np.sqrt(e[:most])), dtype=float), atol=1e-9)
    return fitted


def test_components_of_correlated_rows_far_from_zero(spark):
    rng = np.random.default_rng(1)
    block = np.floor(rng.standard_normal((900, 12)) @ rng.standard_normal((12, 12)) * 300).astype(np.int64) + 100_000
    assert check(spark, block).components.shape == (12, 12)


def test_variances_ten_orders_apart(spark):
    rng = np.random.default_rng(2)
    block = np.floor(rng.standard_normal((700, 6)) * [1e8, 1e7, 1e5, 1e4, 1e3, 1e3]).astype(np.int64) + 10**9
    found = check(spark, block).variances
    assert found[0] / found[-1] > 1e9


def test_constant_and_dependent_dimensions_have_no_component(spark):
    rng = np.random.default_rng(3)
    free = rng.integers(0, 1000, (300, 4))
    block = np.column_stack([free, free[:, 0] + free[:, 1], np.full(300, 7)])
    assert check(spark, block).components.shape == (6, 4)


def test_equal_rows_one_row_and_none(spark):
    for block in (np.full((5, 3), 4), np.array([[1, 2, 3]])):
        vectors = vectors_of(spark, block)
        fitted = fit_whitening(vectors)
        assert fitted.components.shape[1] == 0 and identity_error(vectors, fitted, 8) == 0
        assert all(r["whitened"] == [] for r in whiten(vectors, fitted, 8).collect())
    none = vectors_of(spark, np.ones((2, 2))).where("false")
    assert whiten(none, fit_whitening(none), 8).count() == 0


def test_unusable_vectors_are_left_out(spark):
    odd = [None, [], [1.0, None], [1.0, float("nan")], [1.0, float("inf")], [1.0, 2.0, 3.0], [1.0, 2.0], [1.0, 2.0], [0.0, 0.0]]
    rows = spark.createDataFrame([(k, v) for k, v in enumerate(odd)], "vec_id long, embedding array<float>")
    assert sorted(r["vec_id"] for r in usable_vectors(rows, "embedding").collect()) == [6, 7, 8]
    assert usable_vectors(rows.where("vec_id < 5"), "embedding").count() == 0


def test_embeddings_with_odd_rows(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/odd/embeddings.parquet").toPandas()
    usable = [(i, v) for i, v in zip(rows["vec_id"], rows["embedding"], strict=True) if v is not None and np.isfinite(np.array(v, dtype=float)).all()]
    steps = np.floor(np.array([v for _, v in usable], dtype=float) * 1024).astype(np.int64) + 100_000
    found = whitened_vectors(spark, f"{data_dir}/odd").toPandas()
    assert len(found) == 8 * len(usable) and set(found["component"]) == set(range(1, 9))
    n, sums = len(steps), [int(x) for x in steps.sum(axis=0)]
    exact = {int(i): sum((n * int(x) - s) ** 2 for x, s in zip(row, sums, strict=True)) for (i, _), row in zip(usable, steps, strict=True)}
    assert dict(zip(found["vec_id"], found["deviation"], strict=True)) == exact
    total = Fraction(sum(exact.values()), n**3)
    values = np.linalg.eigvalsh(np.cov(steps.T, bias=True))[::-1][:8]
    assert np.allclose(found.groupby("component")["explained"].first(), values / float(total), rtol=1e-9)
    assert set(found["n"]) == {n} and found["identity_error"].nunique() == 1 and found["identity_error"][0] < 1e-9
