"""Whitening and hard negatives against plain numpy on small vectors made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from topup.llm import eigen, negatives, vectors, whitening

ROWS = "vec_id long, embedding array<float>, label int, n string, vector string"


def rows_of(spark, cases):
    return spark.createDataFrame([(i, e, label, "x", "y") for i, e, label in cases], ROWS)


@pytest.mark.parametrize("size", [1, 2, 3, 7, 40])
def test_leading_eigenvectors(size):
    draw = np.random.default_rng(size)
    axes = np.linalg.qr(draw.standard_normal((size, size)))[0]
    for values in (np.arange(size) + 1.0, np.ones(size), np.repeat([1, 2.0], size)[-size:] + 1e-13,
                   np.r_[np.zeros(size - 1), 5.0]):
        a = (axes * values) @ axes.T
        many = (size + 1) // 2
        found, x = eigen.leading_eigenvectors(a, many)
        assert np.allclose(found, np.sort(values)[::-1][:many], atol=1e-12)
        assert np.allclose(x.T @ x, np.eye(many), atol=1e-12)
        assert np.allclose(a @ x, x * found, atol=1e-10)


def whitened(spark, cases, components=32):
    wide = rows_of(spark, cases).withColumn("vector", vectors.fixed_point(F.col("embedding"), 64, 1_000_000))
    return whitening.whiten(wide, components).collect()


def test_whitened_vectors_equal_numpy(spark):
    draw = np.random.default_rng(3)
    x = draw.standard_normal((60, 5)).astype(np.float32)
    x[:, 4] = x[:, 3]  # one dimension fewer than it looks
    cases = [(i, v.tolist(), 0) for i, v in enumerate(x)] + [(0, x[0].tolist(), 0)]  # a repeated row
    odd = [(90, None, 1), (91, [1.0, None, 1.0, 1.0, 1.0], 1), (92, [1.0] * 4 + [float("nan")], 1),
           (93, [float("-inf")] * 5, None), (94, [1.0], 1)]
    found = whitened(spark, cases + odd)
    whole = np.floor(64 * np.array([v for _, v, _ in cases], float)).astype(int) + 1_000_000
    n, apart = len(whole), len(whole) * whole - whole.sum(axis=0)
    covariance = np.cov(whole.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    assert {r["vec_id"] for r in found} == set(range(60))
    assert {r["component"] for r in found} == {1, 2, 3, 4}
    assert len(found) == 4 * n and {r["n"] for r in found} == {n}
    for r in found:
        i, k = r["vec_id"], -r["component"]
        want = apart[i] / n @ axes[:, k] / np.sqrt(values[k])
        assert abs(abs(r["whitened"]) - abs(want)) < 1e-9
        assert r["deviation"] == (apart[i] ** 2).sum()
        assert abs(r["explained"] - values[k] / values.sum()) < 1e-12
        assert r["identity_error"] < 1e-9


def test_whitening_without_spread_gives_no_rows(spark):
    assert whitened(spark, []) == []
    assert whitened(spark, [(1, None, 1)]) == []
    assert whitened(spark, [(1, [1.0, 2.0], 1), (2, [1.0, 2.0], 1)]) == []


def test_deviation_is_exact_or_null_for_large_numbers(spark):
    rows = spark.createDataFrame([(1, [0]), (2, [3_000_000_001]), (3, [1 << 52])], "vec_id long, vector array<long>")
    found = {r["vec_id"]: r["deviation"] for r in whitening.whiten(rows.where("vec_id < 3")).collect()}
    assert found == {1: 3_000_000_001 ** 2 if 3_000_000_001 ** 2 < 9.2e18 else None,
                     2: 3_000_000_001 ** 2 if 3_000_000_001 ** 2 < 9.2e18 else None}
    assert {r["deviation"] for r in whitening.whiten(rows).collect()} == {None}


@pytest.mark.parametrize("shape", [(1, 1, 1), (17, 33, 50), (64, 64, 64), (3, 40, 90)])
def test_strassen_products(shape):
    draw = np.random.default_rng(1)
    m, k, n = shape
    a, b = draw.integers(-2**25, 2**25, (m, k)), draw.integers(-2**25, 2**25, (k, n))
    assert (negatives.strassen(a, b) == a @ b).all()


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", 4)  # several blocks and tiles
    monkeypatch.setattr(negatives, "TILE_ROWS", 7)
    draw = np.random.default_rng(5)
    x = draw.integers(-2, 3, (80, 4))  # few different values: many ties
    x[40:60] = x[40]
    labels = draw.integers(0, 3, 80)
    labels[79] = 9  # an anchor without positives
    cases = [(i, v.astype(float).tolist(), int(t)) for i, (v, t) in enumerate(zip(x, labels))]
    odd = [(100, None, 1), (110, [1.0, None, 1.0, 1.0], 1), (120, [1.0] * 4, None)]
    found = negatives.mine_hard_negatives(rows_of(spark, cases + odd), "vec_id % 10 = 0 or vec_id = 79", scale=1)
    want = []
    for i in [*range(0, 80, 10), 79]:
        score = x @ x[i]
        order = np.lexsort((np.arange(80), -score))
        for p in [j for j in order if labels[j] == labels[i] and j != i][:5]:
            window = [j for j in order if labels[j] != labels[i] and 80 * score[p] <= 100 * score[j] <= 100 * score[p]]
            want += [(i, p, k + 1, j, score[p], score[j]) for k, j in enumerate(window[:5])]
    assert sorted(tuple(r) for r in found.collect()) == sorted(want) != []


def test_no_anchor_no_negatives(spark):
    assert negatives.mine_hard_negatives(rows_of(spark, []), "true").collect() == []
    assert negatives.mine_hard_negatives(rows_of(spark, [(1, [1.0], 1)]), "true").collect() == []
