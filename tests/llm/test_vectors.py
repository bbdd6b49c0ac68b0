"""Whitening and hard negatives against plain numpy and brute force, on vectors made for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from crewlens.llm.hard_negatives import mine_hard_negatives
from crewlens.llm.whitening import triangular_factor, whiten

SCHEMA = "vec_id long, embedding array<float>, label int, whitened string, id string"


def frame(spark, rows):
    return spark.createDataFrame([(*row, "x", None) for row in rows], SCHEMA).repartition(4)


def test_triangular_factor_of_an_ill_conditioned_matrix():
    rng = np.random.default_rng(1)
    left, right = np.linalg.qr(rng.normal(size=(500, 8)))[0], np.linalg.qr(rng.normal(size=(8, 8)))[0]
    sizes = 10.0 ** -np.arange(0, 12, 1.5)
    tall = left * sizes @ right

    def inner_products(factors):
        q = tall.T
        for factor in factors:
            q = np.linalg.solve(factor.T, q)
        return q @ q.T

    found = np.linalg.svd(triangular_factor(inner_products, 500, 8))[1]
    assert np.allclose(found[:7], sizes[:7], rtol=1e-6)


def test_whitening_matches_numpy(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 6)) * [3, 2, 1, .5, .2, 0] + 1).astype(np.float32)
    rows = [(k, v.tolist(), 1) for k, v in enumerate(vectors)]
    rows += [(k, vectors[0].tolist(), None) for k in range(300, 500)]  # copies carry no weight
    rows += [rows[7], (None, vectors[3].tolist(), 2), (600, None, 1), (601, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1),
             (602, [float("nan")] * 6, 1), (603, [float("inf")] * 6, 1)]
    found = whiten(spark, frame(spark, rows), components=4).collect()
    assert len(found) == 502 and {r.vec_id for r in found} == {None, *range(500)}
    x = np.unique(np.floor(256 * vectors.astype(float)), axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    at = {r.vec_id: r for r in found}
    got = np.array([at[k].whitened for k in range(300)])
    wanted = (np.floor(256 * vectors.astype(float)) - x.mean(axis=0)) @ axes / np.sqrt(values)
    assert np.allclose(np.abs(got), np.abs(wanted), atol=1e-9)
    assert np.allclose(at[0].explained, values / np.cov(x.T, bias=True).trace(), rtol=1e-9)
    assert at[0].n == len(x) and at[0].identity_error < 1e-9 and at[300].whitened == at[0].whitened
    exact = [len(x) * int(v) - int(s) for v, s in zip(np.floor(256 * vectors[5].astype(float)), x.sum(axis=0))]
    assert int(at[5].deviation) == sum(e * e for e in exact)


@pytest.mark.parametrize("rows, kept, directions", [
    ([], 0, 0), ([(1, None, 1)], 0, 0), ([(1, [1.0, 2.0], 1)] * 3, 3, 0),
    ([(1, [1.0, 2.0], 1), (2, [2.0, 4.0], 1), (3, [4.0, 8.0], 1)], 3, 1)])
def test_whitening_of_few_vectors(spark, rows, kept, directions):
    found = whiten(spark, frame(spark, rows)).collect()
    assert len(found) == kept and all(len(r.whitened) == directions for r in found)


def test_deviations_beyond_64_bits_are_exact(spark):
    rows = [(k, [1e6 * k, -1e6 * k], 1) for k in range(60)]
    found = {r.vec_id: int(r.deviation) for r in whiten(spark, frame(spark, rows)).collect()}
    x = [int(np.floor(256 * float(np.float32(1e6 * k)))) for k in range(60)]
    assert found[59] == 2 * (60 * x[59] - sum(x)) ** 2 > 2 ** 63


def brute_force(rows, every):
    """Hard negatives by comparing each anchor with all rows."""
    rows = {k: (np.floor(256 * np.float32(v).astype(float)).astype(np.int64), label) for k, v, label in rows}
    out = []
    for anchor, (a, own) in rows.items():
        if anchor % every:
            continue
        scored = sorted((-int(a @ v), k, label) for k, (v, label) in rows.items() if k != anchor)
        for cost, positive, _ in [s for s in scored if s[2] == own][:5]:
            fits = [s for s in scored if s[2] != own and 50 * cost >= 100 * s[0] >= 95 * cost]
            out += [(anchor, positive, n + 1, s[1], -cost, -s[0]) for n, s in enumerate(fits[:3])]
    return sorted(out)


@pytest.mark.parametrize("dims, size, stretch", [(2, 900, 1.0), (24, 1500, 0.2), (3, 400, 1e6)])
def test_hard_negatives_match_brute_force(spark, monkeypatch, dims, size, stretch):
    rng = np.random.default_rng(dims)
    monkeypatch.setattr("crewlens.llm.hard_negatives.LEAF", 8)
    vectors = rng.normal(size=(size, dims)) * stretch
    vectors[size // 2:size // 2 + size // 4] = vectors[0]  # many ties
    rows = [(k - 20, v.tolist(), int(k % 7 // 2)) for k, v in enumerate(vectors)]
    odd = [rows[5], rows[40], (None, rows[1][1], 1), (5001, None, 1), (5002, rows[1][1], None),
           (5003, [float("nan")] * dims, 1), (5004, [None] * dims, 1), (5050, rows[1][1], 77)]
    wanted = brute_force([*rows, odd[-1]], 50)
    found = mine_hard_negatives(spark, frame(spark, rows + odd), F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, found.collect())) == wanted and len(wanted) > 20


@pytest.mark.parametrize("rows", [[], [(0, [1.0], 1)], [(0, None, None)], [(0, [1.0], 1), (1, [1.0], 1)]])
def test_no_hard_negatives(spark, rows):
    assert mine_hard_negatives(spark, frame(spark, rows), F.col("vec_id") % 50 == 0).count() == 0
