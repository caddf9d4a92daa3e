"""Whitening against numpy, and its exact parts against plain formulas."""

from __future__ import annotations

import numpy as np
from tidepool.llm import whitening

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, x STRING, at INT, n INT"


def _table(spark, vectors):
    return spark.createDataFrame([(i, v, "kept", 1, 2) for i, v in enumerate(vectors)], SCHEMA)


def test_whitened_vectors_match_numpy(spark):
    rng = np.random.default_rng(4)
    good = (rng.normal(size=(80, 20)) * np.linspace(0.2, 3, 20)).astype(np.float32).tolist()
    odd = [None, [], [1.0] * 19 + [None], [1.0] * 19 + [float("nan")], [float("inf")] * 20, [1.0] * 3, [3e38] * 20]
    vectors = good + good[:30] + odd
    got = whitening.whiten(_table(spark, vectors)).collect()
    assert {r.vec_id for r in got} == set(range(110)) and len(got) == 110 * 16
    x = np.floor(64 * np.array(good, float))
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / 80)
    expected = (centred @ axes / np.sqrt(values))[:, ::-1]
    own = np.zeros((110, 16))
    for r in got:
        own[r.vec_id, r.component - 1] = r.whitened
        assert r.n == 80 and r.identity_error < 1e-9
        assert abs(r.explained - values[-r.component] / values.sum()) < 1e-12
        by = 80 * x[r.vec_id % 80] - x.sum(axis=0)
        assert r.deviation == int((by ** 2).sum())
    signs = np.sign((own[:80] * expected[:, :16]).sum(axis=0))
    assert np.allclose(own[:80] * signs, expected[:, :16], atol=1e-9) and np.allclose(own[80:], own[:30])


def test_equal_and_missing_variances(spark):
    # the corners of a cube, with one entry that never changes and one that repeats another
    corners = [[float(i & 1), float(i >> 1 & 1), float(i >> 2), 0.5, float(i >> 2)] for i in range(8)]
    got = whitening.whiten(_table(spark, corners)).collect()
    assert len(got) == 8 * 3
    assert np.allclose(sorted({(r.component, r.explained) for r in got}), [(1, 0.5), (2, 0.25), (3, 0.25)])
    assert all(r.identity_error < 1e-12 for r in got)
    for nothing in ([], [None], [[1.0, 2.0]] * 3):
        assert whitening.whiten(_table(spark, nothing)).count() == 0


def test_large_entries_are_exact(spark):
    vectors = [[2.0 ** 50, 1.0], [-(2.0 ** 50), 2.0], [2.0 ** 49, -7.0]]
    n, sums, scatter = whitening.moments(spark.createDataFrame([([int(64 * c) for c in v],) for v in vectors], "x ARRAY<BIGINT>"), "x")
    x = np.array([[int(64 * c) for c in v] for v in vectors], object)
    assert n == 3 and sums == list(x.sum(axis=0)) and (scatter == 3 * x.T @ x - np.outer(x.sum(axis=0), x.sum(axis=0))).all()
    assert {r.deviation for r in whitening.whiten(_table(spark, vectors)).collect()} == {None}


def test_characteristic_polynomials(spark):
    rng = np.random.default_rng(6)
    x = rng.integers(-9, 9, (12, 6)).astype(object)
    x[:, 3] = 0
    scatter = x.T @ x
    poly = whitening.characteristic_polynomial(spark, scatter)
    roots = np.linalg.eigvalsh(scatter.astype(float))
    assert np.allclose(np.array(poly, float), np.poly(roots)[::-1], rtol=1e-6, atol=1e-3 * max(map(abs, poly)) * 1e-6) and poly[0] == 0
    found, bits = whitening.largest_roots(poly, 9)
    assert np.allclose([r / 2 ** bits for r, m in found for _ in range(m)], roots[::-1][:5])
    assert whitening.polynomial_modulo(np.diag([2, 2, 5]).astype(object), 101).tolist() == [-20 % 101, 24, -9 % 101, 1]
