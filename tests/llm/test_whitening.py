"""Whitened vectors against a direct eigendecomposition. All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np

from marketlens.llm.whitening import Spectrum, fit_whitening, identity_error, whiten

SCHEMA = "id long, v array<float>, WHITENED string"


def _whole(vector: list) -> list[int]:
    return [math.floor(1024 * float(np.float32(c))) + 100_000 for c in vector]


def test_spectrum_after_updates_equals_direct_solution():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-300, 300, (60, 12)) * rng.integers(0, 2, 12) + 100_000
    vectors = np.vstack([vectors, vectors[:20], np.repeat(vectors[:1], 30, 0)])
    halves = [Spectrum.empty(12), Spectrum.empty(12)]
    for i, v in enumerate(vectors):
        halves[i % 2].add_copies(v, 1)
    halves[0].add(halves[1])
    scatter = np.cov(vectors.T.astype(float), bias=True) * len(vectors)
    assert np.allclose(halves[0].values, np.linalg.eigvalsh(scatter), atol=1e-9 * scatter.max())
    q = halves[0].vectors
    assert np.allclose(q.T @ q, np.eye(12), atol=1e-10) and np.allclose(q * halves[0].values @ q.T, scatter, atol=1e-9 * scatter.max())


def test_whitened_rows(spark):
    rng = np.random.default_rng(2)
    good = (rng.normal(size=(300, 10)) * np.linspace(0.05, 3, 10) @ rng.normal(size=(10, 10))).tolist()
    good += [good[0]] * 150 + [good[7]]
    bad = [None, [], [1.0] * 9, [None] + [0.0] * 9, [math.nan] + [0.0] * 9, [math.inf] * 10, [1e30] * 10]
    vectors = spark.createDataFrame([(i, v, "gone") for i, v in enumerate(good + bad)], SCHEMA).repartition(6)
    model = fit_whitening(vectors, "v", 8)
    rows = whiten(vectors, model, "v").collect()
    assert sorted(r["id"] for r in rows) == list(range(len(good)))

    x = [_whole(v) for v in good]
    n, sums = len(x), [sum(column) for column in zip(*x)]
    away = np.array(x) - np.array(sums) / n
    values, vectors_ = np.linalg.eigh(away.T @ away / n)
    expected = away @ vectors_[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    got = np.array([r["whitened"] for r in sorted(rows, key=lambda r: r["id"])])
    assert np.abs(np.abs(got) - np.abs(expected)).max() < 1e-9
    assert np.allclose(model.variances / model.total, values[::-1][:8] / values.sum(), rtol=1e-10)
    assert all(r["deviation"] == sum((n * a - s) ** 2 for a, s in zip(x[r["id"]], sums)) for r in rows)
    assert identity_error(vectors, model, "v") < 1e-10


def test_without_variance(spark):
    for rows in ([], [(1, [0.5, 1.0], "")], [(i, [0.5, 1.0], "") for i in range(9)]):
        vectors = spark.createDataFrame(rows, SCHEMA)
        model = fit_whitening(vectors, "v")
        got = whiten(vectors, model, "v").collect()
        assert [(r["whitened"], r["deviation"]) for r in got] == [([], 0)] * len(rows) and identity_error(vectors, model, "v") == 0


def test_deviation_beyond_64_bits_is_null(spark):
    vectors = spark.createDataFrame([(i, [x, 0.0], "") for i, x in enumerate([0.0, 2.0**39, 1.0, 2.0])], SCHEMA)
    got = {r["id"]: r["deviation"] for r in whiten(vectors, fit_whitening(vectors, "v"), "v").collect()}
    assert got.keys() == {0, 1, 2, 3} and got[1] is None
