"""Binomial tails against exact fractions and known limits."""

from __future__ import annotations

import random
from fractions import Fraction
from math import comb

import numpy as np

from marketlens.functions.binomial import binomial_tail


def _exact(n: int, k: int, p: Fraction) -> float:
    return float(sum(comb(n, j) * p**j * (1 - p) ** (n - j) for j in range(k, n + 1)))


def test_tails_equal_exact_sums():
    rng = random.Random(4)
    cases = [(n, rng.randint(0, n), Fraction(rng.randint(1, 99), 100)) for n in [0, 1, 2, 5, 15, 16, 17, 40, 300] for _ in range(12)]
    got = binomial_tail(*(np.array(x, float) for x in zip(*cases)))
    assert np.allclose(got, [_exact(*case) for case in cases], rtol=1e-11, atol=0)


def test_certain_and_impossible_outcomes():
    assert binomial_tail(np.array([0, 9, 9, 9, 9.0]), np.array([0, 0, 1, 9, 3.0]), np.array([0.3, 0, 0, 1, 1])).tolist() == [1, 1, 0, 1, 1]


def test_many_trials_keep_their_precision():
    n = 4e8
    tails = binomial_tail(n, np.array([n / 10 + z * (n * 0.09) ** 0.5 for z in (-3, 0, 3, 8)]).round(), 0.1)
    # The normal distribution's tails, which so many trials come close to.
    assert np.allclose(tails, [0.998650, 0.5, 0.00134990, 6.2210e-16], rtol=5e-3)
