"""Tail probabilities of the binomial distribution, accurate for any number of trials."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def _factorial_error(n: np.ndarray) -> np.ndarray:
    """What Stirling's formula leaves out of log(n!)."""
    small = np.array([0.0] + [math.lgamma(k + 1) - (k + 0.5) * math.log(k) + k - 0.5 * math.log(2 * math.pi) for k in range(1, 16)])
    m = np.maximum(n, 16.0)
    series = (1 / 12 - (1 / 360 - (1 / 1260 - 1 / 1680 / m**2) / m**2) / m**2) / m
    return np.where(n < 16, small[np.minimum(n, 15).astype(int)], series)


def _probability(n: np.ndarray, k: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Chance of exactly ``k`` successes, from how far k is from its mean, so that no large logarithms cancel."""

    def deviance(x: np.ndarray, mean: np.ndarray) -> np.ndarray:
        return x * np.log1p((x - mean) / mean) - (x - mean)

    q = 1 - p
    inner = (k > 0) & (k < n)
    i, m = np.where(inner, k, 1.0), np.where(inner, n, 2.0)
    log = _factorial_error(m) - _factorial_error(i) - _factorial_error(m - i) - deviance(i, m * p) - deviance(m - i, m * q)
    middle = np.exp(log) * np.sqrt(m / (2 * np.pi * i * (m - i)))
    return np.where(inner, middle, np.where(k == 0, np.exp(n * np.log1p(-p)), p**n))


def _fraction(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Continued fraction of the incomplete beta function; it converges fast below the mean of the distribution."""
    tiny = 1e-300
    c, d = np.ones_like(x), 1 / np.maximum(1 - (a + b) * x / (a + 1), tiny)
    value = d.copy()
    m = 0
    while True:
        m += 1
        for step in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)), -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            d = 1 + step * d
            c = 1 + step / c
            d, c = 1 / np.where(np.abs(d) < tiny, tiny, d), np.where(np.abs(c) < tiny, tiny, c)
            value *= d * c
        if np.all(np.abs(d * c - 1) < 1e-15) or m > 1_000_000:
            return value


def binomial_tail(trials: np.ndarray, successes: np.ndarray, rate: np.ndarray) -> np.ndarray:
    """Probability of at least ``successes`` in ``trials`` independent trials that succeed at ``rate``."""
    n, k, p = (np.asarray(x, float) for x in np.broadcast_arrays(trials, successes, rate))
    out = np.where(k <= 0, 1.0, np.where((k > n) | (p <= 0), 0.0, 1.0))
    open_ = (k > 0) & (k <= n) & (p > 0) & (p < 1)
    n, k, p = n[open_], k[open_], p[open_]
    if len(n):
        a, b = k, n - k + 1
        upper = p < (a + 1) / (a + b + 2)
        # Above the mean the tail itself is summed, below it what the tail lacks.
        sides = np.where(upper, a, b), np.where(upper, b, a), np.where(upper, p, 1 - p)
        first = np.where(upper, _probability(n, k, p) * (1 - p), _probability(n, k - 1, p) * p)
        part = first * _fraction(*sides)
        out[open_] = np.where(upper, part, 1 - part)
    return out


def at_least(successes: Column, trials: Column, rate: Column) -> Column:
    """Column form of ``binomial_tail``."""

    @F.pandas_udf("double")
    def tail(k: pd.Series, n: pd.Series, p: pd.Series) -> pd.Series:
        return pd.Series(binomial_tail(n.to_numpy(), k.to_numpy(), p.to_numpy()))

    return tail(successes.cast("double"), trials.cast("double"), rate.cast("double"))
