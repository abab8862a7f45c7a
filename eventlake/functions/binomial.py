"""Exact tail probabilities of the binomial distribution, also for very many trials."""

from __future__ import annotations

import math

import numpy as np


def _stirling_error(n: int) -> float:
    """What Stirling's formula lacks of log(n!)."""
    if n < 16:
        return math.lgamma(n + 1) - (n + 0.5) * math.log(n) + n - 0.5 * math.log(2 * math.pi)
    return (1 / 12 - (1 / 360 - (1 / 1260 - 1 / 1680 / n**2) / n**2) / n**2) / n


def _deviance(x: int, mean: float) -> float:
    """x * log(x / mean) + mean - x, without cancellation near the mean."""
    d = (x - mean) / mean
    return mean * ((1 + d) * math.log1p(d) - d)


def _probability(k: int, n: int, p: float) -> float:
    """Probability of exactly ``k`` successes (saddle-point form, whose error does not grow with ``n``)."""
    if k == n:
        return math.exp(n * math.log(p))
    log = _stirling_error(n) - _stirling_error(k) - _stirling_error(n - k) - _deviance(k, n * p) - _deviance(n - k, n * (1 - p))
    return math.exp(log) * math.sqrt(n / (2 * math.pi * k * (n - k)))


def at_least(k: int, n: int, p: float) -> float:
    """Probability of ``k`` or more successes in ``n`` independent trials, each with probability ``p``."""
    if k <= 0:
        return 1.0
    if p <= 0 or p >= 1:
        return float(p >= 1)
    if k <= n * p:
        return 1.0 - at_least(n - k + 1, n, 1 - p)
    # Above the mean each further probability is smaller than the one before.
    term, total, i, step = 1.0, 1.0, k, 64
    while i < n and term > 1e-17 * total:
        at = np.arange(i, min(n, i + step), dtype=np.float64)
        terms = term * np.cumprod((n - at) / (at + 1) * (p / (1 - p)))
        total += float(terms.sum())
        term, i, step = float(terms[-1]), i + len(at), min(2 * step, 1 << 16)
    return min(1.0, _probability(k, n, p) * total)
