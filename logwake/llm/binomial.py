"""Exact binomial probabilities and confidence bounds."""

import math

import numpy as np


def binomial_cdf(successes: int, trials: int, p: float) -> float:
    """Return ``P(X <= successes)`` for ``X ~ Binomial(trials, p)``."""
    if successes >= trials or p <= 0:
        return float(successes >= 0)
    if p >= 1:
        return 0.0
    # Terms beyond this radius from the mean are negligible in double precision.
    mean = trials * p
    radius = 40 * math.sqrt(mean * (1 - p)) + 200
    k_min = max(0, int(mean - radius))
    k_max = min(successes, int(mean + radius))
    if k_max < k_min:
        return 0.0
    log_coefficient = (
        math.lgamma(trials + 1)
        - math.lgamma(k_min + 1)
        - math.lgamma(trials - k_min + 1)
    )
    log_first_term = (
        log_coefficient + k_min * math.log(p) + (trials - k_min) * math.log1p(-p)
    )
    counts = np.arange(k_min, k_max)
    log_ratios = np.log((trials - counts) / (counts + 1) * (p / (1 - p)))
    return min(
        1.0, float(np.exp(log_first_term + np.append(0, log_ratios.cumsum())).sum())
    )


def clopper_pearson_upper_bound(successes: int, trials: int, error: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound at confidence level ``1 - error``."""
    low, high = 0.0, 1.0
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if binomial_cdf(successes, trials, mid) > error else (low, mid)
        )
    return high
