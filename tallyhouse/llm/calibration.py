"""Derive thresholds for randomised searches from an acceptable false negative rate."""

import math


def binomial_lower_bound(trials: int, success_prob: float, max_miss_prob: float) -> int:
    """Return the largest ``k`` such that ``P(successes < k) <= max_miss_prob``."""
    if not 0 < max_miss_prob < 1:
        raise ValueError("the chance of a miss must lie between 0 and 1")
    cdf = 0.0
    for k in range(trials):
        cdf += (
            math.comb(trials, k) * success_prob**k * (1 - success_prob) ** (trials - k)
        )
        if cdf > max_miss_prob:
            return k
    return trials


def min_trials_for_success(success_prob: float, max_miss_prob: float) -> int:
    """Return the minimum number of trials such that ``P(all fail) <= max_miss_prob``."""
    return (
        1
        if success_prob >= 1
        else max(math.ceil(math.log(max_miss_prob) / math.log1p(-success_prob)), 1)
    )
