"""Chi-square CDF and quantile function, used to derive a few constants for query plans."""

import math


def cdf(value: float, dof: int) -> float:
    """Return the chi-square CDF at ``value`` for ``dof`` degrees of freedom."""
    if value <= 0:
        return 0.0
    half = value / 2
    probability = math.erf(math.sqrt(half)) if dof % 2 else 1.0
    for k in range(dof % 2, dof, 2):
        probability -= math.exp(k / 2 * math.log(half) - half - math.lgamma(k / 2 + 1))
    return probability


def quantile(probability: float, dof: int) -> float:
    """Return the inverse of ``cdf``, computed by bisection."""
    if not 0 < probability < 1:
        raise ValueError(
            f"a probability must lie strictly between 0 and 1, not {probability}"
        )
    low, high = 0.0, 10.0 * dof + 100
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle, dof) < probability else (low, middle)
    return high
