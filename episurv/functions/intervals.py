"""Jeffreys intervals for proportions (Brown, Cai and DasGupta, 2001).

Spark has no beta quantile function. Substituting x = sin(a)^2 makes the Beta(k + 1/2, n - k + 1/2) density
proportional to sin(a)^2k * cos(a)^2(n - k), a smooth unimodal function whose width depends only on n. A fixed
Gauss-Legendre quadrature integrates it to near machine precision, so the cost is independent of the sample size.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from episurv.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

NODES, WEIGHTS = np.polynomial.legendre.leggauss(64)
# Integration half-width in units of 1 / sqrt(n). Beyond it, the density is below exp(-40) of its peak.
HALF_WIDTH = 6.5


def jeffreys_interval(
    successes: Column, trials: Column, confidence: float = 0.95
) -> Column:
    """Return the Jeffreys interval as a struct of ``ci_lower`` and ``ci_upper``, both null for null or invalid counts.

    The lower bound is 0 when there are no successes. The upper bound is 1 when there are successes but no failures.
    """
    tail_prob = (1 - confidence) / 2

    @F.pandas_udf("ci_lower double, ci_upper double")
    def bounds(k: pd.Series, n: pd.Series) -> pd.DataFrame:
        counts = pd.DataFrame({"k": k.astype(float), "n": n.astype(float)})
        unique_counts = counts[
            (counts.k >= 0) & (counts.k <= counts.n)
        ].drop_duplicates()
        n_successes = unique_counts.k.to_numpy()
        n_trials = unique_counts.n.to_numpy()
        lower = _beta_quantile(n_successes, n_trials, tail_prob)
        upper = _beta_quantile(n_successes, n_trials, 1 - tail_prob)
        unique_counts = unique_counts.assign(
            ci_lower=np.where(n_successes == 0, 0.0, lower),
            ci_upper=np.where(
                (n_successes == n_trials) & (n_successes > 0), 1.0, upper
            ),
        )
        return counts.merge(unique_counts, on=["k", "n"], how="left")[
            ["ci_lower", "ci_upper"]
        ]

    return bounds(successes.cast("bigint"), trials.cast("bigint"))


def _beta_quantile(k: np.ndarray, n: np.ndarray, probability: float) -> np.ndarray:
    """Compute a Beta(k + 1/2, n - k + 1/2) quantile by Newton's method, starting at the mode to avoid overshooting."""
    k, n = k[:, None], n[:, None]
    mode = np.arctan2(np.sqrt(k), np.sqrt(n - k))
    radius = HALF_WIDTH / np.sqrt(np.maximum(n, 1))
    start = np.maximum(mode - radius, 0)
    end = np.minimum(mode + radius, np.pi / 2)

    def log_density(angle: np.ndarray) -> np.ndarray:
        tiny = np.finfo(float).tiny
        return 2 * (
            k * np.log(np.sin(angle) + tiny) + (n - k) * np.log(np.cos(angle) + tiny)
        )

    def density(angle: np.ndarray) -> np.ndarray:
        return np.exp(log_density(angle) - log_density(mode))

    def unnormalized_cdf(angle: np.ndarray) -> np.ndarray:
        half_length = (angle - start) / 2
        return half_length * (density(start + half_length * (NODES + 1)) * WEIGHTS).sum(
            axis=1, keepdims=True
        )

    target, angle = probability * unnormalized_cdf(end), mode
    for _ in range(12):
        angle = np.clip(
            angle - (unnormalized_cdf(angle) - target) / density(angle), start, end
        )
    return np.sin(angle[:, 0]) ** 2
