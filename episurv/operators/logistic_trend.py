"""Logistic regression on time: estimate each label's growth rate relative to the rest of its group.

Spark aggregates the observations to one weight per label and day. Each label is then packed into a single row
with its own daily weights and its group's daily totals, so a group has at most one row per label regardless of
its observation count, and each task fits a whole batch of rows in one vectorized call.
"""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episurv.operators.bootstrap import make_keyed_rng
from episurv.operators.partitioning import repartition_by_key
from episurv.operators.reshape import collect_map
from episurv.shipping import register_pickle_by_value
from episurv.workspace import materialize

register_pickle_by_value(__name__)

# Most fits converge in under ten iterations; a label that barely overlaps the others in time needs a few hundred.
MAX_STEPS = 2000
# Maximum resamples per batch. A batch can span several labels, and exceeds this only if a single label has more.
RESAMPLE_BATCH_SIZE = 16_000
# Grid of offsets from a fitted intercept (log odds), used to bracket the optimal intercept of another resample.
LEVEL_OFFSETS = np.array([-8, -4, -2, -1, -0.5, -0.25, 0, 0.25, 0.5, 1, 2, 4, 8])


class _FitResults(NamedTuple):
    """Per-row estimates (log odds, rate and the rate's standard error) and convergence flags."""

    estimates: np.ndarray
    converged: np.ndarray


def build_daily_profiles(
    daily: DataFrame, keys: Sequence[str], label_col: str, max_days_past: int
) -> DataFrame:
    """Build the ``own`` and ``total`` weight arrays per group and label, covering 0 to ``max_days_past`` days ago.

    ``daily`` has one positive ``weight`` per group, label and ``days_past``, which is null for older observations.
    ``recent_weight`` sums a label's dated rows and ``whole_weight`` sums all its rows. Labels without dated rows are
    dropped. Most labels occur on few days, so the dense arrays are built only after the last shuffle.
    """

    def to_dense_array(map_col: str) -> Column:
        ages = F.sequence(F.lit(0), F.lit(max_days_past))
        return F.transform(
            ages, lambda age: F.coalesce(F.col(map_col)[age], F.lit(0.0))
        )

    is_dated = F.col("days_past").isNotNull()
    labels_df = daily.groupBy(*keys, label_col).agg(
        F.sum("weight").alias("whole_weight"),
        F.sum(F.when(is_dated, F.col("weight"))).alias("recent_weight"),
        F.collect_list(F.when(is_dated, F.struct("days_past", "weight"))).alias(
            "_days"
        ),
    )
    weight_map = F.map_from_arrays("_days.days_past", "_days.weight")
    labels_df = materialize(
        labels_df.where(F.col("recent_weight").isNotNull())
        .withColumn("_own", weight_map)
        .drop("_days")
    )
    exploded_df = labels_df.select(
        *keys, F.explode("_own").alias("days_past", "weight")
    )
    daily_totals_df = exploded_df.groupBy(*keys, "days_past").agg(
        F.sum("weight").alias("weight")
    )
    groups_df = daily_totals_df.groupBy(*keys).agg(
        collect_map("days_past", "weight").alias("_total")
    )
    totals_df = repartition_by_key(groups_df, *keys).select(
        *keys, to_dense_array("_total").alias("total")
    )
    profiles_df = repartition_by_key(labels_df, *keys).join(
        totals_df.hint("merge"), list(keys)
    )
    return profiles_df.withColumn("own", to_dense_array("_own")).drop("_own")


def fit_trend(label_weights: Column, total: Column) -> Column:
    """Return the maximum-likelihood ``log_odds`` on the latest day, the daily ``rate`` and its ``stderr``.

    All three are null under separation, where the likelihood has no maximum because the label occurs only before or
    only after the others. They are also null if the solver fails to converge, the only case where ``converged`` is false.
    """

    @F.pandas_udf("log_odds double, rate double, stderr double, converged boolean")
    def fit_batch(hits: pd.Series, trials: pd.Series) -> pd.DataFrame:
        hits, trials = np.stack(hits), np.stack(trials)
        raw_estimates, converged = _maximise_likelihood(
            -np.arange(hits.shape[1]), hits, trials
        )
        estimates = np.where(np.isfinite(raw_estimates), raw_estimates, np.nan)
        return pd.DataFrame(estimates, columns=["log_odds", "rate", "stderr"]).assign(
            converged=converged
        )

    return fit_batch(label_weights, total)


def bootstrap_rate(
    key: Column, label_weights: Column, total: Column, resamples: int, seed: int
) -> Column:
    """Return the ``lower`` and ``upper`` bounds of the rate's 95% bootstrap percentile interval.

    Whole days are resampled because observations from the same day are not independent. A bound is null if its
    percentile falls on an unbounded rate, or if ``label_weights`` is null. Sampling depends only on the seed and the
    string ``key``. Rows with the same ``total`` are batched together, so keeping them adjacent improves performance.
    """

    def sample_day_counts(rng_key: str, num_days: int) -> np.ndarray:
        return make_keyed_rng(seed, (rng_key,)).multinomial(
            num_days, np.full(num_days, 1 / num_days), resamples
        )

    @F.pandas_udf("lower double, upper double")
    def compute_intervals(
        rng_keys: pd.Series, hits: pd.Series, trials: pd.Series
    ) -> pd.DataFrame:
        rng_keys, hits, trials = rng_keys.to_numpy(), hits.to_numpy(), trials.to_numpy()
        bounds = np.full((len(rng_keys), 2), np.nan)
        rows_by_total = defaultdict(list)
        for row in np.flatnonzero(pd.notna(hits)):
            rows_by_total[trials[row].tobytes()].append(row)
        labels_per_batch = max(1, RESAMPLE_BATCH_SIZE // resamples)
        for rows in map(np.array, rows_by_total.values()):
            ages = np.flatnonzero(trials[rows[0]])
            weights = np.stack(hits[rows])[:, ages]
            totals = trials[rows[0]][ages]
            estimates = _maximise_likelihood(
                -ages, weights, np.broadcast_to(totals, weights.shape)
            ).estimates[:, :2]
            finite_indices = np.flatnonzero(np.isfinite(estimates).all(axis=1))
            for start in range(0, len(finite_indices), labels_per_batch):
                batch = finite_indices[start : start + labels_per_batch]
                draws = np.array(
                    [
                        sample_day_counts(rng_key, len(ages))
                        for rng_key in rng_keys[rows[batch]]
                    ],
                    float,
                )
                with np.errstate(all="ignore"):
                    bounds[rows[batch]] = _bootstrap_percentile_bounds(
                        -ages, weights[batch], totals, draws, estimates[batch]
                    )
        return pd.DataFrame(
            np.where(np.isfinite(bounds), bounds, np.nan), columns=["lower", "upper"]
        )

    return compute_intervals(key, label_weights, total)


def _bootstrap_percentile_bounds(
    day: np.ndarray,
    hits: np.ndarray,
    trials: np.ndarray,
    draws: np.ndarray,
    estimates: np.ndarray,
) -> np.ndarray:
    """Return the exact 2.5% and 97.5% quantiles of each label's resampled rates, given the day weights in ``draws``.

    Only the tails determine these quantiles. The resamples predicted to be most extreme are fitted first, giving an
    inner bound on each quantile. The rest are fitted only if they cannot be proved to lie between the two bounds.
    """
    num_labels, resamples, _ = draws.shape
    fits = np.full((num_labels, resamples, 2), np.nan)
    rates = fits[:, :, 1]

    def fit_resamples(mask: np.ndarray) -> None:
        label_indices = mask.nonzero()[0]
        weights = draws[mask]
        result = _maximise_likelihood(
            day,
            weights * hits[label_indices],
            weights * trials,
            estimates[label_indices],
        )
        fits[mask] = result.estimates[:, :2]

    tail_size = resamples // 40 + 1
    shifts = _approximate_rate_shifts(day, hits, trials, draws, estimates)
    num_candidates = min(tail_size * 4 // 3, resamples)
    sorted_shifts = np.sort(shifts, axis=1)
    is_likely_inner = (shifts > sorted_shifts[:, [num_candidates - 1]]) & (
        shifts < sorted_shifts[:, [-num_candidates]]
    )
    fit_resamples(~is_likely_inner)
    low, high = (
        fits[
            np.arange(num_labels),
            np.argpartition(sign * rates, tail_size - 1)[:, tail_size - 1],
        ]
        for sign in (1, -1)
    )
    is_above = (low[:, 1:] == -np.inf) | (
        _compare_resample_rates(day, hits, trials, draws, low) > 0
    )
    is_below = (high[:, 1:] == np.inf) | (
        _compare_resample_rates(day, hits, trials, draws, high) < 0
    )
    is_inner = is_likely_inner & is_above & is_below
    fit_resamples(is_likely_inner & ~is_inner)
    imputed_rates = np.where(is_inner, np.clip(0, low[:, 1:], high[:, 1:]), rates)
    return np.nanquantile(
        imputed_rates, [0.025, 0.975], axis=1, method="inverted_cdf"
    ).T


def _approximate_rate_shifts(
    day: np.ndarray,
    hits: np.ndarray,
    trials: np.ndarray,
    draws: np.ndarray,
    estimates: np.ndarray,
) -> np.ndarray:
    """Approximate each resample's rate offset from its label's fitted rate using a single Newton step.

    A resample with fewer hits or misses than expected has a flatter likelihood, so its step is scaled up accordingly.
    """
    prob = 1 / (1 + np.exp(-estimates[:, :1] - estimates[:, 1:] * day))
    expected = trials * prob
    curvature = trials * prob * (1 - prob)
    residual = hits - expected
    terms = [
        residual,
        residual * day,
        curvature,
        curvature * day,
        curvature * day**2,
        expected,
        trials - expected,
    ]
    grad_intercept, grad_rate, w0, w1, w2, expected_hits, expected_misses = (
        np.stack(terms, axis=1) @ draws.mT
    ).swapaxes(0, 1)
    curvature_scale = (1 + grad_intercept / expected_hits) * (
        1 - grad_intercept / expected_misses
    )
    return np.where(
        curvature_scale > 1e-9,
        (w0 * grad_rate - w1 * grad_intercept) / (w0 * w2 - w1**2) / curvature_scale,
        0,
    )


def _compare_resample_rates(
    day: np.ndarray,
    hits: np.ndarray,
    trials: np.ndarray,
    draws: np.ndarray,
    reference_fits: np.ndarray,
) -> np.ndarray:
    """Compare each resample's rate with its label's reference rate: 1 if provably above, -1 if provably below, else 0.

    The log-likelihood is concave, so this is the sign of its slope in the rate at the optimal intercept for that rate.
    All resamples share a grid of intercepts, so their slopes take one matrix product, and each slope is interpolated
    within a grid interval of width d. The fractional changes in the days' expected hits across that interval differ
    by at most tanh(d / 4), which bounds the interpolation error by Cauchy-Schwarz.
    """
    signs = np.zeros(draws.shape[:2])
    resamples = draws.shape[1]
    powers = np.vander(day, 3, increasing=True).T
    error_factors = np.tanh(np.diff(LEVEL_OFFSETS) / 4) / 2
    tolerance = 1e-6 * trials.sum()
    for label in np.flatnonzero(np.isfinite(reference_fits).all(axis=1)):
        intercept, rate = reference_fits[label]
        residuals = hits[label] - trials / (
            1 + np.exp(-intercept - LEVEL_OFFSETS[:, None] - rate * day)
        )
        moments = (powers[:, None] * residuals).reshape(-1, len(day)) @ draws[label].T
        num_below = (moments[: len(residuals)] > 0).sum(axis=0)
        bracket = num_below.clip(1, len(residuals) - 1) - 1
        flat_indices = bracket * resamples + np.arange(resamples)
        left, right = (
            moments.reshape(3, -1).take(flat_indices + shift, axis=1)
            for shift in (0, resamples)
        )
        w0, w1, w2 = left - right
        slope = left[1] - left[0] * w1 / w0
        error = error_factors[bracket] * np.sqrt(w0 * w2 - w1**2) + tolerance
        signs[label] = np.where(
            (num_below == bracket + 1) & (np.abs(slope) > error), np.sign(slope), 0
        )
    return signs


def _maximise_likelihood(
    day: np.ndarray,
    hits: np.ndarray,
    trials: np.ndarray,
    start: np.ndarray | float = 0.0,
) -> _FitResults:
    """Fit a logistic trend to each row. Separated rows get an infinite rate, and rows that do not converge get NaN."""

    def get_day_range(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.where(mask, day, np.inf).min(axis=1), np.where(
            mask, day, -np.inf
        ).max(axis=1)

    (first_hit, last_hit), (first_miss, last_miss) = get_day_range(
        hits > 0
    ), get_day_range(trials > hits)
    only_after = first_hit >= last_miss
    only_before = last_hit <= first_miss
    estimates = np.full((len(hits), 3), np.nan)
    estimates[only_after & ~only_before, 1] = np.inf
    estimates[only_before & ~only_after, 1] = -np.inf
    has_overlap = ~only_after & ~only_before
    initial_params = np.broadcast_to(start, (len(hits), 2))
    with np.errstate(all="ignore"):
        estimates[has_overlap] = _fit_newton(
            day.astype(float),
            hits[has_overlap],
            trials[has_overlap],
            initial_params[has_overlap],
        )
    return _FitResults(estimates, converged=~has_overlap | np.isfinite(estimates[:, 1]))


def _fit_newton(
    day: np.ndarray, hits: np.ndarray, trials: np.ndarray, initial_params: np.ndarray
) -> np.ndarray:
    """Run damped Newton's method on all rows at once, iterating each row until it converges.

    A step whose largest change to any day's log odds is d is damped to log(1 + d), which never overshoots (Sun
    and Tran-Dinh, 2019).
    """
    powers = np.vander(day, 3, increasing=True)
    endpoints = np.array([[1, 1], [day.min(), day.max()]])
    observed = hits @ powers[:, :2]
    estimates = np.column_stack([initial_params, np.full(len(hits), np.nan)])
    active_rows = np.arange(len(hits))
    for _ in range(MAX_STEPS):
        prob = 1 / (1 + np.exp(-estimates[active_rows, :2] @ powers[:, :2].T))
        expected = trials[active_rows] * prob
        grad_intercept, grad_rate = (observed[active_rows] - expected @ powers[:, :2]).T
        w0, w1, w2 = ((expected * (1 - prob)) @ powers).T
        determinant = w0 * w2 - w1**2
        step = (
            np.column_stack(
                [
                    w2 * grad_intercept - w1 * grad_rate,
                    w0 * grad_rate - w1 * grad_intercept,
                ]
            )
            / determinant[:, None]
        )
        max_change = np.abs(step @ endpoints).max(axis=1) + np.finfo(float).tiny
        estimates[active_rows, :2] += (
            step * (np.log1p(max_change) / max_change)[:, None]
        )
        estimates[active_rows, 2] = np.sqrt(w0 / determinant)
        active_rows = active_rows[max_change > 1e-7]
        if not len(active_rows):
            break
    estimates[active_rows] = np.nan
    return estimates
