"""Least-squares fits of logistic curves, one per series.

Spark aggregates each series to one row per day and passes it to a task, which fits it in NumPy. A failed fit
is reported in that series' output row and does not affect the other series.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from episurv.functions.growth import LogisticComponent
from episurv.operators.partitioning import repartition_by_key
from episurv.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Bounds on each wave's (log odds on day 0, daily rate). The log-odds bounds keep the initial share strictly between
# 0 and 1 in double precision. Any rate above 10 is effectively a step function.
WAVE_LOWER_BOUNDS = (-600.0, 0.0)
WAVE_UPPER_BOUNDS = (30.0, 10.0)
MAX_STEPS = 1000


def fit_logistic_mixtures(
    points_df: DataFrame,
    keys: Sequence[str],
    waves: Sequence[LogisticComponent],
    start: Sequence[float],
) -> DataFrame:
    """Fit a sum of logistic waves to the ``day`` and ``share`` of each series with more points than parameters.

    ``start`` and the output ``params`` and ``stderr`` list the initial share and rate of each wave.
    ``stderr`` is null if any parameter is not identifiable. ``converged`` is true if changing a single parameter
    by 1% cannot lower ``sse``, the sum of squared residuals, by 0.1%. ``error_factor`` encodes the full covariance
    in the format expected by ``functions.growth.mixture_stderr``, and is null whenever ``stderr`` is.
    """
    signs = np.array([wave.sign for wave in waves], float)
    delays = np.array([wave.delay for wave in waves], float)

    def fit(day: np.ndarray, share: np.ndarray) -> tuple:
        return _fit_mixture(day[:, None] - delays, signs, share, np.array(start, float))

    schema = "params array<double>, stderr array<double>, sse double, converged boolean, error_factor array<double>"
    return _fit_each_series(points_df, keys, fit, schema, least_points=len(start) + 1)


def fit_single_logistics(
    points_df: DataFrame, keys: Sequence[str], least_points: int
) -> DataFrame:
    """Fit a rising or falling logistic curve to the ``day`` and ``share`` of each series with enough points.

    ``growth_rate``, ``midpoint_day`` and ``sse`` are null if no curve fits better than a constant or a step
    function, the limiting cases of a logistic curve. ``converged`` is false if the optimizer had not converged on
    the returned curve after ``MAX_STEPS`` iterations.
    """
    schema = "growth_rate double, midpoint_day double, sse double, converged boolean"
    return _fit_each_series(points_df, keys, _fit_single_logistic, schema, least_points)


def _fit_each_series(
    points_df: DataFrame,
    keys: Sequence[str],
    fit_fn: Callable[[np.ndarray, np.ndarray], tuple],
    result_schema: str,
    least_points: int,
) -> DataFrame:
    schema = StructType(
        [
            *points_df.select(*keys).schema,
            *StructType.fromDDL(f"n_days int, {result_schema}"),
        ]
    )
    columns = schema.names

    def fit_series(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        if len(pdf) < least_points:
            return pd.DataFrame()
        pdf = pdf.sort_values("day")
        with np.errstate(all="ignore"):
            result = fit_fn(pdf["day"].to_numpy(float), pdf["share"].to_numpy(float))
        return pd.DataFrame([(*key, len(pdf), *result)], columns=columns)

    non_null_df = points_df.select(*keys, "day", "share").dropna(
        subset=["day", "share"]
    )
    return (
        repartition_by_key(non_null_df, *keys)
        .groupBy(*keys)
        .applyInPandas(fit_series, schema)
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def _mixture_and_jacobian(
    theta: np.ndarray, days: np.ndarray, signs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mixture and its Jacobian with respect to ``theta`` (each wave's initial log odds and rate)."""
    log_odds = theta[0::2] + theta[1::2] * days
    slope = signs * _sigmoid(log_odds) * _sigmoid(-log_odds)
    return _sigmoid(log_odds) @ signs, np.stack([slope, slope * days], axis=2).reshape(
        len(days), -1
    )


def _levenberg_marquardt(
    theta: np.ndarray,
    days: np.ndarray,
    signs: np.ndarray,
    share: np.ndarray,
    lower: np.ndarray,
    upper: np.ndarray,
) -> tuple[float, np.ndarray, bool]:
    """Minimize the sum of squared residuals with bounded, damped Gauss-Newton steps (Marquardt, 1963).

    Returns the lowest SSE, the corresponding ``theta``, and whether the optimizer converged.
    """
    fitted, jacobian = _mixture_and_jacobian(theta, days, signs)
    sse = np.sum((share - fitted) ** 2)
    damping = 1.0
    scale = np.full(len(theta), 1e-12)
    for _ in range(MAX_STEPS):
        neg_gradient = jacobian.T @ (share - fitted)
        hessian = jacobian.T @ jacobian
        scale = np.maximum(scale, np.diag(hessian))
        is_free = ~(
            ((theta <= lower) & (neg_gradient < 0))
            | ((theta >= upper) & (neg_gradient > 0))
        )
        step = np.linalg.solve(
            hessian * np.outer(is_free, is_free) + np.diag(damping * scale),
            neg_gradient * is_free,
        )
        if not np.any(np.abs(step) > 1e-12 * np.abs(theta)) or damping > 1e12:
            return sse, theta, True
        trial_theta = np.clip(theta + step, lower, upper)
        trial_fitted, trial_jacobian = _mixture_and_jacobian(trial_theta, days, signs)
        trial_sse = np.sum((share - trial_fitted) ** 2)
        if trial_sse <= sse:
            theta = trial_theta
            fitted = trial_fitted
            jacobian = trial_jacobian
            sse = trial_sse
            damping = max(damping / 3, 1e-10)
        else:
            damping *= 4
    return sse, theta, False


def _fit_mixture(
    days: np.ndarray, signs: np.ndarray, share: np.ndarray, start: np.ndarray
) -> tuple:
    """Fit one mixture. Initial shares span ten orders of magnitude, so they are optimized as log odds."""

    def compute_sse(params: np.ndarray) -> float:
        waves = 1 / (1 + (1 / params[0::2] - 1) * np.exp(-params[1::2] * days))
        return np.sum((share - waves @ signs) ** 2)

    def to_theta(params: np.ndarray) -> np.ndarray:
        return np.where(is_share, np.log(params / (1 - params)), params)

    def to_params(theta: np.ndarray) -> np.ndarray:
        return np.where(is_share, _sigmoid(theta), theta)

    is_share = np.tile([True, False], len(signs))
    lower = np.tile(WAVE_LOWER_BOUNDS, len(signs))
    upper = np.tile(WAVE_UPPER_BOUNDS, len(signs))
    _, fitted_theta, _ = _levenberg_marquardt(
        to_theta(start), days, signs, share, lower, upper
    )
    # Also try the lower bounds: the best fit to an all-zero share is no wave, which the optimizer only approaches.
    params = min([start, to_params(fitted_theta), to_params(lower)], key=compute_sse)
    sse = compute_sse(params)

    perturbations = 1 + 0.01 * np.vstack([np.eye(len(params)), -np.eye(len(params))])
    converged = not any(
        compute_sse(params * perturbation) < 0.999 * sse
        for perturbation in perturbations
    )
    _, jacobian = _mixture_and_jacobian(to_theta(params), days, signs)
    cov_factor = _covariance_factor(jacobian, sse)
    stderr = np.hypot.reduce(cov_factor, axis=0) * np.where(
        is_share, params * (1 - params), 1
    )
    if not np.isfinite(stderr).all():
        return params, None, sse, converged, None
    return params, stderr, sse, converged, cov_factor[np.triu_indices(len(params))]


def _covariance_factor(jacobian: np.ndarray, sse: float) -> np.ndarray:
    """Return an upper triangular R where R'R is the covariance inverse(J'J) * sse / (n - p), or NaN if J'J is singular.

    The parameters are so highly correlated that computing a variance directly from the covariance matrix would
    suffer catastrophic cancellation.
    """
    n_points, n_params = jacobian.shape
    norms = np.linalg.norm(jacobian, axis=0)
    _, singular_values, vt = np.linalg.svd(
        jacobian / np.where(norms > 0, norms, 1), full_matrices=False
    )
    if singular_values[-1] <= singular_values[0] * n_points * np.finfo(float).eps:
        return np.full((n_params, n_params), np.nan)
    return (
        np.linalg.qr(vt / singular_values[:, None], mode="r")
        / norms
        * np.sqrt(sse / (n_points - n_params))
    )


def _fit_single_logistic(day: np.ndarray, share: np.ndarray) -> tuple:
    """Fit one curve, initialized by a grid search over rates and midpoints because the SSE has many local minima."""
    span = day[-1] - day[0]
    magnitudes = np.geomspace(0.1 / span, 4, 16)
    guesses, guess_sses = [], []
    for rate in np.concatenate([-magnitudes[::-1], magnitudes]):
        margin = 8 / abs(rate)
        n_midpoints = int(min(32 + 2 * abs(rate) * span, 512))
        midpoints = np.linspace(day[0] - margin, day[-1] + margin, n_midpoints)
        grid_sses = np.sum(
            (share - _sigmoid(rate * (day - midpoints[:, None]))) ** 2, axis=1
        )
        guesses.append(np.array([-rate * midpoints[grid_sses.argmin()], rate]))
        guess_sses.append(grid_sses.min())
    padded = np.array([np.inf, *guess_sses, np.inf])
    local_minima = np.flatnonzero(
        (padded[1:-1] < padded[:-2]) & (padded[1:-1] <= padded[2:])
    )

    unbounded = np.full(2, np.inf)
    fits = [
        _levenberg_marquardt(
            guesses[i], day[:, None], np.ones(1), share, -unbounded, unbounded
        )
        for i in local_minima
    ]
    sse, (log_odds, rate), converged = min(fits, key=lambda fit: fit[0])
    if sse >= _min_degenerate_sse(share) * (1 - 1e-10) - 1e-20:
        return None, None, None, True
    return rate, -log_odds / rate, sse, converged


def _min_degenerate_sse(share: np.ndarray) -> float:
    """Return the lowest SSE of a constant, or of a step between 0 and 1 with one point at the transition."""
    constant_sse = np.sum((share - np.clip(share.mean(), 0, 1)) ** 2)
    step_sses = []
    for ordered in (share, share[::-1]):
        sq_err_zero = ordered**2
        sq_err_one = (1 - ordered) ** 2
        sse_before = np.cumsum(sq_err_zero) - sq_err_zero
        sse_after = np.cumsum(sq_err_one[::-1])[::-1] - sq_err_one
        step_sses.append(
            np.min(sse_before + (ordered - np.clip(ordered, 0, 1)) ** 2 + sse_after)
        )
    return min(constant_sse, *step_sses)
