"""Tests for the logistic fits against reference formulas and synthetic curves with known parameters."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from episurv.jobs import growth
from episurv.jobs.sql import get_equivalent_sql
from episurv.operators import curve_fit
from episurv.operators.curve_fit import fit_logistic_mixtures, fit_single_logistics
from episurv.plans.sgtf import BAND_SHIFTS, INITIAL_PARAMS, WAVES, confidence_band
from tests.helpers import (
    assert_same_rows,
    jeffreys_cdf,
    read_published,
    run_sql,
    query_as_pandas,
    tuples,
)

WAVE_START = date(2023, 7, 1)


def mixture(t, p):
    with np.errstate(all="ignore"):
        waves = [
            1 / (1 + (1 / p[i] - 1) * np.exp(-p[i + 1] * (t - 50 * (i == 8))))
            for i in range(0, 10, 2)
        ]
    return waves[0] - waves[1] + waves[2] - waves[3] + waves[4]


def squared_error(points, params):
    return float(
        (
            (points.share_smoothed - mixture(points.ndays.to_numpy(), np.array(params)))
            ** 2
        ).sum()
    )


def load_smoothed_by_region(input_dir):
    return dict(
        list(
            query_as_pandas(
                input_dir, "FROM sgtf_daily WHERE share_smoothed NOT NULL"
            ).groupby("region")
        )
    )


def make_points_df(spark, **series):
    rows = [
        (key, day, float(share))
        for key, shares in series.items()
        for day, share in enumerate(shares, 1)
    ]
    return spark.createDataFrame(rows[::-1], "key string, day int, share double")


def test_weekly_counts_and_intervals(spark, input_dir):
    weekly_df = growth.sgtf_weekly(spark, input_dir)
    assert_same_rows(
        weekly_df.drop("ci_lower", "ci_upper"),
        run_sql(input_dir, get_equivalent_sql("sgtf_weekly_counts")),
    )
    for k, n, lower, upper in tuples(
        weekly_df, "sgtf_all", "total_positive", "ci_lower", "ci_upper"
    ):
        if not 0 <= k <= n:
            assert lower is None and upper is None
        elif 0 < k < n:
            assert [
                jeffreys_cdf(lower, k, n),
                jeffreys_cdf(upper, k, n),
            ] == pytest.approx([0.025, 0.975])


def test_mixture_fit_recovers_known_params_when_batched_with_degenerate_series(spark):
    true_params = [0.003, 0.19, 2e-5, 0.11, 1e-7, 0.09, 1e-8, 0.07, 3e-11, 0.05]
    series = {
        "waves": mixture(np.arange(1, 731), true_params),
        "zeros": [0] * 40,
        "huge": [50] * 11,
        "short": [0.5] * 10,
    }
    batch_fits_df = fit_logistic_mixtures(
        make_points_df(spark, **series), ["key"], WAVES, INITIAL_PARAMS
    )
    fits = {fit.key: fit for fit in batch_fits_df.collect()}
    assert sorted(fits) == ["huge", "waves", "zeros"]
    assert fits["waves"].params == pytest.approx(true_params, rel=1e-6)
    assert all(math.isfinite(fit.sse) and min(fit.params) >= 0 for fit in fits.values())

    single_fit_df = fit_logistic_mixtures(
        make_points_df(spark, waves=series["waves"]), ["key"], WAVES, INITIAL_PARAMS
    )
    assert single_fit_df.collect() == [fits["waves"]]


def test_mixture_fits_are_local_optima(spark, input_dir, tmp_path):
    points_by_region = {
        region: points
        for region, points in load_smoothed_by_region(input_dir).items()
        if len(points) > 10
    }
    fits = growth.fit_sgtf_mixture(spark, input_dir, str(tmp_path)).collect()
    assert sorted((fit.region, fit.n_days) for fit in fits) == [
        (region, len(points_by_region[region])) for region in points_by_region
    ]
    assert np.mean([fit.converged for fit in fits]) >= 0.8
    for fit in fits:
        points = points_by_region[fit.region]
        assert fit.sse == pytest.approx(squared_error(points, fit.params), rel=1e-9)
        assert fit.sse <= squared_error(points, INITIAL_PARAMS)
        perturbed_params = [
            fit.params * (1 + step * unit_vector)
            for unit_vector in np.eye(10)
            for step in (-0.01, 0.01)
        ]
        assert fit.converged == all(
            squared_error(points, params) >= 0.999 * fit.sse
            for params in perturbed_params
        )
    not_converged_df = read_published(spark, str(tmp_path), "sgtf_fit", "not_converged")
    assert tuples(not_converged_df, "region") == sorted(
        (fit.region,) for fit in fits if not fit.converged
    )


def test_standard_errors_match_finite_difference_estimates(spark, generated_dir):
    points_by_region = load_smoothed_by_region(generated_dir)
    for fit in growth.fit_sgtf_mixture(spark, generated_dir).collect():
        t, p = points_by_region[fit.region].ndays.to_numpy(), np.array(fit.params)
        log_jacobian = np.array(
            [
                (mixture(t, p * (1 + h)) - mixture(t, p * (1 - h))) / 2e-6
                for h in 1e-6 * np.eye(10)
            ]
        )
        expected = p * np.sqrt(
            np.diag(np.linalg.inv(log_jacobian @ log_jacobian.T))
            * fit.sse
            / (fit.n_days - 10)
        )
        assert fit.stderr == pytest.approx(expected, rel=1e-5, abs=0)


def test_curve_estimates_and_captions_match_fitted_params(spark, input_dir, tmp_path):
    output_dir = str(tmp_path)
    fits = growth.fit_sgtf_mixture(spark, input_dir, output_dir).collect()
    curves = growth.project_sgtf_curve(spark, input_dir).toArrow()
    estimates = {
        (row.region, row.bound): row
        for row in growth.sgtf_estimates(spark, input_dir, output_dir).collect()
    }
    captions = {
        row.region: row for row in growth.growth_captions(spark, input_dir).collect()
    }
    first_dates = (
        query_as_pandas(input_dir, "FROM sgtf_daily").groupby("region").test_date.min()
    )
    assert_same_rows(
        growth.project_sgtf_curve(spark, input_dir, fit_dir=output_dir), curves
    )
    assert_same_rows(read_published(spark, output_dir, "sgtf", "curve"), curves)
    assert (len(estimates), len(captions)) == (3 * len(fits), len(fits))

    for fit in fits:
        curve = curves.to_pandas().query("region == @fit.region").sort_values("ndays")
        assert curve.date.tolist() == [
            first_dates[fit.region] + timedelta(days=i) for i in range(1500)
        ]
        p = np.array(fit.params)
        stderr = np.array(fit.stderr or [np.nan] * 10)
        shift = stderr * BAND_SHIFTS
        bounds = [
            ("estimate", "fit_y", p, p[9]),
            ("lower", "fit_lower", p + shift, p[9] - stderr[9]),
        ]
        for bound, column, params, rate in [
            *bounds,
            ("upper", "fit_upper", p - shift, p[9] + stderr[9]),
        ]:
            expected_y = np.nan_to_num(
                mixture(np.arange(1, 1501), params),
                nan=np.nan,
                posinf=np.nan,
                neginf=np.nan,
            )
            np.testing.assert_allclose(curve[column], expected_y, rtol=1e-7, atol=1e-9)
            row = estimates[fit.region, bound]
            for threshold, crossing_date in ((0.5, row.date50), (0.99, row.date99)):
                assert crossing_date == min(
                    curve.date[(curve.date > WAVE_START) & (expected_y > threshold)],
                    default=None,
                )
            metrics = np.array(
                [row.growth_rate, row.doubling_time, row.transmission_increase], float
            )
            np.testing.assert_allclose(
                metrics, [rate, math.log(2) / (rate or np.nan), 5.5 * rate]
            )

        def format_caption(
            column,
            format_spec,
            bound_order=("estimate", "lower", "upper"),
            region=fit.region,
        ):
            values = [estimates[region, bound][column] for bound in bound_order]
            return (
                None
                if None in values
                else "{} ({}–{})".format(
                    *[format(value, format_spec) for value in values]
                )
            )

        assert captions[fit.region][4:] == (
            format_caption("date50", "%b %d"),
            format_caption("date99", "%b %d"),
        )
        # Skip very large values: beyond 15 digits, Java pads with zeros while Python prints the exact binary value.
        if not stderr[9] > 1e9:
            assert captions[fit.region][1:4] == (
                format_caption("growth_rate", ".1%"),
                format_caption("doubling_time", ".1f", ("estimate", "upper", "lower")),
                format_caption("transmission_increase", ".0%"),
            )


def complex_step_derivatives(t, p):
    """Differentiate the mixture with respect to each log parameter, using a complex step to avoid cancellation error."""
    return np.array(
        [
            mixture(t, p * (1 + 1e-30j * unit_vector)).imag * 1e30
            for unit_vector in np.eye(10)
        ]
    )


def test_confidence_band_uses_full_covariance_matrix(spark, generated_dir, tmp_path):
    points_by_region = load_smoothed_by_region(generated_dir)
    fits = growth.fit_sgtf_mixture(spark, generated_dir, str(tmp_path)).collect()
    bands = growth.sgtf_confidence_band(spark, generated_dir).toArrow()
    assert_same_rows(
        growth.sgtf_confidence_band(spark, generated_dir, fit_dir=str(tmp_path)), bands
    )
    assert bands.num_rows == 1500 * len(fits) > 0
    for fit in fits:
        band = bands.to_pandas().query("region == @fit.region").sort_values("ndays")
        p = np.array(fit.params)
        fit_jacobian = complex_step_derivatives(
            points_by_region[fit.region].ndays.to_numpy(), p
        )
        projection_jacobian = complex_step_derivatives(np.arange(1500), p)
        covariance = (
            np.linalg.inv(fit_jacobian @ fit_jacobian.T) * fit.sse / (fit.n_days - 10)
        )
        variances = np.einsum(
            "it,ij,jt->t", projection_jacobian, covariance, projection_jacobian
        )
        np.testing.assert_allclose(band.fit_y, mixture(np.arange(1500), p), atol=1e-12)
        np.testing.assert_allclose(
            band.fit_se, np.sqrt(variances), rtol=1e-5, atol=1e-12
        )
        np.testing.assert_allclose(
            band.ci_lower, band.fit_y - 1.96 * band.fit_se, atol=1e-12
        )
        np.testing.assert_allclose(
            band.ci_upper, band.fit_y + 1.96 * band.fit_se, atol=1e-12
        )
        uncorrelated_se = np.linalg.norm(projection_jacobian.T * fit.stderr / p, axis=1)
        assert uncorrelated_se.max() > 3 * band.fit_se.max()


def test_confidence_band_has_95_percent_coverage_on_simulated_curves(spark):
    true_curve = mixture(
        np.arange(1, 731),
        [0.003, 0.19, 2e-5, 0.11, 1e-7, 0.09, 1e-8, 0.07, 3e-11, 0.05],
    )
    noise = np.random.default_rng(0).normal(0, 0.03, (200, 730))
    points = (
        pd.DataFrame(true_curve + noise, columns=range(1, 731))
        .stack()
        .rename_axis(["region", "day"])
        .rename("share")
    )
    fits_df = fit_logistic_mixtures(
        spark.createDataFrame(pa.table(points.reset_index())),
        ["region"],
        WAVES,
        INITIAL_PARAMS,
    )
    band = (
        confidence_band(fits_df.withColumn("first_date", F.lit(WAVE_START)), 730)
        .toArrow()
        .to_pandas()
    )
    is_covered = (band.ci_lower <= true_curve[band.ndays - 1]) & (
        true_curve[band.ndays - 1] <= band.ci_upper
    )
    is_changing = np.abs(np.gradient(true_curve))[band.ndays - 1] > 0.002
    assert (
        0.93 < is_covered[is_changing].mean() < 0.97 and 0.92 < is_covered.mean() < 0.97
    )


def test_fit_without_standard_errors_has_curve_but_null_band(spark, odd_dir):
    has_stderr = {
        fit.region: fit.stderr is not None
        for fit in growth.fit_sgtf_mixture(spark, odd_dir).collect()
    }
    assert not all(has_stderr.values())
    for region, _, _, fit_y, *band in growth.sgtf_confidence_band(
        spark, odd_dir, days=200
    ).collect():
        assert fit_y is not None and (has_stderr[region] or band == [None] * 3)
        assert None in band or band[1] <= fit_y <= band[2]


def test_zero_based_origin_shifts_dates_one_day_later(spark, generated_dir):
    for job in (growth.project_sgtf_curve, growth.sgtf_confidence_band):
        one_based_df, zero_based_df = (
            job(spark, generated_dir, origin=origin) for origin in (1, 0)
        )
        assert tuples(zero_based_df, "region", "date") == tuples(
            one_based_df, "region", "date"
        )
        shifted_curve_df = one_based_df.where("ndays < 1500").withColumn(
            "date", F.date_add("date", 1)
        )
        assert_same_rows(zero_based_df.where("ndays > 0"), shifted_curve_df)
    one_based_df, zero_based_df = (
        growth.sgtf_estimates(spark, generated_dir, origin=origin) for origin in (1, 0)
    )
    shifted_estimates_df = one_based_df.withColumns(
        {column: F.date_add(column, 1) for column in ("date50", "date99")}
    )
    assert_same_rows(
        zero_based_df.where("bound = 'estimate'"),
        shifted_estimates_df.where("bound = 'estimate'"),
    )
    with pytest.raises(ValueError, match="0 or as 1"):
        growth.project_sgtf_curve(spark, generated_dir, origin=2)


def test_single_logistic_recovers_known_params_and_returns_null_for_degenerate_series(
    spark,
):
    t = np.arange(1, 101)
    true_params = {
        "rising": (0.08, 60),
        "falling": (-0.5, 20.5),
        "early": (0.03, 250),
        "steep": (3, 50.3),
    }
    curves = {
        key: 1 / (1 + np.exp(-rate * (t - midpoint)))
        for key, (rate, midpoint) in true_params.items()
    }
    degenerate_series = {"flat": [0.3] * 9, "half": [0.5] * 9, "zero": [0] * 9}
    degenerate_series |= {
        "step": t > 40,
        "step with a point on its edge": [1, 1, 1.1, 0.4, 0, -0.1, 0],
    }
    fits_df = fit_single_logistics(
        make_points_df(spark, **curves, **degenerate_series, short=[0.1, 0.5, 0.9]),
        ["key"],
        7,
    )
    assert {
        fit.key: (fit.growth_rate, fit.midpoint_day) for fit in fits_df.collect()
    } == {
        **{key: pytest.approx(params, rel=1e-7) for key, params in true_params.items()},
        **dict.fromkeys(degenerate_series, (None, None)),
    }


def test_single_logistic_reports_convergence(spark, monkeypatch):
    points_df = make_points_df(
        spark, rising=1 / (1 + np.exp(-0.08 * (np.arange(100) - 60)))
    )
    assert tuples(fit_single_logistics(points_df, ["key"], 7), "converged") == [(True,)]
    monkeypatch.setattr(curve_fit, "MAX_STEPS", 2)
    assert tuples(fit_single_logistics(points_df, ["key"], 7), "converged") == [
        (False,)
    ]


def test_latest_wave_fit_is_at_least_as_good_as_grid_search(spark, input_dir):
    recent_points = {
        region: points[points.test_date > WAVE_START]
        for region, points in load_smoothed_by_region(input_dir).items()
    }
    fits = growth.fit_sgtf_latest_wave(spark, input_dir).collect()
    expected_n_days = {
        region: len(points)
        for region, points in recent_points.items()
        if len(points) >= 7
    }
    assert {fit.region: fit.n_days for fit in fits} == expected_n_days
    assert any(fit.sse is not None for fit in fits)
    for fit in (fit for fit in fits if fit.sse is not None):
        t = np.array(
            [(day - WAVE_START).days for day in recent_points[fit.region].test_date]
        )
        y = recent_points[fit.region].share_smoothed.to_numpy()

        def sse(rate, midpoint, t=t, y=y):
            return ((y - 0.5 - 0.5 * np.tanh(rate * (t - midpoint) / 2)) ** 2).sum(
                axis=-1
            )

        rates = np.outer([-1, 1], np.geomspace(1e-3, 10, 60)).ravel()
        assert fit.sse == pytest.approx(sse(fit.growth_rate, fit.midpoint_day))
        assert fit.sse <= min(
            sse(rate, np.arange(-300, 500, 0.5)[:, None]).min() for rate in rates
        )
        assert fit.doubling_time * fit.transmission_increase == pytest.approx(
            5.5 * math.log(2)
        )
