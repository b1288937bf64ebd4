"""Test lineage growth estimates against a per-sequence logistic regression and data with known growth rates."""

import numpy as np
import pytest

from episurv.jobs.growth import fit_lineage_growth, fit_wastewater_advantage
from episurv.operators import logistic_trend
from episurv.plans.lineage_growth import estimate_clinical_growth
from tests.helpers import (
    days,
    read_published,
    query_as_pandas,
    query_as_tuples,
    tuples,
    write_inputs,
)


def find_root(func, bound):
    """Find the root of an increasing function in ``[-bound, bound]`` by bisection."""
    low, high = -bound, bound
    while high - low > 1e-12:
        middle = (low + high) / 2
        low, high = (middle, high) if func(middle) < 0 else (low, middle)
    return low


def fit_reference_regression(t, is_lineage):
    """Solve the per-sequence likelihood equations and return the five estimates, or nulls if there is no solution."""
    lineage_t, other_t = t[is_lineage], t[~is_lineage]
    if not (
        len(other_t)
        and lineage_t.min() < other_t.max()
        and lineage_t.max() > other_t.min()
    ):
        return [None] * 5

    def predict(intercept, rate, day=t):
        return 0.5 + 0.5 * np.tanh((intercept + rate * day) / 2)

    def fit_intercept(rate):
        return find_root(
            lambda intercept: predict(intercept, rate).sum() - len(lineage_t), 2000
        )

    rate = find_root(
        lambda rate: predict(fit_intercept(rate), rate) @ t - lineage_t.sum(), 15
    )
    intercept = fit_intercept(rate)
    design = np.column_stack([np.ones(len(t)), t])
    weight = predict(intercept, rate) * (1 - predict(intercept, rate))
    margin = 1.96 * np.linalg.inv(design.T @ (design * weight[:, None]))[1, 1] ** 0.5
    return [
        rate,
        rate - margin,
        rate + margin,
        predict(intercept, rate, 0),
        predict(intercept, rate, 21),
    ]


def test_clinical_rates_match_per_sequence_regression(spark, input_dir):
    expected = []
    for region, region_pdf in query_as_pandas(
        input_dir, "FROM classified_sequences"
    ).groupby("region"):
        recent_pdf = region_pdf[region_pdf.days_past <= 112]
        totals = region_pdf.lineage.value_counts()
        for lineage, count in sorted(recent_pdf.lineage.value_counts().items()):
            if totals[lineage] > 5:
                estimates = fit_reference_regression(
                    -recent_pdf.days_past.to_numpy(),
                    (recent_pdf.lineage == lineage).to_numpy(),
                )
                expected.append(
                    pytest.approx(
                        (region, lineage, totals[lineage], count, *estimates), abs=1e-8
                    )
                )
    assert expected
    assert tuples(fit_lineage_growth(spark, input_dir)) == expected


def test_growth_rates_with_little_or_no_time_overlap(spark):
    ages = {
        ("alone", "A"): range(6),
        ("touching", "A"): range(6),
        ("touching", "B"): range(5, 11),
        ("overlapping", "A"): [*[0] * 500, 1, 2],
        ("overlapping", "B"): [1, *[112] * 500],
    }
    sequences = [(*key, age) for key in ages for age in ages[key]]
    df = spark.createDataFrame(
        sequences, "region string, lineage string, days_past int"
    )
    rates = {
        (row.region, row.lineage): row.growth_rate
        for row in estimate_clinical_growth(df).collect()
    }
    t = -np.array([*ages["overlapping", "A"], *ages["overlapping", "B"]])
    expected_rate = fit_reference_regression(t, np.arange(len(t)) < 502)[0]
    assert rates == pytest.approx(
        dict.fromkeys(ages)
        | {("overlapping", "A"): expected_rate, ("overlapping", "B"): -expected_rate}
    )


def generate_takeover_samples(region, rate, noise_std, seed):
    """Yield samples from two sites where lineage NEW replaces OLD at the given daily logistic growth rate."""
    rng = np.random.default_rng(seed)
    for t, day in enumerate(days("2023-10-01", 100)):
        for site in [
            site for site, interval in (("north", 3), ("south", 7)) if t % interval == 0
        ]:
            pct = 100 / (1 + np.exp(-rate * (t - 60) + rng.normal(0, noise_std)))
            shares = [
                {"lineage": "NEW", "pct": pct},
                {"lineage": "OLD", "pct": 100 - pct},
            ]
            yield {"region": region, "site": site, "sample_date": day, "shares": shares}


def test_advantage_equals_rate_times_serial_interval(spark, tmp_path):
    inputs = write_inputs(
        tmp_path, wastewater_lineages=generate_takeover_samples("Ashby", 0.06, 0, 0)
    )
    new, old = sorted(
        fit_wastewater_advantage(spark, inputs).where("is_current").collect()
    )
    assert [
        new.advantage,
        new.advantage_lower,
        new.advantage_upper,
        -old.advantage,
    ] == pytest.approx([0.186] * 4)
    assert new.est_proportion == pytest.approx(1 / (1 + np.exp(-0.06 * 39)))
    assert new.advantage_text == "18.6% (18.6%–18.6%)"


def test_bootstrap_intervals_cover_true_advantage_and_ignore_other_regions(
    spark, tmp_path
):
    samples = [
        row
        for i in range(60)
        for row in generate_takeover_samples(f"region {i}", 0.05, 0.4, i)
    ]
    fits = fit_wastewater_advantage(
        spark, write_inputs(tmp_path / "all", wastewater_lineages=samples)
    ).collect()
    new_lineage_fits = [fit for fit in fits if fit.lineage == "NEW" and fit.is_current]
    assert (
        np.mean(
            [
                fit.advantage_lower < 0.155 < fit.advantage_upper
                for fit in new_lineage_fits
            ]
        )
        >= 0.85
    )
    assert (
        max(fit.advantage_upper - fit.advantage_lower for fit in new_lineage_fits)
        < 0.06
    )

    single_region_dir = write_inputs(
        tmp_path / "one",
        wastewater_lineages=generate_takeover_samples("region 7", 0.05, 0.4, 7),
    )
    expected = [
        pytest.approx(tuple(fit)) for fit in sorted(fits) if fit.region == "region 7"
    ]
    assert tuples(fit_wastewater_advantage(spark, single_region_dir)) == expected


@pytest.mark.parametrize(
    ("sample_days", "resamples"),
    [(3, 1000), (6, 1000), (30, 1000), (112, 1000), (30, 7)],
)
def test_bootstrap_bounds_match_fitting_every_resample(
    monkeypatch, sample_days, resamples
):
    rng = np.random.default_rng(sample_days)
    day = -np.sort(rng.choice(112, sample_days, replace=False))
    trials = rng.uniform(50, 300, sample_days)
    log_odds = (
        rng.normal(-1, 2, (40, 1))
        + rng.normal(0, 0.04, (40, 1)) * day
        + rng.normal(0, 1, (40, sample_days))
    )
    successes = trials / (1 + np.exp(-log_odds))
    for row in successes[::2]:
        row[rng.permutation(sample_days)[rng.integers(3, 7) :]] = 0
    weights = rng.multinomial(
        sample_days, np.full(sample_days, 1 / sample_days), (40, resamples)
    ).astype(float)
    maximise = logistic_trend._maximise_likelihood
    fit_counts = []
    estimates = maximise(day, successes, np.tile(trials, (40, 1))).estimates[:, :2]
    rates = [
        maximise(day, w * y, w * trials).estimates[:, 1]
        for w, y in zip(weights, successes, strict=True)
    ]

    def spy_maximise(day, successes, *args):
        fit_counts.append(len(successes))
        return maximise(day, successes, *args)

    monkeypatch.setattr(logistic_trend, "_maximise_likelihood", spy_maximise)
    with np.errstate(all="ignore"):
        bounds = logistic_trend._bootstrap_percentile_bounds(
            day, successes, trials, weights, estimates
        )
    assert bounds == pytest.approx(
        np.nanquantile(rates, [0.025, 0.975], axis=1, method="inverted_cdf").T, abs=1e-9
    )
    assert (
        sample_days < 30 or resamples < 1000 or sum(fit_counts) < 0.2 * 40 * resamples
    )


def test_returned_periods_cover_every_detection_day(spark, input_dir):
    fits = fit_wastewater_advantage(spark, input_dir).collect()
    periods = sorted(
        (fit.region, fit.lineage, fit.last_date, fit.is_current, fit.detection_days)
        for fit in fits
    )
    assert periods == query_as_tuples(input_dir, "FROM advantage_periods")
    assert all(
        fit.converged and (fit.advantage is None or fit.detection_days >= 3)
        for fit in fits
    )
    assert (
        np.mean([fit.advantage is not None for fit in fits if fit.detection_days >= 3])
        > 0.99
    )
    assert all(
        fit.advantage_lower <= fit.advantage <= fit.advantage_upper
        for fit in fits
        if fit.advantage_text
    )


def generate_single_site_samples(percents):
    for day, pct in zip(days("2022-01-01", len(percents)), percents, strict=True):
        shares = [
            {"lineage": "WAVE", "pct": float(pct)},
            {"lineage": "REST", "pct": 100.0 - pct},
        ]
        yield {"region": "Ashby", "site": "north", "sample_date": day, "shares": shares}


def test_past_wave_has_positive_then_negative_advantage(spark, tmp_path):
    log_odds = 3 - 0.06 * np.abs(np.arange(336) - 168)
    inputs = write_inputs(
        tmp_path,
        wastewater_lineages=generate_single_site_samples(100 / (1 + np.exp(-log_odds))),
    )
    fits = tuples(
        fit_wastewater_advantage(spark, inputs).where("lineage = 'WAVE'"),
        "last_date",
        "advantage",
    )
    assert [advantage for _, advantage in fits] == pytest.approx(
        [0.186, 0.186, 0.186, 0, -0.186, -0.186], abs=0.005
    )


def test_four_detections_across_period_boundary_produce_estimate(spark, tmp_path):
    inputs = write_inputs(
        tmp_path,
        wastewater_lineages=generate_single_site_samples(
            [0] * 110 + [1, 2, 4, 8] + [0] * 110
        ),
    )
    fits = (
        fit_wastewater_advantage(spark, inputs)
        .where("lineage = 'WAVE'")
        .orderBy("last_date")
        .collect()
    )
    assert [(fit.detection_days, fit.advantage is not None) for fit in fits] == [
        (2, False),
        (4, True),
        (2, False),
    ]


def test_non_converged_fit_is_reported_with_null_estimate(
    spark, tmp_path, monkeypatch, caplog
):
    monkeypatch.setattr(logistic_trend, "MAX_STEPS", 1)
    inputs = write_inputs(
        tmp_path, wastewater_lineages=generate_single_site_samples([1, 5, 30, 70])
    )
    assert (
        tuples(
            fit_wastewater_advantage(spark, inputs, inputs), "converged", "advantage"
        )
        == [(False, None)] * 2
    )
    assert (
        read_published(spark, inputs, "wastewater_advantage", "not_converged").count()
        == 2
    )
    assert "2 fits did not converge" in caplog.text
