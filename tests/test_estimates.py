"""Test that sketches, bootstrap bands, confidence intervals and predictions meet their accuracy guarantees."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from episurv.jobs import coverage, lineages, wastewater
from episurv.jobs.inputs import RawInputs
from episurv.jobs.sql import get_equivalent_sql
from episurv.plans import hepatitis, nowcast
from tests.helpers import (
    assert_same_rows,
    jeffreys_cdf,
    run_sql,
    query_as_pandas,
    query_as_tuples,
    tuples,
)

TRAINING_END = date(2023, 7, 1)


def test_diversity_estimates(spark, input_dir):
    estimates = tuples(lineages.approx_lineage_diversity(spark, input_dir))
    for estimate, exact in zip(
        estimates,
        query_as_tuples(input_dir, "FROM exact_lineage_diversity"),
        strict=True,
    ):
        assert estimate[:4] == exact[:4]
        assert estimate[4:] == pytest.approx(exact[4:], rel=0.05)


def test_approx_band_rank_error_is_within_half_a_percent(spark, input_dir):
    rates_by_week = (
        query_as_pandas(input_dir, "FROM daily_zip_rates").groupby("epiweek").rate
    )
    actual = tuples(coverage.approx_case_rate_band(spark, input_dir))
    for (week, size, *band), (expected_week, rates) in zip(
        actual, rates_by_week, strict=True
    ):
        assert (week, size) == (expected_week, len(rates))
        for quantile, estimate in zip((0.025, 0.5, 0.975), band, strict=True):
            rank_bounds = np.clip(
                [
                    math.floor((quantile - 0.005) * size),
                    math.ceil((quantile + 0.005) * size) + 1,
                ],
                1,
                size,
            )
            low, high = np.sort(rates)[rank_bounds - 1]
            assert low <= estimate <= high


def test_dominant_lineages(spark, input_dir):
    estimates = {
        row[:2]: row[2:]
        for row in tuples(lineages.approx_top_lineages(spark, input_dir))
    }
    for month, lineage, total, count in query_as_tuples(
        input_dir, "FROM monthly_lineage_counts"
    ):
        if (month, lineage) in estimates:
            assert count >= 0.01 * total
            assert estimates.pop((month, lineage)) == (
                total,
                pytest.approx(count, abs=0.01 * total),
            )
        else:
            assert count < 0.02 * total
    assert not estimates


def test_variant_share_intervals(spark, input_dir):
    intervals_df = lineages.variant_share_intervals(spark, input_dir)
    assert_same_rows(
        intervals_df.drop("ci_lower", "ci_upper"),
        run_sql(input_dir, get_equivalent_sql("variant_week_totals")),
    )
    for k, n, lower, upper in set(
        tuples(intervals_df, "sequences", "week_total", "ci_lower", "ci_upper")
    ):
        assert (
            lower == 0 if k == 0 else jeffreys_cdf(lower, k, n) == pytest.approx(0.025)
        )
        assert (
            upper == 1 if k == n else jeffreys_cdf(upper, k, n) == pytest.approx(0.975)
        )


def test_ct_band_matches_larger_reference_bootstrap(spark, input_dir):
    band_df = wastewater.ct_trend_band(spark, input_dir)
    columns = ["region", "site", "sample_date", "ct"]
    daily_pdf = query_as_pandas(input_dir, "FROM ct_daily_means")
    assert_same_rows(
        band_df.select(columns),
        run_sql(input_dir, get_equivalent_sql("ct_daily_means")).select(columns),
    )

    quantile_bounds = {
        "smooth_lower": [0.005, 0.05],
        "smooth_median": [0.43, 0.57],
        "smooth_upper": [0.95, 0.995],
    }
    rng, within_bounds = np.random.default_rng(0), []
    for _, site_pdf in (
        daily_pdf.merge(band_df.toPandas(), on=columns[:3])
        .sort_values("sample_date")
        .groupby(columns[:2])
    ):
        assert (
            site_pdf.smooth_median.isna().tolist() == site_pdf.ct_filled.isna().tolist()
        )
        if site_pdf.ct_filled.notna().all():
            resample_indices = np.sort(
                rng.integers(len(site_pdf), size=(len(site_pdf), 10_000)), axis=0
            )
            resampled = site_pdf.ct_filled.to_numpy()[resample_indices]
            rolling_means = np.array(
                [
                    resampled[max(i - 13, 0) : i + 1].mean(axis=0)
                    for i in range(len(site_pdf))
                ]
            )
            for column, quantiles in quantile_bounds.items():
                low, high = np.quantile(rolling_means, quantiles, axis=1)
                within_bounds.extend(site_pdf[column].between(low - 1e-9, high + 1e-9))
    assert np.mean(within_bounds) >= 0.997


def test_ct_band_depends_on_seed_but_not_row_order_or_other_sites(spark, generated_dir):
    daily_df = wastewater.ct_daily_means(spark, generated_dir)
    site_filter = (
        F.col("site")
        == daily_df.groupBy("site").count().orderBy(F.desc("count")).first().site
    )
    baseline = tuples(hepatitis.ct_trend_band(daily_df).where(site_filter))
    assert (
        tuples(hepatitis.ct_trend_band(daily_df.where(site_filter).orderBy("ct")))
        == baseline
    )
    assert (
        tuples(hepatitis.ct_trend_band(daily_df.where(site_filter), seed=1)) != baseline
    )


def test_nowcast_does_not_leak_future_case_rates_or_loads(spark, generated_dir):
    inputs = RawInputs(spark, generated_dir)
    horizon = date(2023, 10, 1)

    def predict(load_df, rates_df):
        examples_df = nowcast.label_examples(
            nowcast.build_load_features(load_df), rates_df
        )
        return (
            nowcast.predict_holdout(examples_df, TRAINING_END)
            .where(F.col("sample_date") <= horizon)
            .drop("actual")
        )

    def perturb(df, column, condition):
        return df.withColumn(column, F.col(column) * F.when(condition, 9).otherwise(1))

    load_df = perturb(inputs.daily_load, "gene_copies", F.col("sample_date") > horizon)
    rates_df = perturb(
        inputs.catchment_rates, "case_rate", F.col("date") > TRAINING_END
    )
    assert_same_rows(
        predict(load_df, rates_df), predict(inputs.daily_load, inputs.catchment_rates)
    )


def test_nowcast_is_finite_on_edge_case_inputs(spark, odd_dir):
    nowcast_pdf = wastewater.nowcast_cases_from_wastewater(
        spark, odd_dir, date(2024, 1, 12)
    ).toPandas()
    assert (
        len(nowcast_pdf)
        and np.isfinite(nowcast_pdf.predicted).all()
        and (nowcast_pdf.predicted >= 0).all()
    )
