"""Test backtested projections against refits on the data available at each as-of date."""

from datetime import date, datetime, timedelta

import pytest

from episurv.jobs.growth import backtest_lineage_projections, fit_lineage_growth
from episurv.jobs.sql import get_equivalent_sql
from tests.helpers import (
    assert_same_rows,
    append_raw_file,
    get_query_plan,
    run_sql,
    tuples,
    write_inputs,
    written_plans,
)


@pytest.fixture(scope="module")
def scores(spark, input_dir):
    return backtest_lineage_projections(spark, input_dir).toArrow()


def test_forecasts_and_outcomes_match_monthly_rebuilds(scores, input_dir):
    expected = run_sql(input_dir, get_equivalent_sql("projection_outcomes"))
    assert expected.num_rows > 0
    assert_same_rows(scores.select(expected.column_names), expected)


def test_forecast_matches_point_in_time_fit(spark, scores, input_dir, tmp_path):
    as_of = date(2023, 8, 1)
    append_raw_file(tmp_path, "sample_lists", run_sql(input_dir, "FROM sample_lists"))
    for table in ("sample_metadata", "lineage_calls"):
        append_raw_file(
            tmp_path,
            table,
            run_sql(input_dir, f"FROM {table} WHERE received_at < DATE '{as_of}'"),
        )
    fits = {
        fit[:2]: fit
        for fit in fit_lineage_growth(spark, str(tmp_path)).dropna().collect()
    }
    rows = [row for row in scores.to_pylist() if row["as_of"] == as_of]
    assert len(rows) == len(fits) > 0
    for row in rows:
        fit, errors = fits[row["region"], row["lineage"]], [None, None]
        if row["later_total"]:
            observed_share = row["later_count"] / row["later_total"]
            errors = [
                fit.now_proportion - observed_share,
                fit.est_proportion - observed_share,
            ]
        actual = [
            row[column]
            for column in ("projected", "projection_error", "no_change_error")
        ]
        assert actual == pytest.approx([fit.now_proportion, *errors], abs=1e-8)


def test_rows_received_at_or_after_midnight_cutoff_only_affect_later_forecasts(
    spark, tmp_path
):
    def make_submission(sample_number, collection_date, received_at):
        location = "Veloria/T/A" if collection_date else "Elsewhere"
        return {
            "sample_id": f"SEQ-{sample_number}",
            "collection_date": str(collection_date),
            "location": location,
            "received_at": received_at,
        }

    before_cutoff = datetime(2023, 1, 31, 23, 59, 59)
    at_cutoff = datetime(2023, 2, 1)
    metadata = [
        make_submission(n, date(2023, 1, 1) + timedelta(n), before_cutoff)
        for n in range(13)
    ]
    metadata += [
        make_submission(12, None, at_cutoff),
        make_submission(20, date(2023, 2, 6), datetime(2023, 3, 1)),
    ]
    calls = [
        {"taxon": f"SEQ-{n}", "lineage": "XY"[n % 2], "received_at": before_cutoff}
        for n in [*range(12), 20]
    ]
    calls.append({"taxon": "SEQ-1", "lineage": "X", "received_at": at_cutoff})
    scores_df = backtest_lineage_projections(
        spark, write_inputs(tmp_path, sample_metadata=metadata, lineage_calls=calls)
    )
    assert tuples(
        scores_df, "as_of", "lineage", "target_date", "later_count", "later_total"
    ) == [
        (date(2023, 2, 1), "X", date(2023, 2, 3), 1, 1),
        (date(2023, 2, 1), "Y", date(2023, 2, 3), 0, 1),
        (date(2023, 3, 1), "X", date(2023, 2, 2), 0, 0),
    ]


def test_fit_udf_runs_once_on_arrays_densified_after_last_shuffle(spark, odd_dir):
    with written_plans() as plans:
        plans.append(get_query_plan(backtest_lineage_projections(spark, odd_dir)))
    (fit_plan,) = (plan for plan in plans if "ArrowEvalPython" in plan)
    assert fit_plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in fit_plan.split("transform(")[0]
