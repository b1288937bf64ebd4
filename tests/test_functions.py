"""Test column expressions against known inputs and expected outputs."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from episurv.functions import captions, dates, growth, numeric, text
from episurv.functions.intervals import jeffreys_interval
from tests.helpers import jeffreys_cdf


def evaluate_column_function(spark, function, data_types, inputs):
    """Apply a column function to each input, which is a value or a tuple of values."""
    rows = [
        (i, *(args if isinstance(args, tuple) else [args]))
        for i, args in enumerate(inputs)
    ]
    schema = ", ".join(
        [
            "place int",
            *[f"c{i} {data_type}" for i, data_type in enumerate(data_types.split())],
        ]
    )
    df = spark.createDataFrame(rows, schema)
    return [
        row[1]
        for row in sorted(
            df.select("place", function(*map(F.col, df.columns[1:]))).collect()
        )
    ]


def assert_function_results(spark, function, data_types, cases):
    assert evaluate_column_function(spark, function, data_types, cases) == list(
        cases.values()
    )


def test_normalize_zip_preserves_digits_and_leading_zeros(spark):
    valid_cases = {
        "92037-1234": "92037",
        "92037:1": "92037",
        " 92037.0 ": "92037",
        "02139": "02139",
    }
    invalid_cases = dict.fromkeys(
        ["", "nan", "92037.00", "9 2", "92037\n", "٩٢", "-1", None]
    )
    assert_function_results(
        spark, text.normalize_zip, "string", valid_cases | invalid_cases
    )


def test_is_missing_zip_distinguishes_missing_from_malformed(spark):
    cases = {
        None: True,
        "  ": True,
        "nan": True,
        " nan :1": True,
        "-12": True,
        "NaN": False,
        "CA": False,
    }
    assert_function_results(spark, text.is_missing_zip, "string", cases)


def test_extract_sample_key_returns_first_number_after_prefix(spark):
    cases = {
        "SEQ-007-R2": "007",
        "run|SEQ-x_SEQ-12_SEQ-3": "12",
        "seq-1": "seq-1",
        "": "",
        None: None,
    }
    assert_function_results(
        spark, lambda name: text.sample_key(name, "SEQ-"), "string", cases
    )


def test_extract_region_returns_third_field_for_matching_continent(spark):
    cases = {
        "V.a/T/Ashby/Town": "Ashby",
        "V.a//Ashby": "Ashby",
        "V.a/T": None,
        "V.a/T//x": None,
        "Via/T/A": None,
    }
    assert_function_results(
        spark, lambda location: text.extract_region(location, "V.a"), "string", cases
    )


def test_parse_population_accepts_thousands_separators(spark):
    cases = {
        " 12,345 ": 12345,
        "0": 0,
        "n/a": None,
        "-5": None,
        "1e3": None,
        "1" * 13: None,
    }
    assert_function_results(spark, text.parse_population, "string", cases)


def test_recode_does_not_chain(spark):
    assert_function_results(
        spark,
        lambda name: text.recode(name, {"a": "b", "b": "c"}),
        "string",
        {"a": "b", "b": "c", None: None},
    )


def test_last_matching_rule_takes_precedence(spark):
    def classify_size(value):
        return text.last_matching_rule(
            F.lit("small"), [(value > 1, "medium"), (value > 2, "large")]
        )

    assert_function_results(
        spark,
        classify_size,
        "int",
        {1: "small", 2: "medium", 3: "large", None: "small"},
    )


def test_split_csv_line_respects_quoted_fields(spark):
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","say ""x""",""': ["a,b", 'say "x"', ""],
        "": [""],
    }
    assert_function_results(spark, text.split_csv_line, "string", cases)


def test_epiweeks_start_on_sunday(spark):
    saturday = date(2022, 1, 1)
    sunday = date(2022, 1, 2)
    monday = date(2022, 1, 3)
    assert_function_results(
        spark,
        dates.epiweek_start,
        "date",
        {saturday: date(2021, 12, 26), sunday: sunday, monday: sunday},
    )


@pytest.mark.parametrize(
    ("parse", "leap_days", "unreadable"),
    [
        (
            dates.parse_year_first,
            ["2024-02-29", "2024-2-29"],
            ["2023-02-29", "2024-02", " 2024-02-29", "2/29/24"],
        ),
        (
            dates.parse_day_first,
            ["29-02-2024"],
            ["29-02-2023", "29-2-2024", "2024-02-29"],
        ),
        (dates.parse_date_stamp, ["20240229"], ["20230229", "2024229", "202402290"]),
        (
            dates.parse_day_of_timestamp,
            ["2024-02-29T23:59:00-08:00", "2024-2-29 00:01"],
            ["NaT", "2024-02"],
        ),
    ],
)
def test_date_parsers_return_null_for_invalid_or_partial_dates(
    spark, parse, leap_days, unreadable
):
    assert_function_results(
        spark,
        parse,
        "string",
        dict.fromkeys(leap_days, date(2024, 2, 29))
        | dict.fromkeys([*unreadable, "", None]),
    )


def test_epoch_millis_are_floored_to_date(spark):
    cases = {
        -1: date(1969, 12, 31),
        86_399_999: date(1970, 1, 1),
        86_400_000: date(1970, 1, 2),
        None: None,
    }
    assert_function_results(spark, dates.day_of_epoch_millis, "bigint", cases)


def test_numeric_functions_handle_null_and_non_finite_values(spark):
    assert_function_results(
        spark,
        numeric.finite,
        "double",
        {1.5: 1.5, math.nan: None, -math.inf: None, None: None},
    )
    assert_function_results(
        spark, numeric.floor_at_zero, "double", {-1.0: 0.0, 2.0: 2.0, None: None}
    )
    assert_function_results(
        spark,
        numeric.ratio_or_zero,
        "int int",
        {(1, 4): 0.25, (0, 0): 0, (None, 4): 0, (1, None): 0, (1, 0): None},
    )


def test_logistic_odds_double_after_doubling_time(spark):
    def share_after_doubling(initial_share, rate):
        return growth.logistic(growth.doubling_time(rate), initial_share, rate)

    cases = {(0.2, 0.38): pytest.approx(1 / 3), (0.0, 0.1): None, (0.2, 0.0): None}
    assert_function_results(spark, share_after_doubling, "double double", cases)


def test_caption_formatting(spark):
    def format_caption(*fractions):
        return captions.format_estimate(
            *[captions.percent_text(fraction, 1) for fraction in fractions]
        )

    cases = {(0.0541, -0.01, 12.3456): "5.4% (-1.0%–1234.6%)", (0.1, None, 0.2): None}
    assert_function_results(spark, format_caption, "double double double", cases)
    assert_function_results(
        spark, captions.day_text, "date", {date(2023, 9, 4): "Sep 04"}
    )


def test_jeffreys_bounds_are_beta_quantiles(spark):
    counts = sorted(
        {
            (k, n)
            for n in (1, 2, 3, 10, 17, 40, 100, 23_000)
            for k in (0, 1, n // 3, n - 1, n)
        }
    )
    for (k, n), (lower, upper) in zip(
        counts,
        evaluate_column_function(spark, jeffreys_interval, "bigint bigint", counts),
        strict=True,
    ):
        assert (
            lower == 0
            if k == 0
            else jeffreys_cdf(lower, k, n) == pytest.approx(0.025, abs=1e-9)
        )
        assert (
            upper == 1
            if k == n
            else jeffreys_cdf(upper, k, n) == pytest.approx(0.975, abs=1e-9)
        )


def test_jeffreys_interval_matches_normal_approximation_for_large_counts(spark):
    [interval] = evaluate_column_function(
        spark, jeffreys_interval, "bigint bigint", [(2 * 10**11, 10**12)]
    )
    assert (np.array(interval) - 0.2) / 4e-7 == pytest.approx([-1.96, 1.96], abs=1e-2)


def test_jeffreys_interval_handles_invalid_counts_and_zero_trials(spark):
    invalid_cases = dict.fromkeys(
        [(3, 2), (-1, 5), (0, -1), (None, 5), (1, None)], (None, None)
    )
    zero_trial_cases = {(0, 0): (0, pytest.approx(math.sin(0.975 * math.pi / 2) ** 2))}
    assert_function_results(
        spark, jeffreys_interval, "bigint bigint", invalid_cases | zero_trial_cases
    )
