"""Test the general-purpose operators against hand-computed results and NumPy."""

import csv
import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from episurv.operators import quantiles, timeseries
from episurv.operators.changes import compare_versions
from episurv.operators.guards import (
    DataQualityError,
    require_same_count,
    require_unique,
)
from episurv.operators.latest import latest_non_null, get_latest_rows
from episurv.operators.ranking import add_row_number_large_groups, top_k
from episurv.operators.reshape import fill_grid, pivot_to_csv_lines
from episurv.operators.smoothing import savgol_smooth
from episurv.operators.timeseries import SeriesSpec
from episurv.session import session_conf
from tests.helpers import days, tuples, values

SERIES = SeriesSpec(("key",), "day")


def make_series_df(spark, **series):
    """Build a DataFrame with one time series per keyword argument and rows three days apart."""
    rows = [
        (key, day, None if y is None else float(y))
        for key, ys in series.items()
        for day, y in zip(days("2022-01-01", len(ys), 3), ys, strict=True)
    ]
    return spark.createDataFrame(rows[::-1], "key string, day date, y double")


def test_latest_row_keeps_nulls_but_latest_non_null_skips_them(spark):
    df = spark.createDataFrame(
        [("a", 1, 5), ("a", 2, None), ("a", 2, None)], "key string, id int, y int"
    )
    assert tuples(get_latest_rows(df, ["key"], "id")) == [("a", 2, None)]
    assert tuples(df.groupBy("key").agg(latest_non_null("y", "id"))) == [("a", 5)]


def test_increments_clip_decreases_to_zero_and_count_rebounds(spark):
    df = make_series_df(spark, a=[5, 8, 7, 0, 12, None, 20])
    for from_zero, first_increment in ((True, 5), (False, 0)):
        increments_df = df.withColumn(
            "rise",
            timeseries.increments_from_cumulative(
                F.col("y"), SERIES, from_zero=from_zero
            ),
        )
        assert values(increments_df, "rise", "day") == [
            first_increment,
            3,
            0,
            0,
            12,
            0,
            0,
        ]


def test_running_aggregates(spark):
    y = F.col("y")
    df = make_series_df(spark, a=[4, None, 2, 6]).withColumns(
        {
            "total": timeseries.running_total(y, SERIES),
            "peak": timeseries.running_max(y, SERIES),
            "mean": timeseries.trailing_mean(y, SERIES, 2),
            "number": timeseries.day_number(SERIES),
        }
    )
    expected = [(1, 4, 4, 4), (4, None, 4, 4), (7, 6, 4, 2), (10, 12, 6, 4)]
    assert tuples(df, "number", "total", "peak", "mean") == expected


def test_weekly_counts_are_upsampled_over_days_ending_on_report_date(spark):
    def upsample(counts, after=None):
        reports = [
            ("a", date(2021, 7, day), float(count)) for day, count in counts.items()
        ]
        df = spark.createDataFrame(reports, "key string, day date, y double")
        return timeseries.upsample_weekly_to_daily(df, SERIES, "y", after)

    with_gap_df = upsample({3: 14, 10: 70, 20: 7})
    assert values(with_gap_df, "daily", "day") == [2, *[10] * 7, *[None] * 3, *[1] * 7]
    assert values(with_gap_df, "total", "day") == [
        *range(2, 73, 10),
        *[None] * 3,
        *range(73, 80),
    ]
    assert values(upsample({1: 7, 4: 14, 9: 21}), "daily", "day") == [2, 2, *[3] * 7]
    assert values(
        upsample({1: 5, 4: 7, 7: 14}, after=date(2021, 7, 1)), "daily", "day"
    ) == [5, 2, 2, 2, 2]


def test_fill_missing_dates_bounds(spark):
    df = make_series_df(spark, a=[1, 2, 3])

    def get_filled_values(**options):
        return values(
            timeseries.fill_missing_dates(df, SERIES, ["y"], **options), "y", "day"
        )

    daily_values = [1, None, None, 2, None, None, 3]
    assert get_filled_values(
        start=F.lit(date(2021, 12, 31)), end=F.lit(date(2022, 1, 8))
    ) == [None, *daily_values, None]
    assert (
        get_filled_values(start=F.lit(date(2022, 1, 5)), end=F.lit(None))
        == daily_values
    )


def test_align_keeps_dates_from_both_tables(spark):
    left_df = make_series_df(spark, a=[1, 2])
    right_df = make_series_df(spark, a=[7], b=[8]).withColumnRenamed("y", "z")
    aligned_df = timeseries.align_daily_tables(SERIES, left_df, right_df)
    assert tuples(aligned_df, "key", "y", "z") == [
        ("a", 1, 7),
        ("a", 2, None),
        ("b", None, 8),
    ]


def smooth_by_polyfit(ys, window, degree):
    non_null = [y for y in ys if y is not None]
    if len(non_null) < window:
        return [None] * len(ys)
    starts = np.clip(np.arange(len(non_null)) - window // 2, 0, len(non_null) - window)
    fitted = (
        np.polyval(np.polyfit(range(window), non_null[s : s + window], degree), i - s)
        for i, s in enumerate(starts)
    )
    return [None if y is None else next(fitted) for y in ys]


@pytest.mark.parametrize(
    ("window", "degree"), [(3, 2), (7, 2), (11, 2), (21, 2), (21, 1), (9, 4), (5, 0)]
)
def test_smoothing_matches_polynomial_fit_per_window(spark, window, degree):
    rng = random.Random(window)
    series = {
        "short": [1, None] * (window - 1),
        "exact": [rng.gauss(0, 9) for _ in range(window)],
        "gappy": [None if i % 5 == 0 else rng.gauss(0, 9) for i in range(61)],
    }
    smoothed_df = savgol_smooth(
        make_series_df(spark, **series),
        SERIES,
        "y",
        "trend",
        window=window,
        degree=degree,
    )
    actual = tuples(smoothed_df, "key", "day", "trend")
    for key, ys in series.items():
        trend = [row[2] for row in actual if row[0] == key]
        assert trend == pytest.approx(smooth_by_polyfit(ys, window, degree), abs=1e-9)


def test_smoothed_spike_is_negative_at_series_edges(spark):
    df = make_series_df(spark, a=[0, 0, 0, 0, 21, 0, 0, 0, 0])
    smoothed_df = savgol_smooth(df, SERIES, "y", "y", window=7, degree=2)
    assert values(smoothed_df, "y", "day") == pytest.approx(
        [-3, 1.5, 4.5, 6, 7, 6, 4.5, 1.5, -3]
    )


@pytest.mark.parametrize(("window", "degree"), [(4, 2), (3, 3), (3, -1)])
def test_smoothing_rejects_invalid_window_or_degree(spark, window, degree):
    with pytest.raises(ValueError, match="window must be odd"):
        savgol_smooth(
            make_series_df(spark, a=[1]),
            SERIES,
            "y",
            "trend",
            window=window,
            degree=degree,
        )


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so that large groups span multiple tasks."""
    with session_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_row_numbers_are_consecutive_for_any_group_size(spark, many_slices):
    df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, nullif(id % 50, 7), 20) key", "id * 7919 % 13 score"
    )
    numbered_pdf = add_row_number_large_groups(
        df, ["key"], [F.desc("score"), "id"]
    ).toPandas()
    sorted_pdf = numbered_pdf.sort_values(["score", "id"], ascending=[False, True])
    assert len(sorted_pdf) == 3000
    assert (
        sorted_pdf.position.tolist()
        == (sorted_pdf.groupby("key", dropna=False).cumcount() + 1).tolist()
    )


def test_top_k_breaks_ties_by_code_point(spark):
    df = spark.createDataFrame(
        [("a", name) for name in ["b", "\U0001f9ea", "Ａ", "B"]],
        "key string, name string",
    )
    assert values(top_k(df, ["key"], ["name"], 3), "name", "position") == [
        "B",
        "b",
        "Ａ",
    ]


def test_exact_quantiles_match_numpy_for_small_and_large_groups(spark, many_slices):
    levels = {
        "least": 0.0,
        "lower": 0.025,
        "median": 0.5,
        "upper": 0.975,
        "greatest": 1.0,
    }
    size = 60_002
    groups = {
        "one": (1, "3"),
        "four": (4, "pow(2, id)"),
        "large": (size, "sin(id)"),
        "tied": (size, "id % 2"),
    }
    df = spark.sql(
        " UNION ALL ".join(
            f"SELECT '{key}' key, double({y}) y FROM range({n})"
            for key, (n, y) in groups.items()
        )
    )
    actual = tuples(quantiles.exact_quantiles(df, ["key"], "y", levels))
    for row, (key, group) in zip(actual, df.toPandas().groupby("key"), strict=True):
        assert row[:2] == (key, len(group))
        assert row[2:] == pytest.approx(
            np.quantile(group.y, list(levels.values())), abs=1e-12
        )


@pytest.mark.parametrize("few_values", [False, True])
def test_quantiles_keep_null_keys_with_skewed_data(spark, many_slices, few_values):
    df = spark.range(150_006).selectExpr(
        "if(id < 5, NULL, 'hot') AS key", "double(id) AS y"
    )
    quantiles_df = quantiles.exact_quantiles(
        df, ["key"], "y", {"median": 0.5}, few_values=few_values
    )
    assert tuples(quantiles_df) == [(None, 5, 2), ("hot", 150_001, 75_005)]


def test_fill_grid_adds_missing_combinations_per_group(spark):
    counts = [("a", 1, "x", 5), ("a", 2, "y", 6), ("b", 3, "z", 7)]
    df = spark.createDataFrame(counts, "key string, week int, label string, n int")
    grid_df = fill_grid(df, ["key"], "week", "label", "n", always=[F.lit("x")])
    assert tuples(grid_df) == sorted(
        [*counts, ("a", 1, "y", 0), ("a", 2, "x", 0), ("b", 3, "x", 0)]
    )


def test_pivot_writes_header_to_every_file_with_many_labels_and_special_characters(
    spark, many_slices, tmp_path
):
    labels = sorted(["a.1", "A.1", "`", 'say "x", y', "", *map(str, range(10_001))])
    cells = [
        (week, label, week * index)
        for week in range(6)
        for index, label in enumerate(labels)
    ]
    df = spark.createDataFrame(cells[::-1], "week int, label string, n int")
    pivot_to_csv_lines(df, "week", "label", "n").write.text(f"{tmp_path}/wide")
    files = [
        list(csv.reader(file.read_text().splitlines()))
        for file in tmp_path.glob("wide/part-*")
    ]
    assert len(files) > 1 and all(
        lines[0] == ["week", *labels] for lines in files if lines
    )
    weekly_rows = sorted(list(map(int, line)) for lines in files for line in lines[1:])
    assert weekly_rows == [
        [week, *[week * index for index in range(len(labels))]] for week in range(6)
    ]


def test_compare_versions_uses_null_safe_equality(spark):
    before_df = spark.createDataFrame(
        [(1, None), (2, None), (3, None)], "id int, y int"
    )
    after_df = spark.createDataFrame([(2, None), (3, 0), (4, None)], "id int, y int")
    actions = values(compare_versions(before_df, after_df, ["id"]), "action", "id")
    assert actions == ["deleted", "unchanged", "updated", "inserted"]


def test_guards_reject_duplicate_keys_and_row_count_changes(spark):
    df = spark.range(3)
    require_unique(df, ["id"], "a join")
    with pytest.raises(DataQualityError, match="a join repeated keys"):
        require_unique(df.union(df), ["id"], "a join")
    with pytest.raises(DataQualityError, match="turned 3 rows into 6"):
        require_same_count(df, df.union(df), "a join")
