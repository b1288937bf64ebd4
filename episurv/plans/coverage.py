"""Sequencing coverage: the fraction of reported cases that were sequenced.

Cases and sequences are each aggregated to one row per place and day, or per place, before they are joined.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episurv.functions.numeric import coalesce_zero, ratio_or_zero
from episurv.operators.latest import latest_non_null
from episurv.operators.ranking import add_row_number_large_groups, top_k
from episurv.operators.timeseries import (
    SeriesSpec,
    align_daily_tables,
    increments_from_cumulative,
    running_max,
    running_total,
    sum_by_epiweek,
)
from episurv.plans.selection import RECENCY_WINDOWS
from episurv.workspace import materialize

REGION_DAILY_SERIES = SeriesSpec(("region",), "date")
ZIP_DAILY_SERIES = SeriesSpec(("region", "ziptext"), "date")
# ``place`` is an array holding one ZIP code, or an empty array for the whole region.
PLACE_DAILY_SERIES = SeriesSpec(("region", "place"), "date")
# Summing weekly counts divided by 7 introduces floating-point error. Smaller increments are treated as noise.
MIN_INCREMENT = 0.001
TOP_ZIP_LIMIT = 66


def _daily_coverage(
    reported: DataFrame, sequences: DataFrame, series: SeriesSpec
) -> DataFrame:
    """Align each series' non-null ``reported`` totals with its sequences, as both cumulative and daily counts."""
    sequence_counts = sequences.groupBy(
        *series.keys, F.col("collection_date").alias("date")
    ).agg(F.count("*").alias("new_sequences"))
    new_sequences = coalesce_zero(F.col("new_sequences"))
    totals = align_daily_tables(series, reported, sequence_counts).select(
        *series.row_key,
        running_max(F.col("reported"), series).alias("cases"),
        new_sequences.alias("new_sequences"),
        running_total(new_sequences, series).alias("sequences"),
        (F.count("reported").over(series.whole) > 0).alias("reports_cases"),
    )
    increment = F.col("rise")
    return totals.withColumn(
        "rise", increments_from_cumulative(F.col("cases"), series)
    ).withColumn(
        "new_cases", F.when(increment >= MIN_INCREMENT, increment).otherwise(0.0)
    )


def _weekly_fraction(daily: DataFrame, series: SeriesSpec) -> DataFrame:
    weekly = sum_by_epiweek(daily, series, ["new_cases", "new_sequences"]).filter(
        F.col("new_sequences") > 0
    )
    return weekly.withColumn("fraction", F.try_divide("new_sequences", "new_cases"))


def _key_by_zip(sequences: DataFrame) -> DataFrame:
    return sequences.filter(F.col("zipcode").isNotNull()).withColumnRenamed(
        "zipcode", "ziptext"
    )


def _sequence_count_order() -> list[Column]:
    return [F.desc("sequences"), F.asc("ziptext")]


def seqs_per_case(cases: DataFrame, sequences: DataFrame) -> DataFrame:
    """Return new and cumulative cases and sequences per region, for each day that has either.

    The reported total drops whenever a ZIP code misses a day, so ``cases`` is its running maximum.
    """
    cases_by_day = cases.groupBy("region", F.col("updatedate").alias("date"))
    daily = _daily_coverage(
        cases_by_day.agg(coalesce_zero(F.sum("case_count")).alias("reported")),
        sequences,
        REGION_DAILY_SERIES,
    )
    return daily.select(
        "region", "date", "cases", "new_cases", "new_sequences", "sequences"
    )


def seqs_per_case_by_place(
    cases: DataFrame, is_selected: Column, sequences: DataFrame
) -> DataFrame:
    """Compute ``seqs_per_case`` on the selected cases for each region (null ``ziptext``) and each of its ZIP codes.

    A region's ZIP codes are all those it has ever reported cases for, whether or not those cases are selected.
    """

    def explode_places(df: DataFrame, zip_column: str) -> DataFrame:
        places = F.array_distinct(
            F.array(F.array(), F.array_compact(F.array(zip_column)))
        )
        return df.withColumn("place", F.explode(places))

    selected_date = F.when(is_selected, F.col("updatedate")).alias("date")
    cases_by_day = explode_places(cases, "ziptext").groupBy(
        *PLACE_DAILY_SERIES.keys, selected_date
    )
    reported = materialize(
        cases_by_day.agg(coalesce_zero(F.sum("case_count")).alias("reported"))
    )
    known_places = (
        reported.select(*PLACE_DAILY_SERIES.keys)
        .distinct()
        .withColumn("is_known", F.lit(True))
    )
    daily = _daily_coverage(
        reported.dropna(subset="date"),
        explode_places(sequences, "zipcode"),
        PLACE_DAILY_SERIES,
    )
    filtered = daily.join(known_places, list(PLACE_DAILY_SERIES.keys), "left").filter(
        F.col("is_known") | (F.size("place") == 0)
    )
    return filtered.select(
        "region",
        F.get("place", 0).alias("ziptext"),
        "date",
        "cases",
        "new_cases",
        "new_sequences",
        "sequences",
    )


def weekly_sampling_fraction(daily: DataFrame) -> DataFrame:
    """Compute sequences per new case from ``seqs_per_case`` for each week with sequences; null if it has no cases."""
    return _weekly_fraction(daily, REGION_DAILY_SERIES)


def zip_weekly_sampling_fraction(
    zip_cases: DataFrame, sequences: DataFrame
) -> DataFrame:
    """Return the weekly sampling fraction of every ZIP code that reports cases."""
    reported = zip_cases.select(
        *ZIP_DAILY_SERIES.keys,
        F.col("updatedate").alias("date"),
        coalesce_zero(F.col("case_count")).alias("reported"),
    )
    daily = _daily_coverage(reported, _key_by_zip(sequences), ZIP_DAILY_SERIES)
    return _weekly_fraction(daily.filter("reports_cases"), ZIP_DAILY_SERIES)


def zip_coverage(
    zip_cases: DataFrame, sequences: DataFrame, keys: list[str]
) -> DataFrame:
    """Divide sequences by the latest case total for each group that reports cases. ``keys`` must end in ``ziptext``."""
    case_totals = zip_cases.groupBy(*keys).agg(
        latest_non_null("case_count", "updatedate")
    )
    sequence_counts = (
        _key_by_zip(sequences).groupBy(*keys).agg(F.count("*").alias("sequences"))
    )
    num_sequences = coalesce_zero(F.col("sequences"))
    fraction = ratio_or_zero(num_sequences, F.col("case_count"))
    return case_totals.join(sequence_counts, keys, "left").select(
        *keys,
        num_sequences.alias("sequences"),
        "case_count",
        fraction.alias("fraction"),
    )


def zip_summary(zip_cases: DataFrame, sequences: DataFrame) -> DataFrame:
    """Return the coverage of every ZIP code that reports cases, ranked by sequence count within its region."""
    coverage = zip_coverage(zip_cases, sequences, ["region", "ziptext"])
    return add_row_number_large_groups(coverage, ["region"], _sequence_count_order())


def top_zips_by_recency(
    zip_cases: DataFrame,
    sequences: DataFrame,
    windows: Sequence[int] = RECENCY_WINDOWS,
    limit: int = TOP_ZIP_LIMIT,
) -> DataFrame:
    """Return each region's most sequenced ZIP codes per recency window, with coverage relative to all-time cases."""

    def explode_windows(df: DataFrame) -> DataFrame:
        exploded = df.withColumn(
            "window_days", F.explode(F.array(*map(F.lit, windows)))
        )
        return exploded.filter(F.col("days_past") <= F.col("window_days"))

    keys = ["region", "window_days"]
    coverage = zip_coverage(
        explode_windows(zip_cases), explode_windows(sequences), [*keys, "ziptext"]
    )
    return top_k(
        coverage.filter(F.col("sequences") > 0), keys, _sequence_count_order(), limit
    )
