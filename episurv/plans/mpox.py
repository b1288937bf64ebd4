"""Mpox in wastewater and in case reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episurv.functions.numeric import finite, floor_at_zero, coalesce_zero
from episurv.operators.joins import join_lookup_table
from episurv.operators.partitioning import repartition_by_key
from episurv.operators.smoothing import savgol_smooth
from episurv.operators.timeseries import (
    SeriesSpec,
    upsample_weekly_to_daily,
    fill_missing_dates,
    increments_from_cumulative,
    sum_by_epiweek,
)
from episurv.plans.wastewater import (
    SITE_KEYS,
    SITE_DAILY_SERIES,
    SITE_SAMPLE_SERIES,
    get_latest_daily_assays,
)
from episurv.plans.zip_cases import get_latest_levels, filter_valid_reports

REGION_DAILY_SERIES = SeriesSpec(("region",), "date")
MAIN_SITE_WINDOW = 11
MINOR_SITE_WINDOW = 3
CASE_WINDOW = 11


def daily_concentration(assays: DataFrame) -> DataFrame:
    """Return the mpox concentration per site and sample date; 0 means below the detection limit."""
    return get_latest_daily_assays(assays, "mpox", finite(F.col("copies")), "copies")


def smooth_concentration(daily: DataFrame) -> DataFrame:
    """Smooth ``daily_concentration``. Only a region's most sampled site has enough data for the long window."""
    sample_counts = daily.groupBy(*SITE_KEYS).count()
    main_sites = sample_counts.groupBy("region").agg(
        F.min_by("site", F.struct(-F.col("count"), "site")).alias("site")
    )
    df = repartition_by_key(daily, *SITE_KEYS).join(
        main_sites.withColumn("is_main", F.lit(True)), SITE_KEYS, "left"
    )
    df = savgol_smooth(
        df, SITE_SAMPLE_SERIES, "copies", "long", window=MAIN_SITE_WINDOW, degree=2
    )
    df = savgol_smooth(
        df, SITE_SAMPLE_SERIES, "copies", "short", window=MINOR_SITE_WINDOW, degree=2
    )
    is_main = F.col("is_main")
    return df.select(
        *SITE_SAMPLE_SERIES.row_key,
        "copies",
        F.when(is_main, MAIN_SITE_WINDOW)
        .otherwise(MINOR_SITE_WINDOW)
        .alias("window_length"),
        floor_at_zero(F.when(is_main, F.col("long")).otherwise(F.col("short"))).alias(
            "copies_rolling"
        ),
        F.col("copies").eqNullSafe(0).alias("below_detection"),
    )


def daily_cases(reports: DataFrame) -> DataFrame:
    """Derive daily and smoothed mpox cases per region from its cumulative reports.

    Increments are summed per week, and each weekly total is spread over its Sunday and the six preceding days.
    """
    cumulative = get_latest_levels(
        filter_valid_reports(reports, "mpox", REGION_DAILY_SERIES), REGION_DAILY_SERIES
    )
    increments = cumulative.withColumn(
        "cases", increments_from_cumulative(F.col("level"), REGION_DAILY_SERIES)
    )
    weekly = sum_by_epiweek(
        increments, REGION_DAILY_SERIES, ["cases"]
    ).withColumnRenamed("epiweek", "date")
    daily = upsample_weekly_to_daily(weekly, REGION_DAILY_SERIES, "cases")
    daily = daily.select(
        *REGION_DAILY_SERIES.row_key, coalesce_zero(F.col("daily")).alias("cases")
    )
    smoothed = savgol_smooth(
        daily,
        REGION_DAILY_SERIES,
        "cases",
        "cases_rolling",
        window=CASE_WINDOW,
        degree=2,
    )
    return smoothed.withColumn("cases_rolling", floor_at_zero(F.col("cases_rolling")))


def _build_site_calendar(samples: DataFrame, cases: DataFrame) -> DataFrame:
    """Expand each site's samples to one row per day over the combined date range of its samples and its region's cases.

    Only the region's first and last case dates are joined, and each site generates its own dates. Joining the daily
    cases by region would cause skew by building the calendars of all of a large region's sites in one task.
    """
    case_date_ranges = cases.groupBy("region").agg(
        F.min("date").alias("cases_from"), F.max("date").alias("cases_to")
    )
    samples = samples.withColumnRenamed("sample_date", "date").withColumn(
        "sampled", F.lit(True)
    )
    value_columns = [
        name for name in samples.columns if name not in SITE_DAILY_SERIES.row_key
    ]
    joined = join_lookup_table(samples, case_date_ranges, "region")
    return fill_missing_dates(
        joined,
        SITE_DAILY_SERIES,
        value_columns,
        start=F.col("cases_from"),
        end=F.col("cases_to"),
    )


def load_vs_cases(load: DataFrame, cases: DataFrame) -> DataFrame:
    """Join each site's concentration with its region's smoothed cases, keeping the days that have either."""
    has_cases = F.col("date").between(F.col("cases_from"), F.col("cases_to"))
    calendar = _build_site_calendar(load, cases).filter(F.col("sampled") | has_cases)
    return calendar.join(cases, REGION_DAILY_SERIES.row_key, "left").select(
        *SITE_DAILY_SERIES.row_key,
        "copies",
        "copies_rolling",
        "below_detection",
        "cases_rolling",
    )


def sampling_calendar(daily: DataFrame, cases: DataFrame) -> DataFrame:
    """Flag whether each site was sampled, and was below the detection limit, on each day of its region's outbreak."""
    return _build_site_calendar(daily, cases).select(
        *SITE_DAILY_SERIES.row_key,
        F.col("sampled").isNotNull().alias("sampled"),
        F.col("copies").eqNullSafe(0).alias("below_limit"),
    )
