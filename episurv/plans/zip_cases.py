"""Convert irregular cumulative ZIP code reports to daily case counts, and summarize them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episurv.functions.dates import epiweek_start
from episurv.functions.numeric import PER_100K, finite, coalesce_zero
from episurv.operators.joins import join_lookup_table
from episurv.operators.latest import latest_non_null
from episurv.operators.partitioning import repartition_by_key
from episurv.operators.quantiles import approximate_quantiles, exact_quantiles
from episurv.operators.ranking import add_row_number_large_groups
from episurv.operators.timeseries import (
    SeriesSpec,
    upsample_weekly_to_daily,
    increments_from_cumulative,
)
from episurv.plans.lookups import OTHER
from episurv.settings import DEFAULT_SETTINGS, Settings

ZIP_SERIES = SeriesSpec(("region", "ziptext"), "updatedate")
RATE_BAND_QUANTILES = {"rate_lower": 0.025, "rate_median": 0.5, "rate_upper": 0.975}


def filter_valid_reports(
    reports: DataFrame, pathogen: str, series: SeriesSpec
) -> DataFrame:
    """Return one pathogen's reports that have non-null series keys and dates, with the finite count as ``level``."""
    valid_reports = reports.filter(F.col("pathogen") == pathogen).dropna(
        subset=[*series.keys, "updatedate"]
    )
    return valid_reports.select(
        *series.keys,
        F.col("updatedate").cast("date").alias(series.day),
        finite(F.col("case_count")).alias("level"),
        "object_id",
    )


def get_latest_levels(reports: DataFrame, series: SeriesSpec) -> DataFrame:
    """Return the latest non-null ``level`` and its ``object_id`` per series and day.

    A suppressed (null) count never overwrites a known one. The result can be re-aggregated with later reports.
    """
    latest_object_id = F.max(
        F.when(F.col("level").isNotNull(), F.col("object_id"))
    ).alias("object_id")
    return reports.groupBy(*series.row_key).agg(
        latest_non_null("level", "object_id"), latest_object_id
    )


def zip_levels(reports: DataFrame) -> DataFrame:
    """Return the cumulative covid count per ZIP code and report date."""
    return get_latest_levels(
        filter_valid_reports(reports, "covid", ZIP_SERIES), ZIP_SERIES
    )


def zip_increments(levels: DataFrame) -> DataFrame:
    """Add the increase in ``level`` since the previous report. Small counts are suppressed, so null is treated as 0."""
    level = coalesce_zero(F.col("level"))
    by_series = repartition_by_key(levels.drop("object_id"), *ZIP_SERIES.keys)
    return by_series.withColumns(
        {
            "level": level,
            "increment": increments_from_cumulative(level, ZIP_SERIES, from_zero=True),
        }
    )


def daily_counts(levels: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Compute daily ``new_cases`` and their running total ``case_count`` from the output of ``zip_levels``.

    Daily reports are used as is. After the switch to weekly reporting, each report is spread over the seven days
    ending on its date. Totals are not preserved when reports are irregular.
    """
    daily = upsample_weekly_to_daily(
        zip_increments(levels),
        ZIP_SERIES,
        "increment",
        after=settings.last_daily_report,
    )
    return daily.drop("level", "increment").withColumnsRenamed(
        {"daily": "new_cases", "total": "case_count"}
    )


def days_past(settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Return the number of days from ``updatedate`` to the as-of date."""
    return F.datediff(F.lit(settings.as_of), "updatedate").alias("days_past")


def curate_zip_cases(
    levels: DataFrame, directory: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return ``daily_counts`` enriched with each ZIP code's population and catchment, and ``days_past``.

    Unknown ZIP codes get a null population and the catchment 'Other'. The directory is joined before upsampling,
    which multiplies the row count several times.
    """
    enriched = join_lookup_table(
        levels, directory.withColumnRenamed("zip", "ziptext"), "ziptext"
    )
    return daily_counts(enriched, settings).select(
        *ZIP_SERIES.row_key,
        "new_cases",
        "case_count",
        "population",
        F.coalesce("catchment", F.lit(OTHER)).alias("catchment"),
        days_past(settings),
    )


def get_latest_status(zip_cases: DataFrame) -> DataFrame:
    """Return each ZIP code's latest date and latest non-null values, numbered in ZIP code order within each region."""
    value_cols = ["new_cases", "case_count", "population", "catchment"]
    status = zip_cases.groupBy(*ZIP_SERIES.keys).agg(
        F.max("updatedate").alias("updatedate"),
        *[latest_non_null(name, "updatedate") for name in value_cols],
    )
    return add_row_number_large_groups(status, ["region"], ["ziptext"])


def reconcile_totals(
    levels: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each ZIP code's latest total in ``zip_levels`` with the sum of its daily cases."""
    keys = list(ZIP_SERIES.keys)
    reported_totals = (
        zip_increments(levels)
        .withColumn("fell", F.col("level") < F.lag("level").over(ZIP_SERIES.ordered))
        .groupBy(keys)
        .agg(
            F.max_by("level", "updatedate").alias("reported_total"),
            F.sum("increment").alias("increment_total"),
            F.count_if("fell").alias("falls"),
        )
    )
    daily = daily_counts(levels, settings)
    rebuilt_totals = daily.groupBy(keys).agg(
        F.max("case_count").alias("rebuilt_total"),
        F.count_if(F.col("new_cases").isNull()).alias("gap_days"),
    )
    difference = (F.col("rebuilt_total") - F.col("reported_total")).alias("difference")
    return reported_totals.join(rebuilt_totals, keys).select(
        *keys,
        "reported_total",
        "increment_total",
        "rebuilt_total",
        difference,
        "falls",
        "gap_days",
    )


def daily_rates(zip_cases: DataFrame) -> DataFrame:
    """Compute new cases per 100,000 people for each ZIP code and day with known cases and a positive population."""
    return zip_cases.filter(
        F.col("new_cases").isNotNull() & (F.col("population") > 0)
    ).select(
        "region",
        epiweek_start(F.col("updatedate")).alias("epiweek"),
        (F.try_divide("new_cases", "population") * PER_100K).alias("rate"),
    )


def regional_rate_band(zip_cases: DataFrame) -> DataFrame:
    """Compute the exact median and 95% range of the daily rates per region and week."""
    quantiles = exact_quantiles(
        daily_rates(zip_cases), ["region", "epiweek"], "rate", RATE_BAND_QUANTILES
    )
    return quantiles.withColumnRenamed("size", "zip_days")


def overall_rate_band(zip_cases: DataFrame) -> DataFrame:
    """Compute the approximate median and 95% range of the daily rates per week, across all regions."""
    quantiles = approximate_quantiles(
        daily_rates(zip_cases), ["epiweek"], "rate", RATE_BAND_QUANTILES
    )
    return quantiles.withColumnRenamed("size", "zip_days")
