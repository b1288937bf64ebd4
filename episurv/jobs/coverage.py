"""Jobs for reported cases and their sequencing coverage."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from episurv.jobs.inputs import open_inputs
from episurv.plans import coverage, zip_cases
from episurv.plans.selection import NO_FILTER, Selection
from episurv.settings import DEFAULT_SETTINGS, Settings

# Default selection for the filtered view.
PUBLIC_SAMPLES_OF_LAST_YEAR = Selection(
    window_days=365,
    provider=DEFAULT_SETTINGS.public_lab,
    sequencer=DEFAULT_SETTINGS.core_lab,
)


def seqs_per_case(
    spark: SparkSession,
    input_dir: str,
    selection: Selection = NO_FILTER,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return daily and cumulative counts of reported cases and sequenced samples per region."""
    inputs = open_inputs(spark, input_dir, settings)
    return coverage.seqs_per_case(
        inputs.selected_cases(selection), inputs.selected(selection)
    )


def seqs_per_case_filtered(
    spark: SparkSession,
    input_dir: str,
    selection: Selection = PUBLIC_SAMPLES_OF_LAST_YEAR,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return case and sequence counts for each region and each of its ZIP codes, with dashboard filters applied."""
    inputs = open_inputs(spark, input_dir, settings)
    all_time_cases = inputs.selected_cases(replace(selection, window_days=None))
    return coverage.seqs_per_case_by_place(
        all_time_cases, selection.of_cases(), inputs.selected(selection)
    )


def weekly_sampling_fraction(
    spark: SparkSession,
    input_dir: str,
    selection: Selection = NO_FILTER,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the fraction of reported cases that were sequenced, per region and week."""
    return coverage.weekly_sampling_fraction(
        seqs_per_case(spark, input_dir, selection, settings)
    )


def zip_weekly_sampling_fraction(
    spark: SparkSession,
    input_dir: str,
    selection: Selection = NO_FILTER,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the fraction of reported cases that were sequenced, per ZIP code and week."""
    inputs = open_inputs(spark, input_dir, settings)
    return coverage.zip_weekly_sampling_fraction(
        inputs.selected_zip_cases(selection), inputs.selected(selection)
    )


def zip_summary(
    spark: SparkSession,
    input_dir: str,
    selection: Selection = NO_FILTER,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return sequence and case counts per ZIP code, ordered by descending sequence count within each region."""
    inputs = open_inputs(spark, input_dir, settings)
    return coverage.zip_summary(
        inputs.selected_zip_cases(selection), inputs.selected(selection)
    )


def top_zips_by_recency(
    spark: SparkSession,
    input_dir: str,
    limit: int = coverage.TOP_ZIP_LIMIT,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each region's top ZIP codes by sequence count over the last week, month, six months and year."""
    inputs = open_inputs(spark, input_dir, settings)
    return coverage.top_zips_by_recency(inputs.zip_cases, inputs.samples, limit=limit)


def latest_zip_status(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the latest case metrics for each ZIP code, ordered as in the ZIP picker."""
    return zip_cases.get_latest_status(
        open_inputs(spark, input_dir, settings).zip_cases
    )


def case_total_reconciliation(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile each ZIP code's recomputed case total with the reported total, and explain the difference."""
    return zip_cases.reconcile_totals(
        open_inputs(spark, input_dir, settings).zip_levels, settings
    )


def zip_case_rate_band(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the exact median and 95% range of daily ZIP case rates, per region and week."""
    return zip_cases.regional_rate_band(
        open_inputs(spark, input_dir, settings).zip_cases
    )


def approx_case_rate_band(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the approximate median and 95% range of daily ZIP case rates per week, across all regions."""
    return zip_cases.overall_rate_band(
        open_inputs(spark, input_dir, settings).zip_cases
    )
