"""Jobs that analyze the lineages and variants of the sequenced samples."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from episurv.jobs.inputs import RawInputs, open_inputs
from episurv.operators.reshape import pivot_to_csv_lines
from episurv.plans import coverage, lineages, variant_history, variants
from episurv.plans import selection as filters
from episurv.plans.selection import NO_FILTER, Selection
from episurv.settings import DEFAULT_SETTINGS, Settings
from episurv.sources.publication import Publication
from episurv.sources.schemas import VARIANT_REVISIONS_SCHEMA
from episurv.workspace import materialize

VARIANT_HISTORY = "variant_history"

# Default job parameters.
WATCHED_LINEAGE = "ONA.1"
WATCHED_VARIANT = "Onyx"
PUBLIC_SAMPLES_AT_CORE_LAB = Selection(
    window_days=183,
    provider=DEFAULT_SETTINGS.public_lab,
    sequencer=DEFAULT_SETTINGS.core_lab,
)


def lineage_counts(
    spark: SparkSession,
    input_dir: str,
    selection: Selection = NO_FILTER,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the count, class and rank of each lineage per region."""
    inputs = open_inputs(spark, input_dir, settings)
    return lineages.lineage_counts(inputs.selected(selection), inputs.lookups)


def lineage_catalog(
    spark: SparkSession,
    input_dir: str,
    selection: Selection = NO_FILTER,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """List the lineages observed in each region, with their section and sort order in the lineage menu."""
    inputs = open_inputs(spark, input_dir, settings)
    return lineages.lineage_catalog(inputs.selected(selection), inputs.lookups)


def lineage_ancestry_rollup(
    spark: SparkSession,
    input_dir: str,
    selection: Selection = NO_FILTER,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Roll up sequence counts along each region's lineage tree and flag descendants missing from the variant list."""
    inputs = open_inputs(spark, input_dir, settings)
    return lineages.rollup_lineage_tree(inputs.selected(selection), inputs.lookups)


def lineage_over_time(
    spark: SparkSession,
    input_dir: str,
    lineage: str | None = WATCHED_LINEAGE,
    selection: Selection = NO_FILTER,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the weekly count and share of one lineage versus all others, per region."""
    return lineages.lineage_over_time(
        open_inputs(spark, input_dir, settings).selected(selection), lineage
    )


def lineage_week_matrix(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish and return sequence counts per lineage and week, and also publish a CSV pivoted by lineage."""
    samples_df = open_inputs(spark, input_dir, settings).samples
    with Publication(spark, output_dir, "lineage_matrix").new_version() as version:
        counts_df = version.write("long", lineages.lineage_week_matrix(samples_df))
        pivot_to_csv_lines(counts_df, "epiweek", "lineage", "sequences").write.text(
            version.path("wide")
        )
    return counts_df


def approx_lineage_diversity(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return approximate distinct counts of lineages and sampled ZIP codes per region and month, with rollups."""
    return lineages.lineage_diversity(open_inputs(spark, input_dir, settings).samples)


def approx_top_lineages(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each month's dominant lineages across all regions, with approximate counts."""
    return lineages.dominant_lineages(open_inputs(spark, input_dir, settings).samples)


def variant_summary(
    spark: SparkSession,
    input_dir: str,
    selection: Selection = NO_FILTER,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count total and last-month sequences per region, overall and per variant. Ignores ``selection.window_days``."""
    inputs = open_inputs(spark, input_dir, settings)
    return variants.variant_summary(
        inputs.selected(replace(selection, window_days=None)), inputs.lookups
    )


def variant_over_time(
    spark: SparkSession,
    input_dir: str,
    selection: Selection = NO_FILTER,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the weekly count and share of each variant of concern per region, grouping the rest as 'Other'."""
    inputs = open_inputs(spark, input_dir, settings)
    return variants.variant_over_time(inputs.selected(selection), inputs.lookups)


def variant_focus_over_time(
    spark: SparkSession,
    input_dir: str,
    focus: str = WATCHED_VARIANT,
    selection: Selection = NO_FILTER,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return a weekly breakdown into one variant's top five lineages, its other lineages and all other sequences."""
    inputs = open_inputs(spark, input_dir, settings)
    return variants.variant_focus_over_time(
        inputs.selected(selection), inputs.lookups, focus
    )


def variant_share_intervals(
    spark: SparkSession,
    input_dir: str,
    selection: Selection = NO_FILTER,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return weekly variant shares with 95% confidence intervals, to expose shares based on few samples."""
    return variants.share_intervals(
        variant_over_time(spark, input_dir, selection, settings)
    )


def variant_takeover_weeks(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the weeks in which each variant first appeared in a region and passed 50% and 99% of its sequences."""
    return variants.takeover_weeks(
        variant_over_time(spark, input_dir, settings=settings)
    )


def variant_case_estimates(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate weekly cases per variant by allocating each region's reported cases by variant share."""
    inputs = open_inputs(spark, input_dir, settings)
    samples_df = materialize(
        inputs.samples.select("region", "collection_date", "epiweek", "lineage")
    )
    weekly_cases_df = coverage.weekly_sampling_fraction(
        coverage.seqs_per_case(inputs.cases, samples_df)
    )
    return variants.estimate_cases_by_family(
        variants.variant_over_time(samples_df, inputs.lookups), weekly_cases_df
    )


def backfill_variant_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish each Sunday's revisions to weekly variant counts from late samples, resubmissions and updated calls."""
    inputs = RawInputs(spark, input_dir, settings)
    source_dfs = [
        inputs[table] for table in ("sample_metadata", "lineage_calls", "sample_lists")
    ]
    with Publication(spark, output_dir, VARIANT_HISTORY).new_version() as version:
        return version.write(
            "revisions",
            variant_history.build_count_revisions(
                *source_dfs, inputs.lookups, settings
            ),
        )


def read_variant_counts(spark: SparkSession, output_dir: str, as_of: date) -> DataFrame:
    """Read the weekly variant counts as of a given Sunday from the output of ``backfill_variant_history``."""
    revisions_df = (
        Publication(spark, output_dir, VARIANT_HISTORY)
        .current()
        .read(spark, "revisions", VARIANT_REVISIONS_SCHEMA)
    )
    return variant_history.counts_as_of(revisions_df, as_of)


def facet_counts(
    spark: SparkSession,
    input_dir: str,
    selection: Selection = PUBLIC_SAMPLES_AT_CORE_LAB,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count sequences per provider and sequencer facet value, applying every filter except the facet's own."""
    return filters.facet_counts(
        open_inputs(spark, input_dir, settings).sequences, selection
    )


def filter_cube(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return sequence and lineage counts for every combination of the dashboard's filters."""
    return filters.filter_cube(open_inputs(spark, input_dir, settings).sequences)
