"""Jobs that publish the dashboard's page tables and serve filtered requests for the sequencing page."""

from collections.abc import Callable, Mapping
from dataclasses import replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episurv.jobs.inputs import RawInputs, open_inputs
from episurv.jobs.steps import run_concurrently
from episurv.operators.guards import DataQualityError, require_unique
from episurv.operators.joins import broadcast_if_small
from episurv.plans import (
    coverage,
    growth_reports,
    lineages,
    mpox,
    page_requests,
    sgtf,
    variants,
    wastewater,
)
from episurv.plans.selection import Selection
from episurv.settings import DEFAULT_SETTINGS, Settings
from episurv.sources.curated import (
    get_latest_refresh,
    read_curated,
    read_curated_for,
    write_curated_parquet,
)
from episurv.sources.publication import Publication, Version
from episurv.sources.regional_tables import read_by_region, write_by_region
from episurv.sources.tables import conform_to_schema
from episurv.workspace import materialize

DASHBOARD = "dashboard"


def _count_regions(inputs: RawInputs, daily_coverage: DataFrame) -> int:
    """Count the distinct regions that have sequences, cases, wastewater results, tests or growth reports."""
    source_dfs = [
        inputs[table]
        for table in (
            "wastewater_assays",
            "wastewater_lineages",
            "sgtf_tests",
            "growth_reports",
        )
    ]
    return (
        reduce(
            DataFrame.union,
            [df.select("region") for df in (daily_coverage, *source_dfs)],
        )
        .distinct()
        .count()
    )


def _page_table_builders(inputs: RawInputs) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder function per table name. Most tables need the sequences and cases, so those are computed once."""
    samples = inputs.samples.select(
        "region", "zipcode", "collection_date", "epiweek", "days_past", "lineage"
    )
    cases = inputs.cases
    if not inputs.settings.refreshed_dir:
        samples, cases = run_concurrently(
            inputs.spark, [partial(materialize, df) for df in (samples, cases)]
        )
    zip_cases = cases.filter(F.col("grain") == "zip")
    daily_coverage = materialize(coverage.seqs_per_case(cases, samples))
    return {
        "seqs_per_case": lambda: daily_coverage,
        "weekly_sampling_fraction": lambda: coverage.weekly_sampling_fraction(
            daily_coverage
        ),
        "zip_summary": lambda: coverage.zip_summary(zip_cases, samples),
        "variant_summary": lambda: variants.variant_summary(samples, inputs.lookups),
        "lineage_counts": lambda: lineages.lineage_counts(samples, inputs.lookups),
        "variant_over_time": lambda: variants.variant_over_time(
            samples, inputs.lookups
        ),
        "growth_table": lambda: growth_reports.clinical_growth_table(
            inputs["growth_reports"]
        ),
        "wastewater_vs_cases": lambda: wastewater.load_vs_cases(
            inputs.load,
            wastewater.catchment_case_rate(zip_cases),
            inputs["wastewater_lineages"],
        ),
        "wastewater_prevalence_smoothed": lambda: inputs.prevalence(smooth=True),
        "mpox_load_vs_cases": lambda: mpox.load_vs_cases(
            mpox.smooth_concentration(inputs.mpox_copies), inputs.mpox_cases
        ),
        "sgtf_weekly": lambda: sgtf.weekly_share(
            sgtf.daily_counts(inputs["sgtf_tests"])
        ),
    }


def publish_dashboard_tables(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute the page tables for all regions as of a date, publish them atomically, and return a manifest.

    Readers see the previous version until every table is written, so an interrupted run can safely be retried.
    """
    inputs = open_inputs(
        spark, input_dir, replace(settings, as_of=as_of or settings.as_of)
    )
    publication = Publication(spark, output_dir, DASHBOARD)
    base_version_number = publication.newest_number()
    builders = _page_table_builders(inputs)
    num_regions = _count_regions(inputs, builders["seqs_per_case"]())

    def write_table(table: str, builder: Callable[[], DataFrame]) -> DataFrame:
        write_by_region(builder(), version.path(table), num_regions)
        return read_by_region(spark, version.path(table)).select(
            F.lit(table).alias("table_name"), "region"
        )

    with publication.new_version(after=base_version_number) as version:
        written_dfs = run_concurrently(
            spark, [partial(write_table, *item) for item in builders.items()]
        )
    return (
        reduce(DataFrame.union, written_dfs)
        .groupBy("table_name", "region")
        .agg(F.count("*").alias("row_count"))
    )


def read_page_table(
    spark: SparkSession, output_dir: str, table: str, region: str | None = None
) -> DataFrame:
    """Read a table from the latest published version, optionally filtered to one region."""
    return read_by_region(
        spark, Publication(spark, output_dir, DASHBOARD).current().path(table), region
    )


def sequencing_page_requests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    requests: DataFrame | Mapping[str, Selection] | None = None,
    selection: Selection | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute the sequencing page's charts and filter menus for a batch of requests, using materialized tables.

    ``requests`` is a mapping of names to selections, or a DataFrame with ``region``, a ``request`` name and any of
    ``window_days``, ``provider``, ``sequencer`` and the ``zipcodes`` array. Use ``selection`` to pass a single request.
    If neither is given, the three default requests are generated for each region.

    Tables are read from the refresh at ``settings.refreshed_dir`` if set, and are otherwise materialized first. Files
    with no rows in any request's region and date range are skipped.
    """
    inputs = RawInputs(spark, input_dir, settings)
    version = _materialize_tables(inputs, output_dir)
    if selection is not None:
        requests = {"selection": selection}
    elif requests is None:
        requests = page_requests.build_default_requests(
            read_curated(spark, version, "sequences"), settings
        )
    requests_df = _materialize_requests(spark, requests)
    read_tasks = [
        partial(read_curated_for, requests_df, version, table)
        for table in ("sequences", "cases")
    ]
    sequences, cases = run_concurrently(spark, read_tasks)
    return page_requests.compute_request_panels(
        broadcast_if_small(requests_df), sequences, cases, inputs.lookups
    )


def _materialize_tables(inputs: RawInputs, output_dir: str | None) -> Version:
    if inputs.settings.refreshed_dir:
        return get_latest_refresh(inputs.spark, inputs.settings.refreshed_dir)
    tables = {"sequences": inputs.sequences, "cases": inputs.cases}
    with Publication(inputs.spark, output_dir, "page_tables").new_version() as version:
        run_concurrently(
            inputs.spark,
            [partial(write_curated_parquet, version, *item) for item in tables.items()],
        )
    return version


def _materialize_requests(
    spark: SparkSession, requests: DataFrame | Mapping[str, Selection]
) -> DataFrame:
    raw_df = (
        page_requests.create_requests_df(spark, requests)
        if isinstance(requests, Mapping)
        else requests
    )
    conformed_df = conform_to_schema(raw_df, page_requests.REQUEST_SCHEMA)
    if unknown_columns := set(raw_df.columns) - set(conformed_df.columns):
        raise DataQualityError(f"requests have no filter {sorted(unknown_columns)}")
    requests_df = materialize(conformed_df.distinct())
    if not requests_df.filter(F.col("region").isNull()).isEmpty():
        raise DataQualityError("every request needs a region")
    require_unique(requests_df, page_requests.REQUEST_KEYS, "the list of requests")
    return requests_df
