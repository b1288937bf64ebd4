"""Jobs that transform the raw inputs into the curated sequences and cases tables."""

import logging
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episurv.functions.text import sample_key
from episurv.jobs.inputs import RawInputs
from episurv.jobs.steps import report, run_concurrently
from episurv.operators.guards import (
    DataQualityError,
    require_same_count,
    require_unique,
)
from episurv.plans import catchment_map, sequences, state_cases, zip_cases
from episurv.plans.selection import Selection
from episurv.settings import DEFAULT_SETTINGS, Settings
from episurv.sources.csv_files import write_snapshot
from episurv.sources.curated import (
    CURATED_PUBLICATION,
    get_latest_refresh,
    read_curated_csv,
    write_curated,
)
from episurv.sources.publication import Publication, Version
from episurv.workspace import materialize

# Default filters for the snapshot loaders.
LAST_YEAR_AT_CORE_LAB = Selection(window_days=365, sequencer=DEFAULT_SETTINGS.core_lab)
LAST_HALF_YEAR = Selection(window_days=183)


def _quarantine_samples(inputs: RawInputs, version: Version) -> None:
    rejected_df = sequences.get_rejected_records(
        inputs["sample_metadata"], inputs.contested_samples, inputs.settings
    )
    report(
        version, "quarantine", rejected_df, "sample records were rejected", logging.INFO
    )


def _report_stale_feeds(inputs: RawInputs, version: Version) -> int:
    feed_status_df = state_cases.get_feed_status(
        inputs["state_case_files"], inputs.settings
    )
    stale_df = feed_status_df.filter(F.col("status") == "stale").select("feed")
    return report(
        version,
        "stale_feeds",
        stale_df,
        "state feeds have no recent snapshot",
        logging.ERROR,
    )


def _verify_lineage_join(inputs: RawInputs, written_df: DataFrame) -> None:
    join_key = sample_key(F.col("sample_id"), inputs.settings.sample_key_prefix)
    require_unique(written_df, [join_key], "joining samples to lineage calls")


def _verify_directory_join(inputs: RawInputs, written_df: DataFrame) -> None:
    pre_join_df = zip_cases.daily_counts(inputs.zip_levels, inputs.settings)
    require_same_count(pre_join_df, written_df, "attaching population and catchment")


def load_lookups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the variant and alias files as lookups, keeping the last line for each key."""
    return RawInputs(spark, input_dir).lookups


def load_zip_directory(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the population and wastewater catchment of each ZIP code."""
    return RawInputs(spark, input_dir).directory


def load_lineage_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the ordered wastewater lineage groups from the primary configuration, or else from the fallback."""
    return RawInputs(spark, input_dir).groups


def screen_samples(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each metadata record's screening result and quarantine rejected records with their raw values."""
    inputs = RawInputs(spark, input_dir, settings)
    with Publication(spark, output_dir, "screening").new_version() as version:
        _quarantine_samples(inputs, version)
    return sequences.screen_records(
        inputs["sample_metadata"], inputs.contested_samples, settings
    )


def attribute_samples(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the lab, sequencer and provider of each accepted sample."""
    inputs = RawInputs(spark, input_dir, settings)
    accepted_df = sequences.filter_accepted(
        inputs.records, inputs["sample_lists"], settings
    )
    attributed_df = sequences.attribute_samples(
        accepted_df, inputs["sample_lists"], inputs.lookups, settings
    )
    return attributed_df.select("sample_id", "lab", "sequencer", "provider")


def build_sequences(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rebuild the sequences and quarantine tables. Fails if the join of samples to calls is not one-to-one."""
    inputs = RawInputs(spark, input_dir, settings)
    with Publication(spark, output_dir, "sequences").new_version() as version:
        steps = [
            lambda: version.write("sequences", inputs.sequences),
            partial(_quarantine_samples, inputs, version),
        ]
        written_df, _ = run_concurrently(spark, steps)
        _verify_lineage_join(inputs, written_df)
    return written_df


def zip_case_increments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the cumulative count per ZIP code and report date, with the increase since the previous report."""
    return zip_cases.zip_increments(RawInputs(spark, input_dir).zip_levels)


def build_zip_cases(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rebuild the table of daily cases per ZIP code. Fails if the ZIP directory join changes the row count."""
    inputs = RawInputs(spark, input_dir, settings)
    inputs.store_zip_levels()
    with Publication(spark, output_dir, "zip_cases").new_version() as version:
        written_df = version.write("zip_cases", inputs.zip_cases)
        _verify_directory_join(inputs, written_df)
    return written_df


def latest_state_snapshots(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each state feed's latest snapshot from the last ten days, marking feeds without one as stale."""
    return state_cases.get_feed_status(
        RawInputs(spark, input_dir)["state_case_files"], settings
    )


def build_state_cases(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    strict: bool = False,
) -> DataFrame:
    """Rebuild the table of daily cases per state. Stale feeds are logged as errors and fail a ``strict`` run."""
    inputs = RawInputs(spark, input_dir, settings)
    with Publication(spark, output_dir, "state_cases").new_version() as version:
        if _report_stale_feeds(inputs, version) and strict:
            raise DataQualityError(
                f"state feeds are stale; see {version.path('stale_feeds')}"
            )
        return version.write("state_cases", inputs.state_cases)


def state_case_revisions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the dates whose case count a state revised between snapshots."""
    return state_cases.find_revised_days(
        state_cases.extract_published_counts(
            RawInputs(spark, input_dir)["state_case_files"]
        )
    )


def _publish_csv(
    spark: SparkSession, output_dir: str | None, table: str, rows: DataFrame
) -> DataFrame:
    with Publication(spark, output_dir, f"{table}_snapshot").new_version() as version:
        write_snapshot(rows, version.path(table))
    return read_curated_csv(spark, version, table)


def build_cases(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rebuild the CSV snapshot of all ZIP and state cases, and read it back."""
    return _publish_csv(
        spark, output_dir, "cases", RawInputs(spark, input_dir, settings).cases
    )


def refresh_sequences_from_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    lookup_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rebuild the sequences CSV snapshot from a batch of metadata, lineage calls and sample lists, and read it back.

    Set ``lookup_dir`` to the input directory containing the alias files if the batch has none. Nothing is
    published unless the join of samples to calls is one-to-one.
    """
    inputs = RawInputs(spark, input_dir, settings)
    inputs.lookups = load_lookups(spark, lookup_dir or input_dir)
    with Publication(spark, output_dir, "sequences_snapshot").new_version() as version:
        _refresh_sequences(inputs, version)
    return read_curated_csv(spark, version, "sequences")


def load_cases_snapshot(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    selection: Selection = LAST_HALF_YEAR,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Load the cases CSV snapshot, filtered by ``selection``.

    Reads the latest refresh in ``settings.refreshed_dir`` if set; otherwise publishes a new snapshot first.
    """
    if settings.refreshed_dir:
        snapshot_df = read_curated_csv(
            spark, get_latest_refresh(spark, settings.refreshed_dir), "cases"
        )
    else:
        snapshot_df = build_cases(spark, input_dir, output_dir, settings)
    return snapshot_df.filter(selection.of_cases())


def load_sequences_snapshot(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    selection: Selection = LAST_YEAR_AT_CORE_LAB,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Load the sequences CSV snapshot, filtered by ``selection``.

    Reads the latest refresh in ``settings.refreshed_dir`` if set; otherwise publishes a new snapshot first.
    """
    if settings.refreshed_dir:
        snapshot_df = read_curated_csv(
            spark, get_latest_refresh(spark, settings.refreshed_dir), "sequences"
        )
    else:
        snapshot_df = _publish_csv(
            spark,
            output_dir,
            "sequences",
            RawInputs(spark, input_dir, settings).sequences,
        )
    return snapshot_df.filter(selection.of_sequences())


def build_catchment_map(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tolerance: float = catchment_map.SIMPLIFY_TOLERANCE,
) -> DataFrame:
    """Rebuild the simplified ZIP outlines with their treatment plants, and quarantine areas that cannot be drawn."""
    areas_df = materialize(
        catchment_map.parse_areas(RawInputs(spark, input_dir)["zip_areas"])
    )
    with Publication(spark, output_dir, "catchment_map").new_version() as version:
        report(
            version,
            "unusable_areas",
            catchment_map.unusable_areas(areas_df),
            "ZIP areas cannot be drawn",
        )
        return version.write(
            "outlines", catchment_map.simplify_areas(areas_df, tolerance)
        )


def _refresh_sequences(inputs: RawInputs, version: Version) -> None:
    _verify_lineage_join(inputs, write_curated(version, "sequences", inputs.sequences))


def _refresh_cases(inputs: RawInputs, version: Version) -> None:
    inputs.store_zip_levels()
    written_df = write_curated(version, "cases", inputs.cases)
    _verify_directory_join(inputs, written_df.filter(F.col("grain") == "zip"))


def _build_manifest(
    spark: SparkSession, version: Version, table: str, day: str, expected: str
) -> DataFrame:
    df = read_curated_csv(spark, version, table)
    return df.groupBy(F.lit(table).alias("table_name"), "region").agg(
        F.count("*").alias("row_count"),
        F.min(day).alias("first_date"),
        F.max(day).alias("last_date"),
        F.count_if(F.col(expected).isNull()).alias("incomplete_rows"),
    )


def refresh_surveillance_tables(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rebuild the sequences and cases tables as of a date, publish both atomically, and return a manifest.

    If a join fans out or the run is interrupted, the previous tables stay in place and the job is safe to rerun.
    The manifest is computed from the published CSV files and counts the rows with a null lineage or daily count.
    """
    inputs = RawInputs(
        spark, input_dir, replace(settings, as_of=as_of or settings.as_of)
    )
    with Publication(spark, output_dir, CURATED_PUBLICATION).new_version() as version:
        steps = (
            _refresh_sequences,
            _refresh_cases,
            _quarantine_samples,
            _report_stale_feeds,
        )
        run_concurrently(spark, [partial(step, inputs, version) for step in steps])
    sequences_manifest_df = _build_manifest(
        spark, version, "sequences", day="collection_date", expected="lineage"
    )
    return sequences_manifest_df.union(
        _build_manifest(spark, version, "cases", day="updatedate", expected="new_cases")
    )
