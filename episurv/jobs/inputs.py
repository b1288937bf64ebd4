"""Lazy access to the tables in an input directory and the DataFrames derived from them."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episurv.operators.joins import broadcast_if_small
from episurv.plans import (
    lookups,
    mpox,
    prevalence,
    sequences,
    sgtf,
    state_cases,
    wastewater,
    zip_cases,
)
from episurv.plans.selection import Selection
from episurv.settings import DEFAULT_SETTINGS, Settings
from episurv.sources.clustered import ReadFilter
from episurv.sources.curated import get_latest_refresh, read_curated
from episurv.sources.publication import Version
from episurv.sources.tables import read_table
from episurv.workspace import materialize


class RawInputs:
    """The raw tables in an input directory, and the lazily derived DataFrames that several jobs share.

    Each table's files are listed once, so all DataFrames of one instance see the same snapshot of the input.
    If ``region`` is set, raw tables with a region column are filtered to it at scan time.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        settings: Settings = DEFAULT_SETTINGS,
        region: str | None = None,
    ) -> None:
        self.spark = spark
        self.input_dir = input_dir
        self.settings = settings
        self.region = region
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._tables:
            df = read_table(self.spark, self.input_dir, table)
            if self.region is not None and "region" in df.columns:
                df = df.filter(F.col("region") == self.region)
            self._tables.setdefault(table, df)
        return self._tables[table]

    def store_table(self, table: str) -> None:
        """Materialize a raw table to avoid reading and parsing its source files repeatedly."""
        self._tables[table] = materialize(self[table])

    @cached_property
    def lookups(self) -> DataFrame:
        """The variant and alias lookups."""
        return lookups.parse_lookups(self["lookup_lines"])

    @cached_property
    def directory(self) -> DataFrame:
        """The population and catchment of each ZIP code."""
        return lookups.build_zip_directory(self["zip_areas"])

    @cached_property
    def groups(self) -> DataFrame:
        """The active wastewater lineage groups."""
        return lookups.get_active_groups(self["lineage_groups"])

    @cached_property
    def contested_samples(self) -> DataFrame:
        """Resubmitted and excluded samples, materialized so their size is known when deciding whether to broadcast."""
        contested_df = sequences.contested_samples(
            self["sample_metadata"], self["sample_lists"], self.settings
        )
        return broadcast_if_small(materialize(contested_df))

    @cached_property
    def records(self) -> DataFrame:
        """The latest parsed submission for each sample, with its attribution fields."""
        return sequences.get_latest_records(
            self["sample_metadata"],
            self.settings,
            sequences.attribution_fields(self.settings),
        )

    @cached_property
    def calls(self) -> DataFrame:
        """The latest lineage call for each sample."""
        return sequences.get_latest_calls(self["lineage_calls"], self.settings)

    @cached_property
    def sequences(self) -> DataFrame:
        """The sequences table."""
        return sequences.curate_sequences(
            self.records, self.calls, self["sample_lists"], self.lookups, self.settings
        )

    @cached_property
    def samples(self) -> DataFrame:
        """The sequences without lab attribution, which avoids scanning the long author lists."""
        records_df = sequences.get_latest_records(
            self["sample_metadata"], self.settings
        )
        return sequences.build_called_samples(
            records_df, self.calls, self["sample_lists"], self.settings
        )

    def selected(self, selection: Selection) -> DataFrame:
        """Return ``samples`` filtered by ``selection``, using ``sequences`` instead when filtering on a lab."""
        return (self.sequences if selection.names_a_lab else self.samples).filter(
            selection.of_sequences()
        )

    @cached_property
    def zip_levels(self) -> DataFrame:
        """The cumulative case count per ZIP code and report date."""
        return zip_cases.zip_levels(self["case_reports"])

    def store_zip_levels(self) -> None:
        """Materialize ``zip_levels`` so that jobs that read it twice aggregate the case reports only once."""
        self.zip_levels = materialize(self.zip_levels)

    @cached_property
    def zip_cases(self) -> DataFrame:
        """Daily cases per ZIP code."""
        return zip_cases.curate_zip_cases(
            self.zip_levels, self.directory, self.settings
        )

    @cached_property
    def state_cases(self) -> DataFrame:
        """Daily cases per state."""
        return state_cases.curate_state_cases(self["state_case_files"], self.settings)

    @cached_property
    def cases(self) -> DataFrame:
        """The cases table."""
        return state_cases.union_cases(self.zip_cases, self.state_cases)

    def selected_cases(self, selection: Selection) -> DataFrame:
        """Return ``cases`` filtered by ``selection``."""
        return self.cases.filter(selection.of_cases())

    def selected_zip_cases(self, selection: Selection) -> DataFrame:
        """Return ``zip_cases`` filtered by ``selection``."""
        return self.zip_cases.filter(selection.of_cases())

    @cached_property
    def catchment_rates(self) -> DataFrame:
        """Smoothed daily cases per wastewater catchment."""
        return wastewater.catchment_case_rate(self.zip_cases)

    @cached_property
    def daily_load(self) -> DataFrame:
        """The COVID viral load per site and sample date."""
        return wastewater.daily_load(self["wastewater_assays"])

    @cached_property
    def load(self) -> DataFrame:
        """The raw and smoothed COVID viral load."""
        return wastewater.smooth_load(self.daily_load)

    def prevalence(self, *, smooth: bool) -> DataFrame:
        """Return the percentage of each lineage group in each wastewater sample, optionally smoothed."""
        raw_df = prevalence.group_prevalence(self["wastewater_lineages"], self.groups)
        return prevalence.smooth_prevalence(raw_df) if smooth else raw_df

    @cached_property
    def mpox_copies(self) -> DataFrame:
        """The mpox concentration per site and sample date."""
        return mpox.daily_concentration(self["wastewater_assays"])

    @cached_property
    def mpox_cases(self) -> DataFrame:
        """Daily mpox cases per region."""
        return mpox.daily_cases(self["case_reports"])

    @cached_property
    def sgtf_daily(self) -> DataFrame:
        """The daily share of S-gene target failures per region."""
        return sgtf.daily_share(self["sgtf_tests"])


class CuratedInputs(RawInputs):
    """Inputs whose sequences and cases are read from the latest refresh instead of being rebuilt.

    Filtered reads skip files outside the selected region and date range.
    """

    @cached_property
    def version(self) -> Version:
        """The latest published version of the curated tables."""
        return get_latest_refresh(self.spark, self.settings.refreshed_dir)

    @cached_property
    def sequences(self) -> DataFrame:
        return read_curated(self.spark, self.version, "sequences")

    @cached_property
    def samples(self) -> DataFrame:
        return self.sequences

    @cached_property
    def cases(self) -> DataFrame:
        return read_curated(self.spark, self.version, "cases")

    @cached_property
    def zip_cases(self) -> DataFrame:
        return self.cases.filter(F.col("grain") == "zip").drop("grain")

    def selected(self, selection: Selection) -> DataFrame:
        return self._scan("sequences", selection).filter(selection.of_sequences())

    def selected_cases(self, selection: Selection) -> DataFrame:
        return self._scan("cases", selection).filter(selection.of_cases())

    def selected_zip_cases(self, selection: Selection) -> DataFrame:
        return (
            self.selected_cases(selection).filter(F.col("grain") == "zip").drop("grain")
        )

    def _scan(self, table: str, selection: Selection) -> DataFrame:
        regions = None if selection.region is None else [selection.region]
        return read_curated(
            self.spark, self.version, table, ReadFilter(regions, selection.window_days)
        )


def open_inputs(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    region: str | None = None,
) -> RawInputs:
    """Return curated inputs if ``settings.refreshed_dir`` is set, otherwise raw inputs."""
    inputs_cls = CuratedInputs if settings.refreshed_dir else RawInputs
    return inputs_cls(spark, input_dir, settings, region)
