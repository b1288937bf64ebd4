"""Live tables of case counts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from episurv.plans import state_cases, zip_cases
from episurv.sources.store import TableSpec
from episurv.streaming.live_table import LiveTable


class LiveCaseIncrements(LiveTable):
    """Cumulative case count and increment per ZIP code and report date.

    A late or corrected report updates the row for its own date and the increment of the next reported date.
    """

    table = TableSpec(
        "case_increments",
        "region string, ziptext string, updatedate date, level double, increment double",
        ("region", "ziptext", "updatedate"),
        lookup_keys=2,
    )

    def updates(self) -> DataFrame:
        return zip_cases.zip_levels(self._stream("case_reports")).drop("object_id")

    def upserts(self, batch_df: DataFrame) -> Mapping[TableSpec, DataFrame]:
        return self._restate_series(
            batch_df, zip_cases.ZIP_SERIES, zip_cases.zip_increments
        )


class LiveStateCounts(LiveTable):
    """Latest case count per state and date. A late-arriving older snapshot never overwrites newer data."""

    table = TableSpec(
        "state_counts",
        "region string, updatedate date, new_cases bigint, snapshot_date date",
        ("region", "updatedate"),
    )

    def updates(self) -> DataFrame:
        return state_cases.get_latest_counts(
            state_cases.extract_published_counts(self._stream("state_case_files"))
        )
