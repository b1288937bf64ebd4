"""Jobs that incrementally merge newly arrived rows into stored tables instead of rebuilding them.

Each stored table has a companion ledger with the state that the table does not retain, such as rejected records
and the IDs kept by deduplication. Only the samples or ZIP codes in the new rows are recomputed, and the ledger
and table are committed atomically. An interrupted merge therefore changes nothing, and merges are idempotent.
If two merges run concurrently, the later commit fails and must be retried. Changes to the sample lists, lookups
or ZIP areas are applied to the remaining rows only by a full rebuild.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from episurv.jobs.inputs import RawInputs
from episurv.operators.changes import compare_versions
from episurv.operators.guards import DataQualityError
from episurv.plans import sequences, zip_cases
from episurv.plans.zip_cases import ZIP_SERIES
from episurv.settings import DEFAULT_SETTINGS, Settings
from episurv.sources.publication import Publication
from episurv.sources.store import TOMBSTONE_COLUMN, TableSpec, TableStore
from episurv.workspace import materialize

SAMPLE_LEDGER = TableSpec(
    "ledger",
    """sample_key string,
    record struct<record_id: bigint, sample_id: string, region: string, collection_date: date, zipcode: string,
        is_environmental: boolean, originating_lab: string, by_contract_lab: boolean>,
    call struct<call_id: bigint, lineage: string>""",
    ("sample_key",),
)
SEQUENCES = TableSpec(
    "sequences",
    """sample_id string, collection_date date, zipcode string, epiweek date, sequencer string,
    provider string, lineage string, region string""",
    ("sample_id",),
)
LEVEL_LEDGER = TableSpec(
    "ledger",
    "region string, ziptext string, updatedate date, level double, object_id bigint",
    tuple(ZIP_SERIES.row_key),
    lookup_keys=len(ZIP_SERIES.keys),
)
ZIP_CASES = TableSpec(
    "zip_cases",
    """region string, ziptext string, updatedate date, new_cases double, case_count double, population bigint,
    catchment string""",
    tuple(ZIP_SERIES.row_key),
    lookup_keys=len(ZIP_SERIES.keys),
)
# Count changes within this tolerance are stored but not reported as restatements.
RESTATEMENT_TOLERANCE = 0.001


def _sequence_store(
    spark: SparkSession, output_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> TableStore:
    publication = Publication(spark, output_dir, "merged_sequences")
    return TableStore(publication, [SAMPLE_LEDGER, SEQUENCES], settings.store_buckets)


def _zip_case_store(
    spark: SparkSession, output_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> TableStore:
    publication = Publication(spark, output_dir, "merged_zip_cases")
    return TableStore(publication, [LEVEL_LEDGER, ZIP_CASES], settings.store_buckets)


def stored_sequences(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the table that ``merge_sequences`` maintains in ``output_dir``."""
    return _sequence_store(spark, output_dir).read(SEQUENCES)


def stored_zip_cases(
    spark: SparkSession, output_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Read the table that ``merge_zip_cases`` maintains in ``output_dir``, computing ``days_past`` at read time."""
    return (
        _zip_case_store(spark, output_dir)
        .read(ZIP_CASES)
        .select("*", zip_cases.days_past(settings))
    )


def _filter_by_arrival_time(
    inputs: RawInputs, table: str, since: datetime | None, before: datetime | None
) -> DataFrame:
    """Return the rows received in ``[since, before)``. Both bounds are optional; timestamps are timezone-naive.

    A row with a null ``received_at`` would match no time range and never be merged, so this raises
    ``DataQualityError`` if a bound is given and the table contains such rows.
    """

    def to_timestamp_literal(value: datetime) -> Column:
        return F.lit(value.isoformat()).cast("timestamp_ntz")

    df = inputs[table]
    received_at = F.col("received_at")
    if (since or before) and not df.filter(received_at.isNull()).isEmpty():
        raise DataQualityError(
            f"{table} has rows without received_at; merge it whole, without a span"
        )
    df = df if since is None else df.filter(received_at >= to_timestamp_literal(since))
    return (
        df if before is None else df.filter(received_at < to_timestamp_literal(before))
    )


def merge_sequences(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    received_since: datetime | None = None,
    received_before: datetime | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Merge the submissions and calls received in a time range into the sequences table, creating it if needed.

    Returns every sample stored before or after the merge with its ``action``; deleted samples show their old values.
    ``days_past`` is not stored, since one new sample would change it in every row.
    """
    inputs = RawInputs(spark, input_dir, settings)
    store = _sequence_store(spark, output_dir, settings)
    metadata_df = _filter_by_arrival_time(
        inputs, "sample_metadata", received_since, received_before
    )
    calls_df = _filter_by_arrival_time(
        inputs, "lineage_calls", received_since, received_before
    )
    sample_lists_df = inputs["sample_lists"]
    events_df = sequences.build_sample_events(
        metadata_df, calls_df, settings, sequences.attribution_fields(settings)
    )

    base_version = store.publication.newest_number()
    if base_version:
        existing_df = materialize(
            store.read(
                SAMPLE_LEDGER,
                matching=materialize(events_df.select("sample_key").distinct()),
            )
        )
    else:
        existing_df = store.read(SAMPLE_LEDGER)
    # The ledger update, screening and attribution share a single shuffle on the sample key.
    screened_df = sequences.with_screening_result(
        sequences.build_sample_state(existing_df.unionByName(events_df)),
        sample_lists_df,
        settings,
    )
    attributed_df = sequences.attribute_samples(
        screened_df, sample_lists_df, inputs.lookups, settings
    )
    derived_cols = ["epiweek", "sequencer", "provider"]
    ledger_df = materialize(
        attributed_df.select(
            "sample_key", "record", "call", "is_sequence", *derived_cols
        )
    )
    valid_df = ledger_df.filter("is_sequence").select(
        "record.*", "call.lineage", *derived_cols
    )
    upserts_df = valid_df.withColumn(TOMBSTONE_COLUMN, F.lit(False))
    deletes_df = (
        existing_df.select("record.sample_id")
        .dropna()
        .join(valid_df, "sample_id", "left_anti")
    )
    changes_df = upserts_df.unionByName(
        deletes_df.withColumn(TOMBSTONE_COLUMN, F.lit(True)), allowMissingColumns=True
    )

    before_df = store.read(SEQUENCES)
    store.commit(
        {SAMPLE_LEDGER: ledger_df, SEQUENCES: changes_df},
        after=base_version,
        size=ledger_df.count(),
    )
    diff_df = compare_versions(before_df, store.read(SEQUENCES), SEQUENCES.keys)
    return diff_df.withColumn("row", F.coalesce("after", "before")).select(
        "sample_id", "action", "row.*"
    )


def merge_zip_cases(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    received_since: datetime | None = None,
    received_before: datetime | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Merge the reports received in a time range into the daily ZIP cases table, creating it if needed.

    A late-arriving report restates the surrounding days and every later running total. Returns the 'inserted'
    and 'updated' rows with their previous running total.
    """
    inputs = RawInputs(spark, input_dir, settings)
    store = _zip_case_store(spark, output_dir, settings)
    incoming_df = materialize(
        zip_cases.zip_levels(
            _filter_by_arrival_time(
                inputs, "case_reports", received_since, received_before
            )
        )
    )
    affected_keys_df = materialize(incoming_df.select(*ZIP_SERIES.keys).distinct())
    base_version = store.publication.newest_number()
    levels_df = level_upserts_df = incoming_df
    if base_version:
        existing_df = store.read(LEVEL_LEDGER, matching=affected_keys_df)
        levels_df = materialize(
            zip_cases.get_latest_levels(
                existing_df.unionByName(incoming_df), ZIP_SERIES
            )
        )
        level_upserts_df = levels_df.join(incoming_df, ZIP_SERIES.row_key, "left_semi")

    restated_df = zip_cases.curate_zip_cases(
        levels_df, inputs.directory, settings
    ).drop("days_past")
    # Spark optimizes away a join with an empty table, so the first merge does not need to sort by date.
    join_keys = ZIP_SERIES if base_version else ZIP_CASES.keys
    diff_df = compare_versions(
        store.read(ZIP_CASES, matching=affected_keys_df), restated_df, join_keys
    )
    changes_df = materialize(
        diff_df.filter(F.col("action").isin("inserted", "updated"))
    )
    case_upserts_df = changes_df.select(*ZIP_CASES.keys, "after.*")
    store.commit(
        {LEVEL_LEDGER: level_upserts_df, ZIP_CASES: case_upserts_df},
        after=base_version,
        size=changes_df.count(),
    )

    def has_changed(col_name: str) -> Column:
        old = F.col("before")[col_name]
        new = F.col("after")[col_name]
        return (old.isNull() != new.isNull()) | (
            F.abs(new - old) > RESTATEMENT_TOLERANCE
        )

    return changes_df.filter(
        (F.col("action") == "inserted")
        | has_changed("new_cases")
        | has_changed("case_count")
    ).select(
        *ZIP_CASES.keys,
        "action",
        "after.new_cases",
        "after.case_count",
        F.col("before.case_count").alias("previous_case_count"),
    )
