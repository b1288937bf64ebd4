"""Rebuild the sequences table from a bucketed archive of all deliveries, without shuffling sample data.

A change to a sample list or alias file can affect any row, so it requires a full rebuild. From the raw tables, that
means parsing and shuffling the entire history. The archive does both once per delivery, at ingestion: submissions and
lineage calls are stored parsed and identically bucketed by sample key. A rebuild then selects each sample's latest
rows, joins them and filters them in one task per bucket.

Fields are parsed with the settings that were in effect when they were archived.
"""

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episurv.jobs.inputs import RawInputs
from episurv.jobs.steps import run_concurrently
from episurv.operators.latest import get_latest_rows
from episurv.operators.partitioning import SHUFFLE_PARTITIONS
from episurv.plans import sequences
from episurv.settings import DEFAULT_SETTINGS, Settings
from episurv.sources.bucketed import get_bucket_count, read_layers, write_layer
from episurv.sources.publication import Publication, Version
from episurv.workspace import new_scratch_path

ARCHIVE = "sample_archive"
KEY = "sample_key"
# Once the archive has this many layers, the next delivery compacts them into one.
MAX_LAYERS = 16


class _ArchiveTable(NamedTuple):
    """An archive table, deduplicated by keeping the row with the highest ``order`` value for each key."""

    name: str
    order: str
    schema: str

    def layers(self, spark: SparkSession, versions: list[Version]) -> DataFrame:
        return read_layers(
            spark,
            versions,
            self.name,
            f"{KEY} string, {self.order} bigint, {self.schema}",
            KEY,
        )

    def newest(self, rows: DataFrame) -> DataFrame:
        return get_latest_rows(rows, [KEY], self.order)


RECORDS = _ArchiveTable(
    "records",
    "record_id",
    """sample_id string, region string, collection_date date, zipcode string, is_environmental boolean,
    originating_lab string, by_contract_lab boolean""",
)
CALLS = _ArchiveTable("calls", "call_id", "lineage string")


def archive_delivery(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    compact: bool = False,
) -> DataFrame:
    """Add a delivery's submissions and lineage calls to the archive, and return each table's total sample count.

    Deliveries may arrive out of order, overlap or be replayed. Each is first deduplicated to one row per sample, so a
    control sample that recurs in every run cannot skew its bucket. Set ``compact`` to rewrite the archive as a single
    layer with ``archive_buckets`` buckets; this is also how to change the bucket count.
    """
    inputs = RawInputs(spark, input_dir, settings)
    archive = Publication(spark, output_dir, ARCHIVE)
    previous_versions = archive.live_versions()
    is_full_rewrite = compact or not 0 < len(previous_versions) < MAX_LAYERS
    target_buckets = settings.archive_buckets or int(spark.conf.get(SHUFFLE_PARTITIONS))

    def write_table(table: _ArchiveTable, rows: DataFrame) -> None:
        if is_full_rewrite and previous_versions:
            rows = table.newest(
                table.layers(spark, previous_versions).unionByName(rows)
            )
        num_buckets = (
            target_buckets
            if is_full_rewrite
            else get_bucket_count(spark, previous_versions[0], table.name)
        )
        write_layer(version, table.name, rows, KEY, num_buckets)

    def summarize_table(table: _ArchiveTable) -> DataFrame:
        samples = (
            table.layers(spark, archive.live_versions())
            .groupBy(KEY)
            .agg(F.max(table.order).alias("id"))
        )
        grouped = samples.groupBy(F.lit(table.name).alias("table_name"))
        return grouped.agg(
            F.count("*").alias("samples"), F.max("id").alias("newest_id")
        )

    with archive.new_version(
        full=is_full_rewrite,
        after=previous_versions[-1].number if previous_versions else 0,
    ) as version:
        run_concurrently(
            spark,
            [
                partial(write_table, RECORDS, inputs.records),
                partial(write_table, CALLS, inputs.calls),
            ],
        )
    return reduce(DataFrame.union, map(summarize_table, (RECORDS, CALLS)))


def read_archived_sequences(inputs: RawInputs, archive_dir: str) -> DataFrame:
    """Read the sequences from the output directory of ``archive_delivery``, applying the sample lists in ``inputs``."""
    versions = Publication(inputs.spark, archive_dir, ARCHIVE).live_versions()
    if not versions:
        raise FileNotFoundError(f"nothing has been archived in {archive_dir}")
    records, calls = (
        table.newest(table.layers(inputs.spark, versions)) for table in (RECORDS, CALLS)
    )
    return sequences.curate_sequences(
        records, calls, inputs["sample_lists"], inputs.lookups, inputs.settings
    )


def build_sequences_from_archive(
    spark: SparkSession,
    input_dir: str,
    archive_dir: str | None = None,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rebuild the sequences table from the sample archive, using the current sample lists and aliases.

    ``archive_dir`` is the output directory of ``archive_delivery``. If omitted, the input is archived first.
    """
    if archive_dir is None:
        archive_dir = output_dir or new_scratch_path(spark, "archive")
        archive_delivery(spark, input_dir, archive_dir, settings)
    with Publication(spark, output_dir, "sequences").new_version() as version:
        return version.write(
            "sequences",
            read_archived_sequences(RawInputs(spark, input_dir, settings), archive_dir),
        )
