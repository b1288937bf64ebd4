"""Live tables of sample submissions and lineage calls. The sample lists are assumed to be static."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episurv.plans import sequences
from episurv.sources.store import TOMBSTONE_COLUMN, TableSpec
from episurv.sources.tables import read_table
from episurv.streaming.live_table import LiveTable

COUNTED_SAMPLES = TableSpec(
    "counted_samples",
    "sample_key string, region string, epiweek date, zipcode string",
    ("sample_key",),
)


class LiveSequences(LiveTable):
    """Accepted samples with their latest lineage call, regardless of which arrived first.

    A stream-stream join cannot retract a match, so both streams feed a single aggregation by sample key instead.
    """

    table = TableSpec(
        "sequences",
        """sample_key string, sample_id string, region string, collection_date date, zipcode string,
        epiweek date, lineage string""",
        ("sample_key",),
    )

    def updates(self) -> DataFrame:
        metadata_df = self._stream("sample_metadata")
        calls_df = self._stream("lineage_calls")
        return sequences.build_sample_state(
            sequences.build_sample_events(metadata_df, calls_df, self.settings)
        )

    def screen(self, batch_df: DataFrame) -> DataFrame:
        sample_lists_df = read_table(
            batch_df.sparkSession, self.input_dir, "sample_lists"
        )
        samples_df = sequences.screen_sample_state(
            batch_df, sample_lists_df, self.settings
        )
        columns = [
            "sample_key",
            "sample_id",
            "region",
            "collection_date",
            "zipcode",
            "epiweek",
            "lineage",
        ]
        return samples_df.select(
            *columns, (~F.col("is_sequence")).alias(TOMBSTONE_COLUMN)
        )

    def read(self) -> DataFrame:
        return super().read().drop("sample_key")


class LiveWeeklySampleCounts(LiveTable):
    """Counts of accepted samples, in total and with a ZIP code, per region and week.

    An auxiliary table tracks where each sample is counted, so a resubmission can retract it from its previous week.
    """

    table = TableSpec(
        "weekly_sample_counts",
        "region string, epiweek date, samples bigint, with_zip bigint",
        ("region", "epiweek"),
    )
    ledgers = (COUNTED_SAMPLES,)

    def updates(self) -> DataFrame:
        return sequences.get_latest_records(
            self._stream("sample_metadata"), self.settings
        )

    def screen(self, batch_df: DataFrame) -> DataFrame:
        sample_lists_df = read_table(
            batch_df.sparkSession, self.input_dir, "sample_lists"
        )
        screened_df = sequences.with_verdict(batch_df, sample_lists_df, self.settings)
        is_rejected = F.col("verdict") != sequences.VERDICT_ACCEPTED
        return screened_df.select(
            "sample_key",
            *self.table.keys,
            "zipcode",
            is_rejected.alias(TOMBSTONE_COLUMN)
        )

    def upserts(self, batch_df: DataFrame) -> Mapping[TableSpec, DataFrame]:
        group_keys = self.table.keys

        def to_signed_counts(samples_df: DataFrame, sign: int) -> DataFrame:
            with_zip = F.when(F.col("zipcode").isNotNull(), sign).otherwise(0)
            return samples_df.select(
                *group_keys, F.lit(sign).alias("samples"), with_zip.alias("with_zip")
            )

        def sum_counts(counts_df: DataFrame) -> DataFrame:
            return counts_df.groupBy(*group_keys).agg(
                *[F.sum(name).alias(name) for name in ("samples", "with_zip")]
            )

        superseded_df = self.store.read(
            COUNTED_SAMPLES, matching=batch_df.select("sample_key")
        )
        signed_counts_df = to_signed_counts(
            batch_df.filter(~F.col(TOMBSTONE_COLUMN)), 1
        ).union(to_signed_counts(superseded_df, -1))
        deltas_df = self._store_for_batch(sum_counts(signed_counts_df))
        totals_df = sum_counts(
            self.store.read(self.table, matching=deltas_df.select(*group_keys)).union(
                deltas_df
            )
        )
        return {
            self.table: totals_df.withColumn(TOMBSTONE_COLUMN, F.col("samples") == 0),
            COUNTED_SAMPLES: batch_df,
        }
