"""Base class for live tables.

A stateful aggregation reduces the stream to one value per key and emits the keys updated by each micro-batch.
These are converted to upserts and applied to the stored table in a single commit.

There is no watermark, because corrections can arrive a year late and none may be dropped. State is one small row per
key, stored in RocksDB. Every aggregate is insensitive to ordering and duplicates, and every upsert sets absolute
values, so replaying a micro-batch after a failure is idempotent.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from contextlib import ExitStack
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from episurv.operators.partitioning import SHUFFLE_PARTITIONS
from episurv.operators.timeseries import SeriesSpec
from episurv.session import session_conf
from episurv.settings import DEFAULT_SETTINGS, Settings
from episurv.sources.publication import Publication
from episurv.sources.store import TableSpec, TableStore
from episurv.sources.tables import stream_table
from episurv.workspace import temporary_table

# State grows with the table, so keep it off-heap and checkpoint only the changelog.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class LiveTable(ABC):
    """A table in ``output_dir`` that is updated incrementally from Parquet files arriving in ``input_dir``.

    ``files_per_batch`` limits the files read per input table in each micro-batch. ``state_partitions`` defaults to the
    session's shuffle partitions. Every micro-batch checkpoints each state partition, and their number cannot be
    changed after the first run.
    """

    table: ClassVar[TableSpec]
    ledgers: ClassVar[tuple[TableSpec, ...]] = ()

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str,
        settings: Settings = DEFAULT_SETTINGS,
        files_per_batch: int | None = None,
        state_partitions: int | None = None,
    ) -> None:
        self.spark = spark
        self.input_dir = input_dir
        self.settings = settings
        self.files_per_batch = files_per_batch
        self.state_partitions = state_partitions
        publication = Publication(spark, output_dir, f"live_{self.table.name}")
        self.store = TableStore(
            publication, [self.table, *self.ledgers], settings.store_buckets
        )
        self._batch_tables = ExitStack()

    @abstractmethod
    def updates(self) -> DataFrame:
        """Return the streaming aggregation whose updated rows form each micro-batch."""

    def screen(self, batch_df: DataFrame) -> DataFrame:
        """Preprocess a micro-batch for ``upserts``. It is still partitioned by key, so a key join won't shuffle it."""
        return batch_df

    def upserts(self, batch_df: DataFrame) -> Mapping[TableSpec, DataFrame]:
        """Return a micro-batch's changes for each stored table. By default, its rows are upserted as is."""
        return {self.table: batch_df}

    def read(self) -> DataFrame:
        """Return the table as of the last committed micro-batch."""
        return self.store.read(self.table)

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Without a ``trigger_interval``, it processes all available files and stops."""
        trigger = (
            {"availableNow": True}
            if trigger_interval is None
            else {"processingTime": trigger_interval}
        )
        partition_conf = (
            {SHUFFLE_PARTITIONS: str(self.state_partitions)}
            if self.state_partitions
            else {}
        )
        with session_conf(self.spark, STATE_STORE_CONF | partition_conf):
            return (
                self.updates()
                .writeStream.outputMode("update")
                .option(
                    "checkpointLocation", f"{self.store.publication.folder}/_stream"
                )
                .foreachBatch(self._apply)
                .trigger(**trigger)
                .start()
            )

    def catch_up(self) -> DataFrame:
        """Process all files that have arrived since the last run and return the table."""
        self.start().awaitTermination()
        return self.read()

    def _stream(self, table: str) -> DataFrame:
        return stream_table(self.spark, self.input_dir, table, self.files_per_batch)

    def _restate_series(
        self,
        batch_df: DataFrame,
        series: SeriesSpec,
        transform: Callable[[DataFrame], DataFrame],
    ) -> Mapping[TableSpec, DataFrame]:
        """Merge a micro-batch into the stored series, recompute them with ``transform`` and return the changed rows."""
        join_keys = series.row_key
        stored_df = self.store.read(
            self.table, matching=batch_df.select(*series.keys).distinct()
        )
        input_columns = batch_df.drop(*join_keys).columns
        stored_columns = stored_df.drop(*join_keys).columns
        joined_df = stored_df.select(
            *join_keys, F.struct(stored_columns).alias("before")
        ).join(
            batch_df.select(*join_keys, F.struct(input_columns).alias("arrived")),
            join_keys,
            "full",
        )
        incoming = F.col("arrived")
        existing = F.col("before")
        merged_values = {
            name: F.when(incoming.isNull(), existing[name]).otherwise(incoming[name])
            for name in input_columns
        }
        recomputed_df = transform(joined_df.withColumns(merged_values).drop("arrived"))
        return {
            self.table: recomputed_df.filter(
                ~F.struct(stored_columns).eqNullSafe(existing)
            )
        }

    def _store_for_batch(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame in a temporary table that lasts until the current micro-batch is committed."""
        return self._batch_tables.enter_context(temporary_table(self.spark, df))

    def _apply(self, batch_df: DataFrame, _batch_id: int) -> None:
        # Materialize the micro-batch so it passes through the state store only once. This also makes its size known
        # and lets the upserts use adaptive query execution, which is disabled in a stateful stream's session.
        with self._batch_tables:
            staged_df = self._store_for_batch(self.screen(batch_df))
            read_version = self.store.publication.newest_number()
            self.store.commit(
                self.upserts(staged_df), after=read_version, size=staged_df.count()
            )
