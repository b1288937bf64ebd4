"""Merge-on-read Parquet tables that support upserts, used by the merge and streaming jobs.

Each table is bucketed by a hash of its leading keys. A commit appends a delta layer of changed rows to each affected
bucket, and a bucket with too many layers is compacted into a single layer sorted by key. Key lookups read only the
matching buckets. Each version lists its active layers in a small manifest file.
"""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from episurv.filesystem import list_directory, read_text, write_text
from episurv.operators.latest import get_latest_rows
from episurv.session import session_conf
from episurv.settings import DEFAULT_SETTINGS
from episurv.sources.publication import Publication, Version

# Boolean column that marks a row in a commit as a delete of its key.
TOMBSTONE_COLUMN = "_deleted"
BUCKET_COLUMN = "key_bucket"
LAYERS_FILE = "layers.json"
# Commits with at least this many rows per bucket skip the shuffle; each task keeps one file open per bucket.
BULK_ROWS_PER_BUCKET = 10_000
MAX_OPEN_FILES = 32
PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": 8 << 20}


@dataclass(frozen=True)
class TableSpec:
    """The name, schema and non-null primary key columns of a table.

    Lookups use the first ``lookup_keys`` key columns, or all of them by default.
    """

    name: str
    schema: str
    keys: tuple[str, ...]
    lookup_keys: int | None = None

    def bucket(self, buckets: int) -> Column:
        """Return a row's bucket ID. Keys are hashed as strings so the result does not depend on numeric type width."""
        return F.pmod(
            F.xxhash64(
                *[F.col(key).cast("string") for key in self.keys[: self.lookup_keys]]
            ),
            buckets,
        )


class TableStore:
    """A set of tables with atomic commits: a commit applies to all of them or, if interrupted, to none.

    The number of ``buckets`` cannot be changed after the first commit.
    """

    def __init__(
        self,
        publication: Publication,
        tables: Sequence[TableSpec],
        buckets: int = DEFAULT_SETTINGS.store_buckets,
        compact_after: int = 16,
    ) -> None:
        self.spark = publication.spark
        self.publication = publication
        self.tables = tables
        self.buckets = buckets
        self.compact_after = compact_after

    def read(self, table: TableSpec, matching: DataFrame | None = None) -> DataFrame:
        """Return the current snapshot of the table; later commits do not affect the result.

        If ``matching``, a DataFrame of lookup keys, is given, only rows with those keys are read.
        """
        bucket_layers = self._layers()[table.name]
        if matching is not None and any(bucket_layers):
            bucket_layers = [
                bucket_layers[row[0]]
                for row in matching.select(table.bucket(len(bucket_layers)))
                .distinct()
                .collect()
            ]
        return self._overlay(table, bucket_layers, matching)

    def commit(
        self,
        changes: Mapping[TableSpec, DataFrame],
        after: int | None = None,
        size: int = 0,
    ) -> None:
        """Apply upserts and deletes to every table. ``changes`` must contain at most one row per key.

        If the changes were derived from stored rows, pass the publication's ``newest_number`` from before that read
        as ``after``. The commit then fails instead of overwriting a concurrent commit.

        Changes are shuffled so that each bucket gets one file. Pass the row count of the largest change set as
        ``size`` to let a large commit skip that shuffle and its sort.
        """
        after = self.publication.newest_number() if after is None else after
        manifest = self._layers()
        with self.publication.new_version(full=after == 0, after=after) as version:
            for table in self.tables:
                bucket_layers = manifest[table.name]
                skip_shuffle = len(bucket_layers) <= min(
                    MAX_OPEN_FILES, size // BULK_ROWS_PER_BUCKET
                )
                self._add_layers(
                    table,
                    changes[table],
                    bucket_layers,
                    version,
                    "changes",
                    skip_shuffle,
                )
                if buckets_to_compact := [
                    layers
                    for layers in bucket_layers
                    if len(layers) > self.compact_after
                ]:
                    compacted_df = self._overlay(table, buckets_to_compact)
                    for layers in buckets_to_compact:
                        layers.clear()
                    self._add_layers(
                        table, compacted_df, bucket_layers, version, "compacted"
                    )
            write_text(self.spark, version.path(LAYERS_FILE), json.dumps(manifest))

    def obsolete_paths(self) -> list[str]:
        """Return the markers and directories of versions with no active layers, for a retention job to delete."""
        active_versions = {
            layer.split("/")[0]
            for bucket_layers in self._layers().values()
            for layers in bucket_layers
            for layer in layers
        }
        return self.publication.obsolete_paths(active_versions)

    def _layers(self) -> dict[str, list[list[str]]]:
        """Load the manifest: the layer directories of each table and bucket, oldest first."""
        if versions := self.publication.live_versions():
            return json.loads(read_text(self.spark, versions[-1].path(LAYERS_FILE)))
        return {table.name: [[] for _ in range(self.buckets)] for table in self.tables}

    def _overlay(
        self,
        table: TableSpec,
        bucket_layers: Sequence[list[str]],
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Merge the delta layers of the given buckets into their base layers."""

        def read_layers(layer_paths: Iterable[str]) -> DataFrame:
            reader = self.spark.read.schema(
                f"{table.schema}, {TOMBSTONE_COLUMN} boolean, _version int"
            )
            df = reader.parquet(
                *[f"{self.publication.folder}/{layer}" for layer in layer_paths],
                recursiveFileLookup=True,
            )
            return (
                df
                if matching is None
                else df.join(matching, matching.columns, "left_semi")
            )

        if not any(bucket_layers):
            return self.spark.createDataFrame([], table.schema).limit(0)
        df = read_layers(layers[0] for layers in bucket_layers if layers)
        if delta_layers := [layer for layers in bucket_layers for layer in layers[1:]]:
            latest_df = get_latest_rows(
                read_layers(delta_layers), table.keys, "_version"
            )
            df = df.join(latest_df, list(table.keys), "left_anti").unionByName(
                latest_df
            )
        return df.filter(~F.col(TOMBSTONE_COLUMN)).select(
            StructType.fromDDL(table.schema).names
        )

    def _add_layers(
        self,
        table: TableSpec,
        rows: DataFrame,
        bucket_layers: Sequence[list[str]],
        version: Version,
        label: str,
        skip_shuffle: bool = False,
    ) -> None:
        """Write rows partitioned by bucket and append the new directories to ``bucket_layers``."""
        bucketed_df = rows.select(
            *StructType.fromDDL(table.schema).names,
            (
                F.col(TOMBSTONE_COLUMN)
                if TOMBSTONE_COLUMN in rows.columns
                else F.lit(False)
            ).alias(TOMBSTONE_COLUMN),
            F.lit(version.number).alias("_version"),
            table.bucket(len(bucket_layers)).alias(BUCKET_COLUMN),
        )
        layer_dir = f"{table.name}/{label}"
        if not skip_shuffle:
            bucketed_df = bucketed_df.hint(
                "rebalance", BUCKET_COLUMN
            ).sortWithinPartitions(BUCKET_COLUMN, *table.keys)
        writer_conf = (
            {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES + 1)}
            if skip_shuffle
            else {}
        )
        with session_conf(bucketed_df.sparkSession, writer_conf):
            bucketed_df.write.options(**PARQUET_OPTIONS).partitionBy(
                BUCKET_COLUMN
            ).parquet(version.path(layer_dir))
        for name in list_directory(self.spark, version.path(layer_dir)):
            if name.startswith(f"{BUCKET_COLUMN}="):
                bucket_layers[int(name.split("=")[1])].append(
                    f"{version.name}/{layer_dir}/{name}"
                )
