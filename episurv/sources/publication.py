"""Publish a set of tables atomically.

Each run writes a new version directory, claims its version number, then creates an empty commit marker named after it::

    <folder>/00000002-full-<id>/<table>/part-...
    <folder>/_claimed/00000002
    <folder>/_published/00000002-full-<id>

Readers resolve versions through the markers. They see either all tables of a run or none, a failed run leaves no
visible output, and in-flight queries keep their files. Nothing is renamed, so these guarantees also hold on
object stores.

Concurrency control is optimistic: overlapping runs compete for the same version number, and only one can create the
claim. The others fail and can be retried, so no run replaces a version that it has not seen. A claim is not a lock:
one left by a failed run is skipped.
"""

import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from episurv.filesystem import create_if_absent, create_empty_file, list_directory
from episurv.workspace import new_scratch_path

PUBLISH_MARKERS_DIR = "_published"
CLAIMS_DIR = "_claimed"


class OverlappingRunError(RuntimeError):
    """Raised when another run publishes to the same output while this one is in progress."""


@dataclass(frozen=True)
class Version:
    """The set of tables written by one run."""

    folder: str
    name: str

    @property
    def number(self) -> int:
        """The version number, starting at 1."""
        return int(self.name.split("-")[0])

    @property
    def is_full(self) -> bool:
        """Whether this is a full snapshot rather than an increment on the previous version."""
        return self.name.split("-")[1] == "full"

    def path(self, table: str) -> str:
        """Return the directory of a table in this version."""
        return f"{self.folder}/{self.name}/{table}"

    def write(self, table: str, rows: DataFrame) -> DataFrame:
        """Write a Parquet table and return a DataFrame that reads the output."""
        rows.write.parquet(self.path(table))
        return self.read(rows.sparkSession, table, rows.schema)

    def read(
        self, spark: SparkSession, table: str, schema: StructType | str
    ) -> DataFrame:
        """Read a Parquet table from this version."""
        return spark.read.schema(schema).parquet(self.path(table))


class Publication:
    """A versioned output stored in ``<output_dir>/<name>``.

    Without an ``output_dir``, versions are written to a new directory under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None, name: str) -> None:
        self.spark = spark
        self.folder = f"{output_dir or new_scratch_path(spark, 'output')}/{name}"

    def live_versions(self) -> list[Version]:
        """Return the latest full version and subsequent increments, oldest first; empty before the first run."""
        published = [
            Version(self.folder, name)
            for name in list_directory(self.spark, self._markers)
        ]
        last_full_index = max(
            (index for index, version in enumerate(published) if version.is_full),
            default=0,
        )
        return published[last_full_index:]

    def current(self) -> Version:
        """Return the latest published version."""
        versions = self.live_versions()
        if not versions:
            raise FileNotFoundError(f"nothing has been published in {self.folder}")
        return versions[-1]

    def newest_number(self) -> int:
        """Return the latest published version number, or 0 before the first run."""
        return max(self._numbers(self._markers), default=0)

    @contextmanager
    def new_version(
        self, *, full: bool = True, after: int | None = None
    ) -> Iterator[Version]:
        """Yield a version to write to, and publish it if the block succeeds and no other run has published first.

        If the run reads this output before the block, call ``newest_number`` before that read and pass it as ``after``.
        """
        after = self.newest_number() if after is None else after
        number = max([after, *self._numbers(self._claims)]) + 1
        version = Version(
            self.folder,
            f"{number:08d}-{'full' if full else 'changes'}-{uuid.uuid4().hex}",
        )
        yield version
        is_claimed = self.newest_number() == after and create_if_absent(
            self.spark, f"{self._claims}/{number:08d}"
        )
        # A skipped claim may belong to a run that has only stalled. Each run checks for the other's file after
        # creating its own, so at least one of them detects the conflict.
        if not is_claimed or self.newest_number() != after:
            raise OverlappingRunError(
                f"another run published to {self.folder} first; run this one again"
            )
        create_empty_file(self.spark, f"{self._markers}/{version.name}")
        if max(self._numbers(self._claims)) > number:
            raise OverlappingRunError(
                f"another run overtook this one in {self.folder}; run this one again"
            )

    def obsolete_paths(
        self, required_versions: Collection[str] | None = None
    ) -> list[str]:
        """List the markers, claims and directories of superseded or abandoned versions, for a retention job to delete.

        They are not deleted here, since only their owner knows when the last reader has finished. If
        ``required_versions`` names the versions that the latest one depends on, the others also count as superseded.
        """
        live = self.live_versions()
        if not live:
            return []
        if required_versions is not None:
            live = [
                version
                for version in live
                if version.name in required_versions or version == live[-1]
            ]
        version_paths = [
            f"{parent}/{name}"
            for parent in (self._markers, self.folder)
            for name in list_directory(self.spark, parent)
            if name[:8].isdigit()
            and int(name[:8]) <= live[-1].number
            and Version(self.folder, name) not in live
        ]
        return version_paths + [
            f"{self._claims}/{n:08d}"
            for n in self._numbers(self._claims)
            if n < live[-1].number
        ]

    def _numbers(self, folder: str) -> list[int]:
        return [int(name[:8]) for name in list_directory(self.spark, folder)]

    @property
    def _markers(self) -> str:
        return f"{self.folder}/{PUBLISH_MARKERS_DIR}"

    @property
    def _claims(self) -> str:
        return f"{self.folder}/{CLAIMS_DIR}"
