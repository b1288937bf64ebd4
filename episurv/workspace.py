"""Intermediate tables stored in the cluster's shared directory, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from episurv.filesystem import resolve_hadoop_path


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory that is deleted on exit.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = f"file:{tempfile.mkdtemp(prefix='episurv-')}"
    _delete_on_exit(spark, temp_dir)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new, unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/episurv-{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a Parquet table that lasts until the application exits, and read it back.

    This truncates the lineage like a checkpoint, but downstream steps still get column pruning and accurate size
    statistics. The table is read with ``spark`` if given, otherwise with the DataFrame's own session.
    """
    spark = spark or rows.sparkSession
    scratch_path = new_scratch_path(spark, "step")
    rows.write.parquet(scratch_path)
    _delete_on_exit(spark, scratch_path)
    return spark.read.schema(rows.schema).parquet(scratch_path)


@contextmanager
def temporary_table(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but read with ``spark`` and deleted when the context exits, for long-running jobs."""
    scratch_path = new_scratch_path(spark, "batch")
    try:
        rows.write.parquet(scratch_path)
        yield spark.read.schema(rows.schema).parquet(scratch_path)
    finally:
        fs, hadoop_path = resolve_hadoop_path(spark, scratch_path)
        fs.delete(hadoop_path, True)


def _delete_on_exit(spark: SparkSession, scratch_path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, scratch_path)
    fs.deleteOnExit(hadoop_path)
