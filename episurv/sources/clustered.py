"""Parquet tables clustered by region and recency for data skipping.

Rows are partitioned by age band, then range-partitioned and sorted by ``region`` and ``days_past`` within each band.
Ranges are evenly sized, so a large region, or even a single day of it, spans many files while small regions share
one. A read skips data at three levels:

- partition pruning skips the directories of older bands;
- file pruning skips other regions, using a manifest that lists each file's regions and their minimum ``days_past``;
- predicate pushdown skips the row groups and pages of other regions and days, using Parquet statistics.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from episurv.workspace import materialize

# Inclusive upper bound in days of each band except the last. These match the recency windows offered on site pages.
AGE_BAND_LIMITS = (7, 30, 183, 365)
AGE_BAND_COLUMN = "age_band"
FILE_LIST_SCHEMA = "file string, region string, days_past int"
# For up to this many requested regions, the filter is pushed down to the scan so it can also skip data within files.
MAX_NAMED_REGIONS = 64
# Readers skip data by row group and page, so both are much smaller than the defaults.
PARQUET_OPTIONS = {
    "parquet.block.row.count.limit": 1 << 17,
    "parquet.page.row.count.limit": 1 << 12,
}


class ReadFilter(NamedTuple):
    """A filter for rows in ``regions`` that are at most ``window_days`` old. Unset fields do not filter."""

    regions: Sequence[str] | None = None
    window_days: int | None = None


NO_FILTER = ReadFilter()


def write_clustered(rows: DataFrame, path: str) -> None:
    """Write a new clustered table as standard Parquet, and its file manifest to ``<path>_regions``."""
    cluster_cols = [AGE_BAND_COLUMN, "region", "days_past"]
    # Materialize first: range partitioning samples its input, which would run the final joins and windows twice.
    banded = materialize(rows).withColumn(
        AGE_BAND_COLUMN, _age_bucket(F.col("days_past"))
    )
    partitioned = banded.repartitionByRange(*cluster_cols, F.hash(*rows.columns))
    partitioned.sortWithinPartitions(cluster_cols).write.options(
        **PARQUET_OPTIONS
    ).partitionBy(AGE_BAND_COLUMN).parquet(path)
    written = rows.sparkSession.read.schema(rows.schema).parquet(path)
    by_file_region = written.groupBy(
        F.substring_index("_metadata.file_path", "/", -2).alias("file"), "region"
    )
    by_file_region.agg(F.min("days_past").alias("days_past")).write.parquet(
        f"{path}_regions"
    )


def read_clustered(
    spark: SparkSession, path: str, schema: str, scope: ReadFilter = NO_FILTER
) -> DataFrame:
    """Read exactly the rows that match ``scope``. If it specifies regions, their files are resolved eagerly."""
    if scope.regions is None:
        df = spark.read.schema(f"{schema}, {AGE_BAND_COLUMN} int").parquet(path)
        return df.filter(
            _filter_condition(scope)
            & (F.col(AGE_BAND_COLUMN) <= _age_bucket(F.lit(scope.window_days)))
        ).drop(AGE_BAND_COLUMN)
    return _read_files(
        path, schema, _read_manifest(spark, path).filter(_filter_condition(scope))
    ).filter(_filter_condition(scope))


def read_for_requests(path: str, schema: str, requests: DataFrame) -> DataFrame:
    """Read a superset of the rows needed by ``requests``, each a ``region`` and ``window_days`` (null for all days).

    A file is opened only if a single request matches both its region and its days, so requesting one region's full
    history does not widen the window for the others. Files are resolved eagerly by a join with the manifest.
    """
    window_days = F.col("window_days")
    max_windows = requests.groupBy("region").agg(
        F.when(F.bool_and(window_days.isNotNull()), F.max(window_days)).alias(
            "window_days"
        )
    )
    manifest = _read_manifest(requests.sparkSession, path).join(max_windows, "region")
    df = _read_files(
        path,
        schema,
        manifest.filter(window_days.isNull() | (F.col("days_past") <= window_days)),
    )
    region_windows = max_windows.take(MAX_NAMED_REGIONS + 1)
    if len(region_windows) > MAX_NAMED_REGIONS:
        return df
    return df.filter(
        reduce(
            or_,
            [
                _filter_condition(ReadFilter([region], window))
                for region, window in region_windows
            ],
            F.lit(False),
        )
    )


def _filter_condition(scope: ReadFilter) -> Column:
    is_recent = (
        F.lit(True)
        if scope.window_days is None
        else F.col("days_past") <= scope.window_days
    )
    return (
        is_recent
        if scope.regions is None
        else is_recent & F.col("region").isin(list(scope.regions))
    )


def _read_manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FILE_LIST_SCHEMA).parquet(f"{path}_regions")


def _read_files(path: str, schema: str, manifest: DataFrame) -> DataFrame:
    """Read the files listed in ``manifest``. Their paths are collected to the driver, as for any file scan."""
    file_paths = [
        f"{path}/{row.file}" for row in manifest.select("file").distinct().collect()
    ]
    return manifest.sparkSession.read.schema(schema).parquet(*file_paths)


def _age_bucket(days_past: Column) -> Column:
    """Return the zero-based age band index. A null age maps to the last band."""
    return F.ifnull(
        sum((days_past > limit).cast("int") for limit in AGE_BAND_LIMITS),
        F.lit(len(AGE_BAND_LIMITS)),
    )
