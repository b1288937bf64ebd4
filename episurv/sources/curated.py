"""Read and write the curated sequences and cases tables that a refresh publishes.

Each table is stored in two formats: CSV for the dashboard and manual use, and clustered Parquet for page requests and
downstream Spark jobs.
"""

from pyspark.sql import DataFrame, SparkSession

from episurv.sources.clustered import (
    NO_FILTER,
    ReadFilter,
    read_clustered,
    read_for_requests,
    write_clustered,
)
from episurv.sources.csv_files import read_snapshot, write_snapshot
from episurv.sources.publication import Publication, Version
from episurv.sources.schemas import CURATED_TABLE_SCHEMAS

# The name of the refresh's publication within its output directory.
CURATED_PUBLICATION = "curated"


def get_latest_refresh(spark: SparkSession, output_dir: str) -> Version:
    """Return the latest version that a refresh published to ``output_dir``."""
    return Publication(spark, output_dir, CURATED_PUBLICATION).current()


def write_curated(version: Version, table: str, rows: DataFrame) -> DataFrame:
    """Write a curated table as both Parquet and CSV, and return a DataFrame that reads the Parquet output."""
    parquet_df = write_curated_parquet(version, table, rows)
    write_snapshot(parquet_df, version.path(table))
    return parquet_df


def write_curated_parquet(version: Version, table: str, rows: DataFrame) -> DataFrame:
    """Write a curated table as Parquet and return a DataFrame that reads the output."""
    write_clustered(rows, version.path(f"parquet/{table}"))
    return read_curated(rows.sparkSession, version, table)


def read_curated(
    spark: SparkSession,
    version: Version,
    table: str,
    read_filter: ReadFilter = NO_FILTER,
) -> DataFrame:
    """Read a curated table from Parquet, optionally filtered by region and date."""
    return read_clustered(
        spark,
        version.path(f"parquet/{table}"),
        CURATED_TABLE_SCHEMAS[table],
        read_filter,
    )


def read_curated_for(requests: DataFrame, version: Version, table: str) -> DataFrame:
    """Read only the Parquet files of a curated table that the given page requests need."""
    return read_for_requests(
        version.path(f"parquet/{table}"), CURATED_TABLE_SCHEMAS[table], requests
    )


def read_curated_csv(spark: SparkSession, version: Version, table: str) -> DataFrame:
    """Read a curated table from CSV."""
    return read_snapshot(spark, version.path(table), CURATED_TABLE_SCHEMAS[table])
