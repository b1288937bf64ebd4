"""Readers for the raw input tables.

A table is read from the first of these locations that exists in the input directory:

``<table>.parquet``
    A Parquet file or directory. Use this format for large tables and for streaming.
``<table>/``
    Landing files as delivered by the upstream feed; see ``LANDING_READERS``.
``<table>.csv``
    A CSV file of any size, or a directory of them, with a header of the table's column names in any order. Arrays are
    JSON-encoded. The arrival timestamp and the leading ID column are optional; missing IDs follow file and row order.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from episurv.filesystem import exists
from episurv.sources import csv_files, map_layers, site_files, text_files
from episurv.sources.schemas import RAW_TABLE_SCHEMAS

LANDING_READERS = {
    "case_reports": partial(map_layers.read_case_layers, multi_line=True),
    "lineage_groups": text_files.read_group_files,
    "lookup_lines": text_files.read_lookup_files,
    "sample_lists": text_files.read_sample_lists,
    "state_case_files": text_files.read_snapshot_files,
    "wastewater_assays": site_files.read_assay_files,
    "wastewater_lineages": site_files.read_lineage_sheets,
    "zip_areas": partial(map_layers.read_area_collections, multi_line=True),
}
# Generated IDs store the record number in this many low bits and the file number in the high bits.
RECORD_BITS = 40


def table_path(input_dir: str, table: str) -> str:
    """Return the Parquet path of a raw table."""
    return f"{input_dir}/{table}.parquet"


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast columns to match the schema exactly, filling missing columns with nulls."""
    return df.select(
        [
            (F.col(field.name) if field.name in df.columns else F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in StructType.fromDDL(schema)
        ]
    )


def read_table(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    schema = RAW_TABLE_SCHEMAS[table]
    base_path = f"{input_dir}/{table}"
    if exists(spark, table_path(input_dir, table)):
        return spark.read.schema(schema).parquet(table_path(input_dir, table))
    if table in LANDING_READERS and exists(spark, base_path):
        return conform_to_schema(LANDING_READERS[table](spark, base_path), schema)
    if exists(spark, f"{base_path}.csv"):
        return _read_csv_table(spark, f"{base_path}.csv", schema)
    raise FileNotFoundError(f"{input_dir} holds no table {table}")


def optional_columns(schema: str) -> list[str]:
    """Return the columns that may be omitted when a raw table is supplied as CSV."""
    return [*_get_leading_id_columns(schema), "received_at"]


def _get_leading_id_columns(schema: str) -> list[str]:
    first_field = StructType.fromDDL(schema)[0]
    return [first_field.name] if first_field.dataType == LongType() else []


def _read_csv_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    df = csv_files.read_csv_by_header(
        spark, path, schema, optional=optional_columns(schema), placed=True
    )
    generated_id = F.shiftleft("file_no", RECORD_BITS) + F.col("record_no")
    return df.withColumns(
        {name: F.ifnull(name, generated_id) for name in _get_leading_id_columns(schema)}
    ).drop(*csv_files.POSITION_COLUMNS)


def stream_table(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a raw table's Parquet files as a stream, with its declared schema."""
    if not exists(spark, table_path(input_dir, table)):
        raise FileNotFoundError(f"{input_dir} holds no Parquet table {table}")
    reader = spark.readStream.schema(RAW_TABLE_SCHEMAS[table])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a path to a single file, but accepts a glob that matches one.
    return reader.parquet(table_path(input_dir, f"{{{table}}}"))
