"""Read and write CSV files with headers: snapshots published by this library, and third-party exports."""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from episurv.functions.dates import parse_day_of_timestamp
from episurv.functions.numeric import finite
from episurv.operators.guards import DataQualityError
from episurv.operators.joins import broadcast_if_small
from episurv.sources.csv_syntax import CSV_SYNTAX
from episurv.sources.split_records import list_file_paths, read_records
from episurv.workspace import materialize

# RFC 4180: a quote is escaped by doubling it, and whitespace is part of the value.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark reads an unquoted empty field as its null token. With a token that never occurs in the data, a quoted empty
# field stays an empty string. Unicode reserves these two code points for internal use.
UNUSED_NULL_TOKEN = "\ufdd0\ufdd1"
# Snapshot fields may contain line breaks, so ``read_snapshot`` reads each file in a single task.
SNAPSHOT_MAX_ROWS_PER_FILE = 250_000
# Columns that locate a record in the source files.
POSITION_COLUMNS = ("file_no", "record_no", "first_line")


def write_snapshot(df: DataFrame, path: str) -> None:
    """Write row-limited CSV files with headers to a new directory. Null is unquoted; an empty string is ``""``."""
    df.write.option("maxRecordsPerFile", SNAPSHOT_MAX_ROWS_PER_FILE).csv(
        path, lineSep="\n", **CSV_OPTIONS
    )


def read_snapshot(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read ``write_snapshot`` output losslessly, failing if a header or value does not match the schema."""
    return spark.read.csv(
        path,
        schema,
        lineSep="\n",
        multiLine=True,
        nullValue=UNUSED_NULL_TOKEN,
        enforceSchema=False,
        mode="FAILFAST",
        **CSV_OPTIONS,
    )


def read_csv_by_header(
    spark: SparkSession,
    path: str,
    schema: str,
    header_names: Mapping[str, str] | None = None,
    missing: Sequence[str] = (),
    optional: Collection[str] = (),
    placed: bool = False,
    single_use: bool = False,
) -> DataFrame:
    """Read the columns of ``schema`` from CSV files of any size, resolving them against each file's own header.

    Large files are split across tasks, even if quoted fields contain line breaks. Lines end in LF or CRLF. Records are
    parsed once and materialized for reuse. ``single_use`` skips the materialization where possible; the files must
    then stay unchanged until the result has been consumed.

    ``header_names`` maps a column name to its header where they differ, and ``missing`` lists null markers such as
    'ND'. Numbers may have thousands separators, dates may include a time, and arrays are JSON. Unparseable values and
    unquoted empty fields become null. A file that lacks a column raises ``DataQualityError``, unless the column is
    ``optional``. If ``placed`` is set, rows begin with ``file_no`` (in file name order), ``record_no`` (excluding the
    header) and the record's ``first_line``, all 1-based.
    """
    target_schema = StructType.fromDDL(schema)
    cells_df = _read_cells(
        spark, path, target_schema.names, header_names, missing, optional, single_use
    )
    columns = [
        _try_cast(F.col("cells")[field.name], field.dataType).alias(field.name)
        for field in target_schema
    ]
    return cells_df.select(*(POSITION_COLUMNS if placed else ()), *columns)


def find_csv_errors(
    spark: SparkSession,
    path: str,
    schema: str,
    header_names: Mapping[str, str] | None = None,
    missing: Sequence[str] = (),
    optional: Collection[str] = (),
    single_use: bool = False,
) -> DataFrame:
    """Report the records and values that ``read_csv_by_header`` would misread or convert to null.

    Each error includes its ``path``, ``record_no`` and ``first_line``. A record-level ``problem`` is 'repeated_header',
    or else 'extra_fields' or 'missing_fields' if the number of ``fields`` differs from the header's. The values of such
    a record may be misaligned, so they are not validated. Any other record gets an 'unreadable' error for each
    ``column_name`` whose ``value`` is non-empty and cannot be cast to the column's type.
    """
    target_schema = StructType.fromDDL(schema)
    field_count = F.col("fields")
    header_width = F.col("width")

    def build_error(
        problem: Column | str,
        column_name: str | None = None,
        value: Column | None = None,
    ) -> Column:
        details = {"problem": problem, "column_name": column_name, "value": value}
        return F.struct(
            [
                F.lit(detail).cast("string").alias(name)
                for name, detail in details.items()
            ]
        )

    def is_unparseable(field: StructField) -> Column:
        cell = F.col("cells")[field.name]
        return (cell != "") & _try_cast(cell, field.dataType).isNull()

    def check_value(field: StructField) -> Column:
        return F.when(
            is_unparseable(field),
            build_error("unreadable", field.name, F.col("cells")[field.name]),
        )

    record_error = (
        F.when(F.col("record") == F.col("header"), "repeated_header")
        .when(field_count > header_width, "extra_fields")
        .when(field_count < header_width, "missing_fields")
    )
    errors = F.when(
        record_error.isNull(), F.array(*map(check_value, target_schema))
    ).otherwise(F.array(build_error(record_error)))
    # Filter first: building the error array costs far more than checking for errors. String columns always parse.
    non_string_fields = [
        field for field in target_schema if field.dataType != StringType()
    ]
    return (
        _read_cells(
            spark,
            path,
            target_schema.names,
            header_names,
            missing,
            optional,
            single_use,
        )
        .withColumn("fields", F.size("record"))
        .filter(
            reduce(
                or_, map(is_unparseable, non_string_fields), record_error.isNotNull()
            )
        )
        .select(
            "path",
            "record_no",
            "first_line",
            "fields",
            F.inline(F.array_compact(errors)),
        )
    )


def _try_cast(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, NumericType):
        return finite(F.replace(text, F.lit(",")).try_cast(data_type))
    if isinstance(data_type, DateType):
        return parse_day_of_timestamp(text)
    if isinstance(data_type, ArrayType):
        return F.from_json(text, data_type)
    return text.try_cast(data_type)


def _read_cells(
    spark: SparkSession,
    path: str,
    column_names: Sequence[str],
    header_names: Mapping[str, str] | None,
    missing: Sequence[str],
    optional: Collection[str],
    single_use: bool,
) -> DataFrame:
    """Return the data records joined to their file layouts, with the requested columns as strings in ``cells``."""

    def extract_cell(name: str) -> Column:
        text = F.get("record", F.col("columns")[name])
        return F.when(~text.isin(*missing), text).alias(name)

    records = read_records(spark, path, CSV_SYNTAX, single_use)
    headers = records.filter(F.col("record_no") == 1).join(
        list_file_paths(spark, path), "file", "left"
    )
    layouts = _resolve_file_layouts(
        headers,
        {name: (header_names or {}).get(name, name) for name in column_names},
        optional,
    )
    data_records = records.filter(F.col("record_no") > 1).join(
        broadcast_if_small(layouts), "file"
    )
    return data_records.withColumns(
        {
            "record_no": F.col("record_no") - 1,
            "cells": F.struct(*map(extract_cell, column_names)),
        }
    )


def _resolve_file_layouts(
    headers: DataFrame, header_names: Mapping[str, str], optional: Collection[str]
) -> DataFrame:
    """Return each file's ``path``, ``file_no``, ``header``, ``width`` and the indices of the requested ``columns``."""
    column_indices = [
        (F.array_position("record", header_name) - 1).cast("int").alias(name)
        for name, header_name in header_names.items()
    ]
    # This unpartitioned window only processes one row per file.
    file_no = (
        F.row_number().over(Window.orderBy("path")).cast("bigint").alias("file_no")
    )
    layout_columns = {
        "columns": F.struct(column_indices),
        "header": F.col("record"),
        "width": F.size("record"),
    }
    layouts = materialize(
        headers.withColumns(layout_columns).select(
            "file", "path", *layout_columns, file_no
        )
    )
    required = [name for name in header_names if name not in optional]
    first_invalid_paths = [
        F.min(F.when(F.col("columns")[name] < 0, F.col("path"))) for name in required
    ]
    for name, file_path in zip(
        required, layouts.agg(F.array(first_invalid_paths)).first()[0], strict=True
    ):
        if file_path is not None:
            raise DataQualityError(
                f"{file_path} has no column titled {header_names[name]!r}"
            )
    return layouts
