"""Readers that load manually edited or feed-delivered text files into the raw table schemas."""

import yaml
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episurv.filesystem import exists, list_directory
from episurv.functions.text import trim_whitespace
from episurv.sources.csv_files import POSITION_COLUMNS, read_csv_by_header
from episurv.sources.folder_names import path_field, source_path
from episurv.sources.schemas import RAW_TABLE_SCHEMAS


def read_lookup_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read headerless 'key,value' files as a ``lookup_lines`` table. ``line_id`` is the line number within the file."""
    text = F.regexp_replace("value", "\\A\ufeff|\n\\z", "")
    files_df = spark.read.text(folder, wholetext=True).select(
        "_metadata.file_name", text.alias("text")
    )
    lines_df = files_df.select(
        "file_name", F.posexplode(F.split("text", "\n")).alias("place", "line_text")
    )
    return lines_df.select(
        (F.col("place") + 1).cast("bigint").alias("line_id"), "file_name", "line_text"
    )


def read_id_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Read the distinct sample IDs of each list from ``<folder>/list_name=<name>/<any>.txt``, one ID per line."""
    lines_df = spark.read.text(folder, recursiveFileLookup=True, pathGlobFilter="*.txt")
    ids_df = lines_df.select(
        path_field("list_name"), trim_whitespace(F.col("value")).alias("sample_id")
    )
    return ids_df.filter(F.col("sample_id") != "").distinct()


def read_sample_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory's ID lists and provider CSVs as a ``sample_lists`` table with one row per list and ID.

    Provider files match ``list_name=provider/<any>.csv`` and have the columns ``sample_id`` and ``supplied_by``. The
    last row for each ID is kept, even if it has no supplier, with files ordered by name.
    """
    ids_df = read_id_lists(spark, folder).withColumn("entry_id", F.lit(0))
    provider_dir = f"{folder}/list_name=provider"
    if not any(name.endswith(".csv") for name in list_directory(spark, provider_dir)):
        return ids_df
    provider_df = read_csv_by_header(
        spark,
        f"{provider_dir}/*.csv",
        "sample_id string, supplied_by string",
        placed=True,
    )
    suppliers_df = provider_df.groupBy(
        trim_whitespace(F.col("sample_id")).alias("sample_id")
    ).agg(F.max_by("supplied_by", F.struct(*POSITION_COLUMNS)).alias("supplied_by"))
    entries_df = suppliers_df.withColumns(
        {"list_name": F.lit("provider"), "entry_id": F.lit(1)}
    )
    return ids_df.unionByName(
        entries_df.filter(F.col("sample_id") != ""), allowMissingColumns=True
    )


def read_snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files under ``<folder>/<feed>/`` as a ``state_case_files`` table.

    File names come from the directory listing. A file is opened only if its text is selected and its name passes the
    query's filters.
    """
    files_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    file_name = F.substring_index(source_path(), "/", -2)
    return files_df.select(
        file_name.alias("file_name"), F.col("content").cast("string").alias("file_text")
    )


def read_group_files(spark: SparkSession, folder: str) -> DataFrame:
    """A folder's ``primary.yml`` and ``fallback.yml``, as far as they exist, as a ``lineage_groups`` table.

    Each maps the key of every group, in chart order, to its ``name``, its ``members`` and its ``color`` or
    the ``parent`` that lends one.
    """
    entries = []
    for config_name in ("primary", "fallback"):
        path = f"{folder}/{config_name}.yml"
        if not exists(spark, path):
            continue
        text = "".join(
            row.value for row in spark.read.text(path, wholetext=True).take(1)
        )
        for key, group in (yaml.safe_load(text) or {}).items():
            fields = [
                (group or {}).get(name)
                for name in ("name", "members", "parent", "color")
            ]
            entries.append((len(entries) + 1, config_name, str(key), *fields))
    return spark.createDataFrame(entries, RAW_TABLE_SCHEMAS["lineage_groups"])
