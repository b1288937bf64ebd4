"""Read wastewater site CSV files, laid out as ``<folder>/region=<name>/site=<name>/<any>.csv``.

Region and site appear only in the path. All sites are read in one scan.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from episurv.functions.dates import parse_day_of_timestamp
from episurv.functions.numeric import finite
from episurv.functions.text import split_csv_line, split_csv_lines
from episurv.sources.folder_names import path_field, source_path


def read_viral_load_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the viral load files of all sites, with one row per assay.

    Column headers vary by site, so assay id, date and gene copies are read by position.
    """
    schema = "assay_id bigint, sample_date date, gene_copies double"
    df = spark.read.csv(
        folder, schema, header=True, recursiveFileLookup=True, mode="FAILFAST"
    )
    copies = finite(F.col("gene_copies")).alias("gene_copies")
    return df.select(
        "assay_id", path_field("region"), path_field("site"), "sample_date", copies
    ).distinct()


def read_assay_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all sites' result files, also partitioned by ``pathogen=<name>``, as a ``wastewater_assays`` table.

    Columns are read by position. After the date, a covid file has the copies, an mpox file has a label and the
    copies, and a hepatitis file has one well per remaining header column. The source has no ids, so ``assay_id`` is
    generated from line order within each site's files, which are sorted by name.
    """
    series_keys = ["pathogen", "region", "site"]
    file_number = (
        F.row_number()
        .over(Window.partitionBy(*series_keys).orderBy("path"))
        .cast("bigint")
    )
    lines = _explode_data_lines(
        _read_site_files(spark, folder, *series_keys).withColumn(
            "file_number", file_number
        )
    )
    pathogen = F.col("pathogen")
    copies = F.get(
        "fields", F.when(pathogen == "mpox", 2).when(pathogen != "hepatitis", 1)
    )
    return lines.select(
        (F.shiftleft("file_number", 32) + F.col("number")).alias("assay_id"),
        *series_keys,
        parse_day_of_timestamp(F.get("fields", 0)).alias("sample_date"),
        copies.try_cast("double").alias("copies"),
        F.when(
            pathogen == "hepatitis", F.slice("fields", 2, F.size("titles") - 1)
        ).alias("ct_replicates"),
    )


def read_lineage_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sites' wide-format lineage files as a ``wastewater_lineages`` table.

    A file has a row id, a date and one percentage column per lineage. The lineages differ by site, so
    each file is parsed against its own header. Cells without a header or a numeric value are dropped.
    """
    lines = _explode_data_lines(_read_site_files(spark, folder, "region", "site"))

    def parse_share(header_name: Column, index: Column) -> Column:
        pct = F.when(index >= 2, F.get("fields", index).try_cast("double"))
        return F.struct(header_name.alias("lineage"), pct.alias("pct"))

    return lines.select(
        F.get("fields", 0).try_cast("bigint").alias("row_id"),
        "region",
        "site",
        parse_day_of_timestamp(F.get("fields", 1)).alias("sample_date"),
        F.filter(
            F.transform("titles", parse_share), lambda share: share["pct"].isNotNull()
        ).alias("shares"),
    )


def _read_site_files(
    spark: SparkSession, folder: str, *partition_fields: str
) -> DataFrame:
    """Return one row per file with the values of its ``partition_fields``, its ``path`` and its ``lines``."""
    files = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    lines = split_csv_lines(F.col("value")).alias("lines")
    return files.select(
        *map(path_field, partition_fields), source_path().alias("path"), lines
    )


def _explode_data_lines(files: DataFrame) -> DataFrame:
    """Return one row per data line with its ``number``, its ``fields`` and its file's header as ``titles``."""
    with_header = files.withColumn("titles", split_csv_line(F.get("lines", 0)))
    lines = with_header.select(
        *with_header.drop("lines").columns,
        F.posexplode_outer("lines").alias("number", "line"),
    )
    return lines.filter(F.col("number") > 0).withColumn(
        "fields", split_csv_line(F.col("line"))
    )
