"""Parquet tables partitioned by region, so that a page can read its own region without a full table scan.

The partition value is a hash of the region, which is valid on any file system whatever the name's length or characters.
Thousands of small files are expensive to write and list, so when there are many regions they share partitions keyed by
a hash prefix. Files are sorted by region, which lets readers skip the row groups and pages of other regions.
"""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from episurv.sources.clustered import PARQUET_OPTIONS

FOLDER = "region_folder"
# Up to this many regions get one partition each. Beyond that, a partition holds at most about this many regions.
FOLDER_FANOUT = 256


def write_by_region(df: DataFrame, path: str, regions: int = 0) -> None:
    """Write a new table partitioned by region hash. ``regions`` is the approximate number of distinct regions.

    Rebalancing writes a small partition as one file and splits a large one across tasks.
    """
    partition_key = F.sha1("region")
    if regions > FOLDER_FANOUT:
        partition_key = partition_key.substr(
            1,
            next(
                digits for digits in count(2) if regions <= FOLDER_FANOUT * 16**digits
            ),
        )
    partitioned_df = (
        df.withColumn(FOLDER, partition_key)
        .hint("rebalance", FOLDER)
        .sortWithinPartitions(FOLDER, "region")
    )
    partitioned_df.write.options(**PARQUET_OPTIONS).partitionBy(FOLDER).parquet(
        f"{path}/regions"
    )
    # Store the schema separately, because an empty partitioned table has no files to infer it from.
    df.limit(0).write.parquet(f"{path}/schema")


def read_by_region(
    spark: SparkSession, path: str, region: str | None = None
) -> DataFrame:
    """Read a region-partitioned table, optionally filtered to one region."""
    schema = spark.read.parquet(f"{path}/schema").schema
    df = spark.read.schema(
        StructType([*schema, StructField(FOLDER, StringType())])
    ).parquet(f"{path}/regions")
    if region is not None:
        df = df.filter(
            F.sha1(F.lit(region)).startswith(F.col(FOLDER))
            & (F.col("region") == region)
        )
    return df.drop(FOLDER)
