"""Bucketed tables, written in incremental layers, that Spark can group and join on their key without a shuffle.

Each published version holds one layer of every table, written with ``bucketBy`` into the same number of buckets.
Spark gets bucketing metadata only from its catalog, so a read registers an external table with one partition per
layer. The files remain the source of truth: any session can register the table again, and the default in-memory
catalog is sufficient.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episurv.filesystem import qualify_path, read_text, write_text
from episurv.sources.publication import Version

LAYER_COLUMN = "layer"


def write_layer(
    version: Version, table: str, df: DataFrame, key: str, buckets: int
) -> None:
    """Write a layer as one sorted file per bucket."""
    spark = df.sparkSession
    temp_table = f"{_catalog_table_name(version, table)}_new"
    writer = df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
    writer.saveAsTable(
        temp_table, "parquet", path=qualify_path(spark, version.path(table))
    )
    # The table is external, so dropping it removes the catalog entry but keeps the files.
    spark.sql(f"DROP TABLE {temp_table}")
    write_text(spark, version.path(f"{table}.buckets"), str(buckets))


def get_bucket_count(spark: SparkSession, version: Version, table: str) -> int:
    """Return the number of buckets in a layer."""
    return int(read_text(spark, version.path(f"{table}.buckets")))


def read_layers(
    spark: SparkSession, versions: Sequence[Version], table: str, schema: str, key: str
) -> DataFrame:
    """Read all rows of a full version and its subsequent incremental layers, with one partition per bucket."""
    catalog_table = _catalog_table_name(versions[0], table)
    paths = [qualify_path(spark, version.path(table)) for version in versions]
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {catalog_table} ({schema}, {LAYER_COLUMN} int) USING parquet PARTITIONED BY ({LAYER_COLUMN})
        CLUSTERED BY ({key}) SORTED BY ({key}) INTO {get_bucket_count(spark, versions[0], table)} BUCKETS
        LOCATION {{path}}""",
        path=paths[0],
    )
    for version, path in zip(versions, paths, strict=True):
        partition_spec = f"PARTITION ({LAYER_COLUMN} = {version.number})"
        spark.sql(
            f"ALTER TABLE {catalog_table} ADD IF NOT EXISTS {partition_spec} LOCATION {{path}}",
            path=path,
        )
    return (
        spark.table(catalog_table)
        .filter(F.col(LAYER_COLUMN) <= versions[-1].number)
        .drop(LAYER_COLUMN)
    )


def _catalog_table_name(version: Version, table: str) -> str:
    return f"episurv_{table}_{version.name.replace('-', '_')}"
