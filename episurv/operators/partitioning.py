"""Explicit partitioning for stages whose input size is a poor estimate of their cost."""

from pyspark.sql import DataFrame

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def repartition_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by ``keys`` into the session's configured number of shuffle partitions.

    Spark coalesces partitions by byte size, which can overload one task with rows that each need a model fit or
    explode into many more. It respects an explicit partition count, and skips the shuffle if the data is already
    partitioned this way.
    """
    return df.repartition(int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS)), *keys)
