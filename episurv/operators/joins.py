"""Join helpers for skewed keys and for lookup tables that grow with the data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 32 << 20


def join_lookup_table(
    df: DataFrame, table: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table that has one row per non-null join key.

    Spark broadcasts the table if it is small enough. Otherwise, adaptive query execution splits skewed partitions
    across tasks, but only if both sides come directly from a shuffle. A table that was just aggregated by the join
    key would skip that shuffle, so the null-safe comparison is used to force one.
    """
    lookup_df = table.withColumnRenamed(key, "_key")
    return df.join(lookup_df, F.col(key).eqNullSafe(F.col("_key")), how).drop("_key")


def fits_broadcast(table: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Return whether a materialized table is at most ``max_bytes`` when serialized as JSON."""
    return (
        table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    ) <= max_bytes


def broadcast_if_small(
    table: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a materialized table if it passes ``fits_broadcast``.

    A larger table falls back to a shuffle join, which returns the same rows and lets Spark split skewed partitions.
    """
    return F.broadcast(table) if fits_broadcast(table, max_bytes) else table
