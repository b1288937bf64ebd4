"""Deduplicate resent, corrected and resubmitted rows, keeping the latest.

These use aggregations instead of window functions: partial aggregation runs before the shuffle, so a heavily
skewed key shuffles only one row per task. They also work on streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_latest_rows(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return the entire row with the greatest ``order_col`` for each key, including any null values.

    The row is packed into a single struct so that all consumers of the result reuse one shuffle. Spark cannot
    prune columns inside the struct, so select only the columns you need first.
    """
    value_cols = [name for name in df.columns if name not in (*keys, order_col)]
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(order_col, *value_cols)).alias("_row"))
        .select(*keys, "_row.*")
    )


def latest_non_null(value_col: str, order_col: str) -> Column:
    """Return an aggregate expression for the non-null ``value_col`` with the greatest ``order_col``."""
    return F.max_by(
        value_col, F.when(F.col(value_col).isNotNull(), F.col(order_col))
    ).alias(value_col)
