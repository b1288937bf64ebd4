"""Data quality checks that fail a job before it publishes a table corrupted by a join.

The checks count written rows instead of reading task metrics, which stage retries would inflate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DataQualityError(ValueError):
    """Raised when the data violates a constraint that the output depends on."""


def require_unique(df: DataFrame, keys: Sequence[Column | str], step: str) -> None:
    """Raise ``DataQualityError`` if there are duplicate keys."""
    duplicate_keys = (
        df.groupBy(*keys).count().filter(F.col("count") > 1).drop("count").take(3)
    )
    if duplicate_keys:
        raise DataQualityError(
            f"{step} repeated keys, such as {[tuple(row) for row in duplicate_keys]}"
        )


def require_same_count(before_df: DataFrame, after_df: DataFrame, step: str) -> None:
    """Raise ``DataQualityError`` if a step changed the row count."""
    expected = before_df.count()
    actual = after_df.count()
    if expected != actual:
        raise DataQualityError(f"{step} turned {expected} rows into {actual}")
