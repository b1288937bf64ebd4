"""Row-level diff between two versions of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episurv.operators.timeseries import SeriesSpec, align_daily_tables


def compare_versions(
    before_df: DataFrame, after_df: DataFrame, keys: Sequence[str] | SeriesSpec
) -> DataFrame:
    """Return one row per key in either version, with an ``action`` column and ``before`` and ``after`` structs.

    The action is 'inserted', 'deleted', 'updated' or 'unchanged'; comparison is null-safe. Keys must not be null.
    With a ``SeriesSpec``, rows are co-located by series key alone, so an input partitioned that way is not shuffled.
    """
    series, keys = (
        (keys, keys.row_key) if isinstance(keys, SeriesSpec) else (None, list(keys))
    )
    values = F.struct(*[name for name in after_df.columns if name not in keys])
    old, new = F.col("before"), F.col("after")
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .when(old.eqNullSafe(new), "unchanged")
        .otherwise("updated")
    )
    old_df = before_df.select(*keys, values.alias("before"))
    new_df = after_df.select(*keys, values.alias("after"))
    joined_df = (
        old_df.join(new_df, keys, "full")
        if series is None
        else align_daily_tables(series, old_df, new_df)
    )
    return joined_df.select(*keys, action.alias("action"), old, new)
