"""Grouped quantiles that avoid collecting a group's values in one task, as Spark's ``percentile`` does."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episurv.operators.ranking import accumulate, accumulate_large_groups


def approximate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    levels: Mapping[str, float],
    accuracy: int = 1000,
) -> DataFrame:
    """Return each group's ``size`` and one quantile column per level, with rank error at most ``size / accuracy``."""
    quantiles_df = df.groupBy(*keys).agg(
        F.count(value_col).alias("size"),
        F.percentile_approx(value_col, list(levels.values()), accuracy).alias("_all"),
    )
    return quantiles_df.select(
        *keys, "size", *[F.col("_all")[i].alias(name) for i, name in enumerate(levels)]
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    levels: Mapping[str, float],
    *,
    few_values: bool = False
) -> DataFrame:
    """Return each group's ``size`` and one exact, linearly interpolated quantile column per level.

    Each distinct value is counted first, and the cumulative count then gives the value at each rank. Set
    ``few_values`` when cardinality is bounded (e.g. whole days) to skip range-partitioning a group's counts.
    """
    counts_df = (
        df.filter(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    accumulate_fn = accumulate if few_values else accumulate_large_groups
    ranked_df = accumulate_fn(
        counts_df, keys, [value_col], F.col("count")
    ).withColumnRenamed("group_weight", "size")

    def value_at_rank(rank: Column) -> Column:
        return F.min(F.when(F.col("weight_so_far") > rank, F.col(value_col)))

    def quantile(level: float) -> Column:
        fractional_rank = (F.col("size") - 1) * level
        lower = value_at_rank(F.floor(fractional_rank))
        upper = value_at_rank(F.ceil(fractional_rank))
        return lower + (upper - lower) * (fractional_rank - F.floor(fractional_rank))

    return ranked_df.groupBy(*keys, "size").agg(
        *[quantile(level).alias(name) for name, level in levels.items()]
    )
