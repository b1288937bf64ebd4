"""Row numbers and running sums within ordered groups. Strings sort by code point."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from episurv.workspace import materialize

Order = Sequence[Column | str]


def position(keys: Sequence[str], order: Order) -> Column:
    """Return the 1-based row number within each group, for groups with one row per lineage, family or lab.

    Such groups are bounded in size and each is sorted by one task. Otherwise use ``add_row_number_large_groups``.
    """
    return F.row_number().over(Window.partitionBy(*keys).orderBy(*order))


def top_k(rows: DataFrame, keys: Sequence[str], order: Order, k: int) -> DataFrame:
    """Return the first ``k`` rows of each group, with their ``position``.

    Spark plans this filter as a window group limit, so each task shuffles at most ``k`` rows per group.
    """
    return rows.withColumn("position", position(keys, order)).filter(
        F.col("position") <= k
    )


def _running_sum_columns(
    keys: Sequence[str], order: Order, weight: Column
) -> dict[str, Column]:
    window = Window.partitionBy(*keys).orderBy(*order)
    frame_ends = {
        "weight_so_far": Window.currentRow,
        "group_weight": Window.unboundedFollowing,
    }
    return {
        name: F.sum(weight).over(
            window.rowsBetween(Window.unboundedPreceding, frame_ends[name])
        )
        for name in frame_ends
    }


def accumulate(
    rows: DataFrame, keys: Sequence[str], order: Order, weight: Column
) -> DataFrame:
    """Add the running sum ``weight_so_far`` and the group total ``group_weight``, for groups of bounded size."""
    return rows.withColumns(_running_sum_columns(keys, order, weight))


def accumulate_large_groups(
    rows: DataFrame, keys: Sequence[str], order: Order, weight: Column
) -> DataFrame:
    """Add the same columns as ``accumulate``, for groups that grow with the data.

    Range partitioning splits the table evenly, so a large group spans many tasks. Each row's running sum within
    its partition is then offset by the group's total in earlier partitions. The partitions are materialized before
    summing so that a retry cannot change their boundaries. Null keys are treated like any other key.

    Range partitioning samples ``rows`` first, which runs its last stage twice; materialize it if that is expensive.
    """
    partitioned_df = materialize(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_number", F.spark_partition_id()
        )
    )
    # Wrap the keys in a struct to make the join null-safe.
    keyed_df = partitioned_df.withColumn("_slice", F.struct(*keys, "_number"))
    subtotals_df = (
        keyed_df.groupBy("_slice")
        .agg(F.sum(weight).alias("_weight"))
        .select("_slice", "_slice.*", "_weight")
    )
    offsets_df = subtotals_df.withColumns(
        _running_sum_columns(keys, ["_number"], F.col("_weight"))
    ).select(
        "_slice",
        (F.col("weight_so_far") - F.col("_weight")).alias("_start"),
        "group_weight",
    )
    running_sum = (
        F.col("_start")
        + _running_sum_columns(["_slice"], order, weight)["weight_so_far"]
    )
    return keyed_df.join(offsets_df, "_slice").select(
        *rows.columns, running_sum.alias("weight_so_far"), "group_weight"
    )


def add_row_number_large_groups(
    rows: DataFrame, keys: Sequence[str], order: Order
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group, for groups that may be too large for one task."""
    numbered_df = accumulate_large_groups(rows, keys, order, F.lit(1))
    return numbered_df.select(
        *rows.columns, F.col("weight_so_far").cast("int").alias("position")
    )
