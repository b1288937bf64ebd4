"""Reshape between the long tables used by jobs and the dense grids and wide tables used in reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from episurv.functions.numeric import coalesce_zero
from episurv.operators.partitioning import repartition_by_key


def quote_column_name(name: str) -> str:
    """Backtick-quote a column name. Unquoted, Spark would parse 'BA.1' as field '1' of struct 'BA'."""
    return "`" + name.replace("`", "``") + "`"


def collect_map(key_col: str, value_col: str) -> Column:
    """Aggregate a group's rows into a map. Keys must be unique and non-null."""
    return F.map_from_entries(F.collect_list(F.struct(key_col, value_col)))


def fill_grid(
    counts_df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    label_col: str,
    value_col: str,
    always: Sequence[Column],
) -> DataFrame:
    """Return a row per group, period and label, covering the group's labels plus ``always`` and filling gaps with 0.

    Intended for low-cardinality labels such as a chart's series: each period's labels are collected into one row.
    """
    periods_df = (
        repartition_by_key(counts_df, *keys)
        .groupBy(*keys, period_col)
        .agg(collect_map(label_col, value_col).alias("_cells"))
    )
    observed_labels = F.flatten(
        F.collect_set(F.map_keys("_cells")).over(Window.partitionBy(*keys))
    )
    labelled_df = periods_df.withColumn(
        "_labels", F.array_union(observed_labels, F.array(*always))
    )
    grid_df = labelled_df.withColumn(label_col, F.explode_outer("_labels"))
    return grid_df.select(
        *keys,
        period_col,
        label_col,
        coalesce_zero(F.col("_cells")[F.col(label_col)]).alias(value_col)
    )


def pivot_to_csv_lines(
    grid_df: DataFrame, index_col: str, label_col: str, value_col: str
) -> DataFrame:
    """Pivot a dense grid to CSV text, with one line per index value and one column per label, named verbatim.

    Labels never become Spark columns, so there may be any number of them. Each partition starts with the
    header, and so does each file written from it. Index and cell values must not require quoting.
    """
    quoted_label = F.format_string(
        '"%s"', F.replace(label_col, F.lit('"'), F.lit('""'))
    ).alias("title")
    header_fields = F.sort_array(F.collect_list(F.struct(label_col, quoted_label)))[
        "title"
    ]
    header = (
        grid_df.select(label_col)
        .distinct()
        .agg(F.concat_ws(",", F.lit(index_col), header_fields))
        .scalar()
    )
    values = F.sort_array(F.collect_list(F.struct(label_col, value_col)))[
        value_col
    ].cast("array<string>")
    lines_df = grid_df.groupBy(index_col).agg(
        F.concat_ws(",", index_col, values).alias("line")
    )
    # The lower 33 bits of this ID hold the row number within the partition.
    is_first_in_partition = F.monotonically_increasing_id() % (1 << 33) == 0
    return lines_df.sortWithinPartitions(index_col).select(
        F.concat_ws("\n", F.when(is_first_in_partition, header), "line")
    )


def count_non_null_cells(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count the non-null values (``filled_rows``) per group and ``column_name``."""
    counts_df = df.groupBy(*keys).agg(
        *[F.count(quote_column_name(name)).alias(name) for name in columns]
    )
    return counts_df.unpivot(
        list(keys),
        [quote_column_name(name) for name in columns],
        "column_name",
        "filled_rows",
    )


def find_all_null_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the ``columns`` that are null in every row. Triggers a Spark job, since the result determines a schema."""
    counts = df.agg(*[F.count(quote_column_name(name)) for name in columns]).first()
    return [
        name
        for name, non_null_count in zip(columns, counts, strict=True)
        if non_null_count == 0
    ]
