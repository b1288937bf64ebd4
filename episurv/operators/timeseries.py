"""Window operations over many daily time series at once.

Inputs have at most one row per series and day, so every window partition is bounded by the date range,
regardless of how many raw rows a series had.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from episurv.functions.dates import epiweek_start
from episurv.functions.numeric import floor_at_zero, coalesce_zero
from episurv.operators.partitioning import repartition_by_key

DAYS_PER_WEEK = 7


@dataclass(frozen=True)
class SeriesSpec:
    """The key columns that identify a series and the date column that orders it."""

    keys: tuple[str, ...]
    day: str

    @property
    def row_key(self) -> list[str]:
        """The columns that uniquely identify a row."""
        return [*self.keys, self.day]

    @property
    def ordered(self) -> WindowSpec:
        """A window partitioned by series and ordered by date."""
        return Window.partitionBy(*self.keys).orderBy(self.day)

    @property
    def so_far(self) -> WindowSpec:
        """A window frame from the start of the series through the current row."""
        return self.ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    @property
    def whole(self) -> WindowSpec:
        """A window frame over the entire series. It is ordered so that it shares a sort with the other frames."""
        return self.ordered.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )


def increments_from_cumulative(
    cumulative: Column, series: SeriesSpec, *, from_zero: bool = False
) -> Column:
    """Return the increase in a cumulative value since the previous row, or 0 if it decreased or either value is null.

    The first row returns 0, or its full value with ``from_zero``. An increase after a decrease counts in full.
    """
    previous = F.lag(cumulative, 1, 0 if from_zero else None).over(series.ordered)
    return floor_at_zero(coalesce_zero(cumulative - previous))


def running_total(value: Column, series: SeriesSpec) -> Column:
    """Return the cumulative sum. Null values stay null and do not reset the sum."""
    return F.when(value.isNotNull(), F.sum(value).over(series.so_far))


def running_max(value: Column, series: SeriesSpec) -> Column:
    """Return the running maximum, treating nulls as 0. This makes a cumulative count non-decreasing."""
    return F.max(coalesce_zero(value)).over(series.so_far)


def trailing_mean(value: Column, series: SeriesSpec, rows: int) -> Column:
    """Return the moving average over the last ``rows`` rows, or fewer at the start of a series."""
    return F.avg(value).over(series.ordered.rowsBetween(1 - rows, Window.currentRow))


def day_number(series: SeriesSpec) -> Column:
    """Return the 1-based calendar day number, counted from the start of the series."""
    return F.datediff(series.day, F.min(series.day).over(series.whole)) + 1


def upsample_weekly_to_daily(
    reports_df: DataFrame, series: SeriesSpec, count_col: str, after: date | None = None
) -> DataFrame:
    """Upsample roughly weekly counts to one row per day, with a ``daily`` count and a cumulative ``total``.

    Each report allocates a seventh of its count to its own date and to each of the six preceding days, but not before
    the first report. Where reports overlap the larger value is used, and both columns are null on days that no report
    covers. Reports on or before ``after`` count in full on their own date and generate no extra rows.

    All window functions run on the reports. The more numerous daily rows are generated last and are never sorted.
    Each inherits its other columns from the next report.
    """
    day = F.col(series.day)
    day_offsets = range(DAYS_PER_WEEK)
    previous_day = F.lag(day).over(series.ordered)

    def is_weekly(report_day: Column) -> Column:
        return report_day.isNotNull() if after is None else report_day > after

    def build_forward_max_sql(days: int) -> str:
        frame = f"ORDER BY {series.day} RANGE BETWEEN CURRENT ROW AND {days} FOLLOWING"
        return f"max({count_col}) OVER (PARTITION BY {', '.join(series.keys)} {frame})"

    # Each report covers the _days since the previous one. Indexed by days before the report, _daily holds the
    # count for each of its last seven days, and _sums holds the report's running total through that day.
    daily_exprs = [
        f"if(_days > {lag}, {build_forward_max_sql(day_offsets[-1] - lag)} / {len(day_offsets)}, 0)"
        for lag in day_offsets
    ]
    sum_exprs = [
        " + ".join(f"_daily[{i}]" for i in reversed(day_offsets[lag:]))
        for lag in day_offsets
    ]
    single_day_counts = F.array(F.col(count_col), *[F.lit(0.0)] * day_offsets[-1])
    preceding_frame = series.ordered.rowsBetween(Window.unboundedPreceding, -1)
    return (
        reports_df.withColumn(
            "_days",
            F.when(is_weekly(previous_day), F.datediff(day, previous_day)).otherwise(1),
        )
        .withColumn(
            "_daily",
            F.when(
                is_weekly(day), F.expr(f"array({', '.join(daily_exprs)})")
            ).otherwise(single_day_counts),
        )
        .withColumn("_sums", F.expr(f"array({', '.join(sum_exprs)})"))
        .withColumn(
            "_before", coalesce_zero(F.sum(F.col("_sums")[0]).over(preceding_frame))
        )
        .withColumn("_back", F.explode(F.sequence(F.col("_days") - 1, F.lit(0))))
        .withColumn(series.day, F.date_sub(day, "_back"))
        .select(
            *reports_df.columns,
            F.get("_daily", "_back").alias("daily"),
            (F.col("_before") + F.get("_sums", "_back")).alias("total"),
        )
    )


def fill_missing_dates(
    rows: DataFrame,
    series: SeriesSpec,
    measures: Sequence[str],
    start: Column | None = None,
    end: Column | None = None,
) -> DataFrame:
    """Add a row for every missing day between the first and last date of each series.

    ``measures`` are null on added rows; the other columns must be constant within a series. ``start`` and
    ``end`` extend the date range if they lie outside it. Each row explodes to fill the gap before it, which avoids
    joining a calendar table.
    """
    day = F.col(series.day)
    previous_day = F.lag(day).over(series.ordered)
    next_day = F.lead(day).over(series.ordered)
    range_start = F.coalesce(
        F.date_add(previous_day, 1), day if start is None else F.least(day, start)
    )
    range_end = (
        day
        if end is None
        else F.when(next_day.isNull(), F.greatest(day, end)).otherwise(day)
    )

    ranges_df = rows.withColumns(
        {"_from": F.datediff(range_start, day), "_to": F.datediff(range_end, day)}
    )
    exploded_df = ranges_df.withColumn("_offset", F.explode(F.sequence("_from", "_to")))
    masked_measures = {
        name: F.when(F.col("_offset") == 0, F.col(name)) for name in measures
    }
    return exploded_df.withColumns(
        {series.day: F.date_add(day, "_offset"), **masked_measures}
    ).select(rows.columns)


def align_daily_tables(series: SeriesSpec, *dfs: DataFrame) -> DataFrame:
    """Merge daily tables into one row for each series and day present in any of them.

    This is equivalent to a full outer join, but partitions only by the series keys. An input produced by a window
    over its series is therefore not reshuffled, and downstream windows need no shuffle either.
    """
    partitioned_dfs = [repartition_by_key(df, *series.keys) for df in dfs]
    union_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        partitioned_dfs,
    )
    measures = [
        F.max(name).alias(name)
        for name in union_df.columns
        if name not in series.row_key
    ]
    return union_df.groupBy(*series.row_key).agg(*measures)


def sum_by_epiweek(
    rows: DataFrame, series: SeriesSpec, measures: Sequence[str]
) -> DataFrame:
    """Sum measures per series and ``epiweek``. A week that has only nulls sums to 0."""
    week = epiweek_start(F.col(series.day)).alias("epiweek")
    return rows.groupBy(*series.keys, week).agg(
        *[coalesce_zero(F.sum(name)).alias(name) for name in measures]
    )


def first_day_above(value: Column, threshold: float, day: Column) -> Column:
    """Aggregate to the earliest day on which ``value`` is strictly above ``threshold``, or null if it never is."""
    return F.min(F.when(value > threshold, day))
