"""Published datasets for the wastewater site pages: loads for all pathogens and chart series."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episurv.plans.wastewater import LOAD_WINDOW, SITE_KEYS, SITE_SAMPLE_SERIES


def union_pathogen_loads(covid: DataFrame, mpox: DataFrame) -> DataFrame:
    """Union the smoothed COVID and mpox loads, including each row's smoothing ``window_length``."""
    columns = [*SITE_SAMPLE_SERIES.row_key, "copies", "copies_rolling", "window_length"]
    renamed = covid.withColumnsRenamed(
        {"gene_copies": "copies", "gene_copies_rolling": "copies_rolling"}
    )
    loads = {
        "covid": renamed.withColumn("window_length", F.lit(LOAD_WINDOW)),
        "mpox": mpox,
    }
    labelled_dfs = [
        df.select(F.lit(pathogen).alias("pathogen"), *columns)
        for pathogen, df in loads.items()
    ]
    return reduce(DataFrame.union, labelled_dfs)


def short_series(loads: DataFrame) -> DataFrame:
    """Return the series from ``union_pathogen_loads`` with fewer measurements than their smoothing window."""
    counts = loads.groupBy("pathogen", *SITE_KEYS, "window_length").agg(
        F.count("copies").alias("measurements")
    )
    return counts.filter(F.col("measurements") < F.col("window_length"))


def get_newest_sites(daily_load: DataFrame) -> DataFrame:
    """Return the site in each region with the latest first sample date, breaking ties by name ascending."""
    start_dates = daily_load.groupBy(*SITE_KEYS).agg(
        F.min("sample_date").alias("start")
    )
    return start_dates.groupBy("region").agg(
        F.min_by("site", F.struct(-F.unix_date("start"), "site")).alias("site")
    )


def unpivot_chart_series(
    charts: Sequence[tuple[DataFrame, Sequence[str]]],
) -> DataFrame:
    """Unpivot the given measures of each daily site table and union them into one row per non-null ``value``.

    ``group_key`` is an empty string for measures that are not split by lineage group.
    """

    def unpivot_measures(df: DataFrame, measures: Sequence[str]) -> DataFrame:
        with_group_key = (
            df if "group_key" in df.columns else df.withColumn("group_key", F.lit(""))
        )
        renamed = with_group_key.withColumnRenamed("sample_date", "date")
        return renamed.unpivot(
            [*SITE_KEYS, "group_key", "date"], list(measures), "measure", "value"
        )

    unioned = reduce(DataFrame.union, [unpivot_measures(*chart) for chart in charts])
    return unioned.filter(F.col("value").isNotNull()).select(
        *SITE_KEYS, "measure", "group_key", "date", "value"
    )
