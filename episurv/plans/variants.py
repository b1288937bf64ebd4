"""Counts, shares and replacement over time of variants of concern, which are named families of lineages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from episurv.functions.intervals import jeffreys_interval
from episurv.functions.numeric import share_of_total
from episurv.operators.joins import join_lookup_table
from episurv.operators.partitioning import repartition_by_key
from episurv.operators.ranking import position
from episurv.operators.reshape import collect_map, fill_grid
from episurv.operators.timeseries import SeriesSpec, first_day_above, running_total
from episurv.plans.lineages import filter_known_lineage
from episurv.plans.lookups import OTHER, VARIANTS_OF_CONCERN, with_lookup

FAMILY_WEEKLY_SERIES = SeriesSpec(("region", "family"), "epiweek")
REGION_WEEK_KEYS = ["region", "epiweek"]
LAST_MONTH_DAYS = 30


def _with_family(sequences: DataFrame, lookups: DataFrame) -> DataFrame:
    return with_lookup(sequences, lookups, VARIANTS_OF_CONCERN, "lineage", "family")


def variant_summary(sequences: DataFrame, lookups: DataFrame) -> DataFrame:
    """Count each region's all-time and last-month sequences, both overall and per family."""
    family = F.col("family")
    categories = F.array(
        F.struct(F.lit("all").alias("kind"), F.lit("Sequences").alias("label")),
        F.struct(F.lit("voc").alias("kind"), family.alias("label")),
    )
    return (
        _with_family(sequences, lookups)
        .select("region", "days_past", F.inline(categories))
        .filter(F.col("label").isNotNull())
        .groupBy("region", "kind", "label")
        .agg(
            F.count("*").alias("total"),
            F.count_if(F.col("days_past") < LAST_MONTH_DAYS).alias("last_month"),
        )
    )


def variant_over_time(sequences: DataFrame, lookups: DataFrame) -> DataFrame:
    """Compute zero-filled weekly counts and shares per region and family, grouping unmapped lineages as 'Other'.

    ``position`` is the stacking order of a chart: the most sequenced family first and 'Other' last.
    """
    counts = (
        _with_family(filter_known_lineage(sequences), lookups)
        .groupBy(*REGION_WEEK_KEYS, F.coalesce("family", F.lit(OTHER)).alias("family"))
        .agg(F.count("*").alias("sequences"))
    )
    grid = fill_grid(
        counts, ["region"], "epiweek", "family", "sequences", always=[F.lit(OTHER)]
    )
    stacking_window = Window.partitionBy("region").orderBy(
        F.col("family") == OTHER, F.desc("total"), "family"
    )
    return grid.withColumn(
        "total", F.sum("sequences").over(FAMILY_WEEKLY_SERIES.whole)
    ).select(
        *grid.columns,
        share_of_total(F.col("sequences"), REGION_WEEK_KEYS).alias("share"),
        F.dense_rank().over(stacking_window).alias("position"),
    )


def variant_focus_over_time(
    sequences: DataFrame, lookups: DataFrame, focus: str, top_n: int = 5
) -> DataFrame:
    """Break down the families whose name starts with ``focus`` by week, as shares of all called sequences.

    Each region's ``top_n`` most sequenced lineages in these families are listed individually. They are followed by
    'Other <focus> lineages' and 'Other', which are present even if empty.
    """
    focus_lineage = F.when(F.col("family").startswith(focus), F.col("lineage"))
    weekly = _with_family(filter_known_lineage(sequences), lookups).groupBy(
        *REGION_WEEK_KEYS, focus_lineage.alias("lineage")
    )
    ranked_lineages = (
        repartition_by_key(weekly.count(), "region")
        .groupBy("region", "lineage")
        .agg(
            F.sum("count").alias("total"),
            collect_map("epiweek", "count").alias("by_week"),
        )
        .withColumn(
            "rank",
            position(
                ["region"], [F.col("lineage").isNull(), F.desc("total"), "lineage"]
            ),
        )
    )
    # Include the rank in the band key so that a lineage cannot collide with a catch-all band of the same name.
    other_focus_band = F.struct(
        F.lit(top_n + 1).alias("rank"),
        F.lit(f"{OTHER} {focus} lineages").alias("label"),
    )
    other_band = F.struct(F.lit(top_n + 2).alias("rank"), F.lit(OTHER).alias("label"))
    lineage_band = F.struct("rank", F.col("lineage").alias("label"))
    band = (
        F.when(F.col("lineage").isNull(), other_band)
        .when(F.col("rank") > top_n, other_focus_band)
        .otherwise(lineage_band)
    )
    counts = (
        ranked_lineages.select(
            "region",
            band.alias("band"),
            F.explode("by_week").alias("epiweek", "sequences"),
        )
        .groupBy(*REGION_WEEK_KEYS, "band")
        .agg(F.sum("sequences").alias("sequences"))
    )
    return fill_grid(
        counts,
        ["region"],
        "epiweek",
        "band",
        "sequences",
        always=[other_focus_band, other_band],
    ).select(
        *REGION_WEEK_KEYS,
        position(REGION_WEEK_KEYS, ["band.rank"]).alias("position"),
        "band.label",
        "sequences",
        share_of_total(F.col("sequences"), REGION_WEEK_KEYS).alias("share"),
    )


def share_intervals(weekly_variants: DataFrame) -> DataFrame:
    """Return the shares from ``variant_over_time`` with the weekly total and a 95% Jeffreys interval."""
    week_total = F.sum("sequences").over(Window.partitionBy(*REGION_WEEK_KEYS))
    return (
        weekly_variants.withColumn("week_total", week_total)
        .withColumn(
            "interval", jeffreys_interval(F.col("sequences"), F.col("week_total"))
        )
        .select(
            *REGION_WEEK_KEYS,
            "family",
            "sequences",
            "week_total",
            "share",
            "interval.*",
        )
    )


def takeover_weeks(weekly_variants: DataFrame) -> DataFrame:
    """Find the weeks when each family in ``variant_over_time`` first appeared and exceeded 50% and 99%, per region.

    ``delay_days`` is the time from the family's first detection in any region to its first detection in this one.
    """
    share, week = F.col("share"), F.col("epiweek")
    thresholds = {"first_week": 0.0, "week50": 0.5, "week99": 0.99}
    milestones = (
        weekly_variants.filter(F.col("family") != OTHER)
        .groupBy("region", "family")
        .agg(
            *[
                first_day_above(share, threshold, week).alias(name)
                for name, threshold in thresholds.items()
            ]
        )
    )
    first_detections = milestones.groupBy("family").agg(
        F.min("first_week").alias("first_anywhere")
    )
    delay_days = F.datediff("first_week", "first_anywhere").alias("delay_days")
    return join_lookup_table(milestones, first_detections, "family").select(
        *milestones.columns, delay_days
    )


def estimate_cases_by_family(
    weekly_variants: DataFrame, weekly_cases: DataFrame
) -> DataFrame:
    """Split each week's ``new_cases`` among the families in proportion to their share of the sequences."""
    variant_cases = F.col("share") * F.col("new_cases")
    return weekly_variants.join(
        weekly_cases.select(*REGION_WEEK_KEYS, "new_cases"), REGION_WEEK_KEYS, "left"
    ).select(
        *REGION_WEEK_KEYS,
        "family",
        "share",
        "new_cases",
        variant_cases.alias("variant_cases"),
        running_total(variant_cases, FAMILY_WEEKLY_SERIES).alias("cumulative_cases"),
    )
