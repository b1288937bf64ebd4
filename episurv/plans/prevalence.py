"""Lineage prevalence in wastewater, aggregated by the configured lineage groups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from episurv.functions.dates import epiweek_start
from episurv.functions.numeric import (
    finite,
    floor_at_zero,
    coalesce_zero,
    share_of_total,
)
from episurv.operators.joins import join_lookup_table
from episurv.operators.latest import get_latest_rows
from episurv.operators.partitioning import repartition_by_key
from episurv.operators.reshape import collect_map
from episurv.operators.smoothing import savgol_smooth
from episurv.operators.timeseries import SeriesSpec
from episurv.plans.lineages import filter_known_lineage
from episurv.plans.lookups import OTHER, explode_group_members
from episurv.plans.wastewater import SITE_KEYS, SITE_SAMPLE_SERIES, site_case_rates

SAMPLE_KEYS = SITE_SAMPLE_SERIES.row_key
GROUP_SAMPLE_SERIES = SeriesSpec(("region", "site", "group_key"), "sample_date")
PREVALENCE_WINDOW = 21


def get_latest_samples(lineage_sheets: DataFrame) -> DataFrame:
    """Return the latest run for each site and sample date, even if it detected no lineages."""
    return get_latest_rows(
        lineage_sheets.filter(F.col("sample_date").isNotNull()), SAMPLE_KEYS, "row_id"
    )


def extract_valid_cells(lineage_sheets: DataFrame) -> DataFrame:
    """Explode dated samples into one row per cell with a non-null ``lineage`` and a finite ``pct``."""
    cells = lineage_sheets.filter(F.col("sample_date").isNotNull()).select(
        *SAMPLE_KEYS, F.inline("shares")
    )
    return cells.filter(F.col("lineage").isNotNull() & finite(F.col("pct")).isNotNull())


def lineage_shares(lineage_sheets: DataFrame) -> DataFrame:
    """Return each lineage's percentage per sample and its share of the sample total, in long format."""
    cells = extract_valid_cells(get_latest_samples(lineage_sheets))
    percentages = cells.groupBy(*SAMPLE_KEYS, "lineage").agg(F.sum("pct").alias("pct"))
    return percentages.withColumn("share", share_of_total(F.col("pct"), SAMPLE_KEYS))


def group_prevalence(lineage_sheets: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute the percentage of every group in every sample. A lineage counts toward each group that lists it.

    'Other' is 100 minus the total of the named groups, not the sum of the unlisted lineages. Only the list of
    group keys has to be sent to every task, and it is no larger than the output for one sample.
    """
    group_totals = (
        repartition_by_key(get_latest_samples(lineage_sheets), *SITE_KEYS)
        .select(*SAMPLE_KEYS, F.inline_outer("shares"))
        .join(explode_group_members(groups), "lineage", "left")
        .groupBy(*SAMPLE_KEYS, F.coalesce("group_key", F.lit(OTHER)).alias("group_key"))
        .agg(F.sum(finite(F.col("pct"))).alias("pct"))
    )
    group = F.col("group_key")
    samples = group_totals.groupBy(*SAMPLE_KEYS).agg(
        collect_map("group_key", "pct").alias("by_group"),
        coalesce_zero(F.sum(F.when(group != OTHER, F.col("pct")))).alias("named"),
    )
    group_keys = groups.agg(
        F.array_union(F.collect_list("group_key"), F.array(F.lit(OTHER)))
    ).scalar()
    remainder = floor_at_zero(100 - F.col("named"))
    prevalence = F.when(group == OTHER, remainder).otherwise(
        coalesce_zero(F.col("by_group")[group])
    )
    return (
        samples.withColumn("keys", group_keys)
        .withColumn("group_key", F.explode_outer("keys"))
        .select(*SAMPLE_KEYS, "group_key", prevalence.alias("prevalence"))
    )


def smooth_prevalence(prevalence: DataFrame) -> DataFrame:
    """Smooth the ``group_prevalence`` output per site and group, then rescale each sample to sum to 100."""
    # Both steps operate within a site, so they share a single shuffle.
    by_site = repartition_by_key(prevalence, *SITE_KEYS)
    smoothed = savgol_smooth(
        by_site,
        GROUP_SAMPLE_SERIES,
        "prevalence",
        "trend",
        window=PREVALENCE_WINDOW,
        degree=1,
    )
    rescaled = share_of_total(floor_at_zero(F.col("trend")), SAMPLE_KEYS) * 100
    return smoothed.select(*SAMPLE_KEYS, "group_key", rescaled.alias("prevalence"))


def _allocate_to_groups(
    prevalence: DataFrame, totals: DataFrame, total_col: str, output_col: str
) -> DataFrame:
    """Allocate each site's daily total to the groups by prevalence, joining on the exact sample date."""
    joined = prevalence.join(totals.select(*SAMPLE_KEYS, total_col), SAMPLE_KEYS)
    allocated = joined.select(
        *SAMPLE_KEYS,
        "group_key",
        (F.col("prevalence") / 100 * F.col(total_col)).alias(output_col)
    )
    return allocated.filter(F.col(output_col).isNotNull())


def variant_load(prevalence: DataFrame, load: DataFrame) -> DataFrame:
    """Allocate each site's smoothed viral load to the lineage groups."""
    return _allocate_to_groups(
        prevalence, load, "gene_copies_rolling", "variant_copies"
    )


def variant_cases(
    prevalence: DataFrame, load: DataFrame, catchment_rates: DataFrame
) -> DataFrame:
    """Allocate each catchment's smoothed cases to the lineage groups, on dates that also have a viral load assay."""
    cases = site_case_rates(catchment_rates, "sample_date").join(
        load, SAMPLE_KEYS, "left_semi"
    )
    return _allocate_to_groups(prevalence, cases, "cases_rolling", "variant_cases")


def clinical_vs_wastewater(
    prevalence: DataFrame, sequences: DataFrame, directory: DataFrame, groups: DataFrame
) -> DataFrame:
    """Compare each group's weekly mean wastewater prevalence with its percentage among the catchment's patients.

    A patient counts toward every group that lists the lineage ('Other' if none does), but only once in the total.
    """
    site_week_keys = [*SITE_KEYS, "epiweek"]
    catchments = directory.select(
        F.col("zip").alias("zipcode"), F.col("catchment").alias("site")
    )
    memberships = (
        explode_group_members(groups)
        .groupBy("lineage")
        .agg(F.collect_list("group_key").alias("groups"))
    )
    counts = (
        filter_known_lineage(sequences)
        .groupBy("region", "zipcode", "epiweek", "lineage")
        .count()
    )
    counts_with_site = join_lookup_table(counts, catchments, "zipcode", "inner")
    clinical_counts = (
        join_lookup_table(counts_with_site, memberships, "lineage")
        .select(
            "*",
            F.posexplode(F.coalesce("groups", F.array(F.lit(OTHER)))).alias(
                "place", "group_key"
            ),
        )
        .groupBy(*site_week_keys, "group_key")
        .agg(
            F.sum("count").alias("in_group"),
            F.sum(F.when(F.col("place") == 0, F.col("count"))).alias("counted_once"),
        )
    )
    weekly = prevalence.groupBy(
        *SITE_KEYS, epiweek_start(F.col("sample_date")).alias("epiweek"), "group_key"
    ).agg(F.avg("prevalence").alias("wastewater_pct"))
    total = F.sum("counted_once").over(Window.partitionBy(*site_week_keys))
    return (
        weekly.join(clinical_counts, [*site_week_keys, "group_key"], "left")
        .withColumns(
            {
                "clinical_count": coalesce_zero(F.col("in_group")),
                "clinical_total": coalesce_zero(total),
            }
        )
        .withColumn(
            "clinical_pct",
            F.try_divide(100.0 * F.col("clinical_count"), "clinical_total"),
        )
        .drop("in_group", "counted_once")
    )
