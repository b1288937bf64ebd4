"""Externally reported growth estimates, formatted for display."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episurv.functions.text import recode
from episurv.operators.joins import join_lookup_table
from episurv.operators.ranking import position

# A rate is shown only for lineages with more sequences than this.
MIN_SEQUENCES = 5
# A lineage is rising or falling if its absolute daily growth rate exceeds this.
GROWTH_TREND_THRESHOLD = 0.05
REPORT_DATE_COLUMNS = ("first_date", "last_date", "report_date")
# The feed's catch-all category holds only the recombinants that it does not list by name.
WASTEWATER_ALIASES = {"Recombinants": "Other recombinants"}


def clinical_growth_table(reports: DataFrame) -> DataFrame:
    """Return the clinical growth rates based on enough sequences, labeled 'rising', 'falling' or 'steady'.

    A region's report dates come from its first row, even if that row is filtered out.
    """
    clinical = reports.filter(F.col("feed") == "clinical").drop(
        "feed", "advantage", "advantage_interval"
    )
    report_dates = clinical.groupBy("region").agg(
        *[F.min_by(name, "row_id").alias(name) for name in REPORT_DATE_COLUMNS]
    )
    filtered = clinical.filter(F.col("total_count") > MIN_SEQUENCES).drop(
        *REPORT_DATE_COLUMNS
    )
    rate = F.nanvl("growth_rate", F.lit(None))
    trend = (
        F.when(rate > GROWTH_TREND_THRESHOLD, "rising")
        .when(rate < -GROWTH_TREND_THRESHOLD, "falling")
        .when(rate.isNotNull(), "steady")
    )
    return join_lookup_table(filtered, report_dates, "region").select(
        *filtered.columns, trend.alias("trend"), *REPORT_DATE_COLUMNS
    )


def wastewater_growth_table(reports: DataFrame) -> DataFrame:
    """Return the growth advantages of wastewater lineages, numbered in report order within each region."""
    lineage = recode(F.col("lineage"), WASTEWATER_ALIASES).alias("lineage")
    wastewater = reports.filter(F.col("feed") == "wastewater").select(
        "row_id", "region", lineage, "advantage", "advantage_interval"
    )
    return wastewater.withColumn("position", position(["region"], ["row_id"]))
