"""How promptly surveillance sees what happens, which tells how far the newest weeks of a chart can be trusted."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episurv.functions.dates import month_start
from episurv.functions.text import sample_key
from episurv.operators.joins import join_lookup_table
from episurv.operators.quantiles import exact_quantiles
from episurv.plans.lineages import filter_known_lineage
from episurv.plans.prevalence import lineage_shares
from episurv.settings import DEFAULT_SETTINGS, Settings

# Weekly series may miss a report or two. One that has had nothing for longer than this has stopped.
STALE_AFTER_DAYS = 21


def sequencing_turnaround(
    samples: DataFrame,
    metadata: DataFrame,
    calls: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """The median and 90th percentile of the days from collection to a lineage, per region and month collected.

    One of ``called_samples`` has its lineage once a submission and a successful call have both arrived, so
    later corrections do not count as delay. Only arrivals on or after its final collection date count; a sample
    without any is misdated and left out. Recent months look quick, as their slow samples are still out.
    """

    def arrivals(rows: DataFrame, name: str, event: str) -> DataFrame:
        key = sample_key(F.col(name), settings.sample_key_prefix).alias("sample_key")
        return rows.select(key, F.col("received_at").cast("date").alias(event))

    def first_since_collection(event: str) -> Column:
        return F.min(F.when(F.col(event) >= F.col("collection_date"), F.col(event)))

    successful = calls.filter(
        F.col("lineage").isNotNull() & ~F.col("lineage").isin(*settings.failed_calls)
    )
    # With one row per sample and day, the calendar bounds even a control sample that is in every run.
    days = arrivals(metadata, "sample_id", "submitted").unionByName(
        arrivals(successful, "taxon", "called"), allowMissingColumns=True
    )
    known_on = F.greatest(
        first_since_collection("submitted"), first_since_collection("called")
    )
    waits = (
        filter_known_lineage(samples)
        .join(days.distinct(), "sample_key")
        .groupBy("sample_key", "region", "collection_date")
        .agg(F.datediff(known_on, "collection_date").alias("days"))
        .withColumn("month_start", month_start(F.col("collection_date")))
    )
    levels = {"median_days": 0.5, "p90_days": 0.9}
    quantiles = exact_quantiles(
        waits, ["region", "month_start"], "days", levels, few_values=True
    )
    return quantiles.withColumnRenamed("size", "sequences")


def wastewater_early_warning(
    lineage_sheets: DataFrame, sequences: DataFrame
) -> DataFrame:
    """By how many days each lineage showed in a region's wastewater before it was collected from a patient.

    ``lead_days`` is negative if patients came first. It is null if no patient has had the lineage yet, or if
    one had it before the region's wastewater was first sequenced, which is no fair race.
    """
    shares = lineage_shares(lineage_sheets)
    lineages = shares.groupBy("region", "lineage").agg(
        F.min(F.when(F.col("pct") > 0, F.col("sample_date"))).alias(
            "first_in_wastewater"
        )
    )
    starts = lineage_sheets.groupBy("region").agg(
        F.min("sample_date").alias("monitored_since")
    )
    patients = sequences.groupBy("region", "lineage").agg(
        F.min("collection_date").alias("first_in_patient")
    )
    detected = lineages.filter(F.col("first_in_wastewater").isNotNull()).join(
        patients, ["region", "lineage"], "left"
    )
    fair = F.col("first_in_patient") >= F.col("monitored_since")
    lead = F.when(fair, F.datediff("first_in_patient", "first_in_wastewater"))
    return join_lookup_table(detected, starts, "region").withColumn("lead_days", lead)


def feed_freshness(
    reports: DataFrame,
    assays: DataFrame,
    lineage_sheets: DataFrame,
    tests: DataFrame,
    as_of: date,
) -> DataFrame:
    """Per region, feed and pathogen: the last day with data, and how many of its series have fallen silent.

    A series is a site, a ZIP code for covid cases, or else the whole region. A covid report without a ZIP code
    belongs to none. Days after ``as_of`` are typing errors and do not count.
    """

    def days(
        rows: DataFrame, feed: str, pathogen: Column, series: Column | str, day: str
    ) -> DataFrame:
        columns = [F.lit(feed), pathogen, series, F.col(day).cast("date")]
        return rows.select("region", *columns).toDF(
            "region", "feed", "pathogen", "series", "day"
        )

    own, covid = F.col("pathogen"), F.lit("covid")
    placed_reports = reports.filter((own != covid) | F.col("ziptext").isNotNull())
    feeds = [
        days(
            placed_reports,
            "case_reports",
            own,
            F.when(own == covid, F.col("ziptext")),
            "updatedate",
        ),
        days(assays, "wastewater_assays", own, "site", "sample_date"),
        days(lineage_sheets, "wastewater_lineages", covid, "site", "sample_date"),
        days(tests, "sgtf_tests", covid, "region", "test_date"),
    ]
    age = F.datediff(F.lit(as_of), "last_day")
    return (
        reduce(DataFrame.union, feeds)
        .filter(F.col("day") <= as_of)
        .groupBy("region", "feed", "pathogen", "series")
        .agg(F.max("day").alias("last_day"))
        .groupBy("region", "feed", "pathogen")
        .agg(
            F.max("last_day").alias("last_date"),
            F.min(age).alias("days_behind"),
            F.count("*").alias("series"),
            F.count_if(age > STALE_AFTER_DAYS).alias("silent_series"),
        )
    )
