"""Viral load in wastewater, and how it compares with the cases reported in each site's catchment.

A site is keyed by region and name, and serves the catchment of the same name.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from episurv.functions.dates import month_start
from episurv.functions.numeric import PER_100K, finite, floor_at_zero, coalesce_zero
from episurv.operators.joins import join_lookup_table
from episurv.operators.partitioning import repartition_by_key
from episurv.operators.ranking import position
from episurv.operators.smoothing import savgol_smooth
from episurv.operators.timeseries import SeriesSpec, align_daily_tables

SITE_KEYS = ["region", "site"]
SITE_SAMPLE_SERIES = SeriesSpec(("region", "site"), "sample_date")
SITE_DAILY_SERIES = SeriesSpec(("region", "site"), "date")
CATCHMENT_DAILY_SERIES = SeriesSpec(("region", "catchment"), "date")
LOAD_WINDOW = 11
CASE_WINDOW = 21
MAX_LEAD_DAYS = 21


def get_latest_daily_assays(
    assays: DataFrame, pathogen: str, result: Column, output_col: str
) -> DataFrame:
    """Return the ``result`` of the latest assay per site and sample date, even if it is null."""
    dated_assays = assays.filter(
        (F.col("pathogen") == pathogen) & F.col("sample_date").isNotNull()
    )
    return dated_assays.groupBy(*SITE_SAMPLE_SERIES.row_key).agg(
        F.max_by(result, "assay_id").alias(output_col)
    )


def daily_load(assays: DataFrame) -> DataFrame:
    """Return the covid ``gene_copies`` per litre for each site and sample date."""
    return get_latest_daily_assays(
        assays, "covid", finite(F.col("copies")), "gene_copies"
    )


def smooth_load(daily: DataFrame) -> DataFrame:
    """Add ``gene_copies_rolling`` to the output of ``daily_load``. Smoothed values can be negative near a spike."""
    by_site = repartition_by_key(daily, *SITE_KEYS)
    return savgol_smooth(
        by_site,
        SITE_SAMPLE_SERIES,
        "gene_copies",
        "gene_copies_rolling",
        window=LOAD_WINDOW,
        degree=2,
    )


def short_series(daily: DataFrame) -> DataFrame:
    """Return the sites with too few measurements to be smoothed."""
    counts = daily.groupBy(*SITE_KEYS).agg(F.count("gene_copies").alias("measurements"))
    return counts.filter(F.col("measurements") < LOAD_WINDOW)


def series_extents(assays: DataFrame) -> DataFrame:
    """Return the first and last sample dates per site and pathogen, and the enclosing range of whole months."""
    first_date = F.min("sample_date")
    last_date = F.max("sample_date")
    return (
        assays.filter(F.col("sample_date").isNotNull())
        .groupBy(*SITE_KEYS, "pathogen")
        .agg(
            first_date.alias("first_date"),
            last_date.alias("last_date"),
            F.count_distinct("sample_date").alias("sample_days"),
            month_start(first_date).alias("range_start"),
            F.add_months(month_start(last_date), 1).alias("range_end"),
        )
    )


def catchment_case_rate(zip_cases: DataFrame) -> DataFrame:
    """Compute smoothed daily cases per catchment, divided by the population of the ZIP codes present that day."""
    daily_cases = zip_cases.groupBy(
        "region", "catchment", F.col("updatedate").alias("date")
    ).agg(
        coalesce_zero(F.sum("new_cases")).alias("reported_cases"),
        coalesce_zero(F.sum("population")).alias("population"),
    )
    daily_cases = repartition_by_key(daily_cases, *CATCHMENT_DAILY_SERIES.keys)
    return (
        savgol_smooth(
            daily_cases,
            CATCHMENT_DAILY_SERIES,
            "reported_cases",
            "cases_rolling",
            window=CASE_WINDOW,
            degree=2,
        )
        .withColumn("cases_rolling", floor_at_zero(F.col("cases_rolling")))
        .withColumn("case_rate", F.try_divide("cases_rolling", "population"))
    )


def site_case_rates(catchment_rates: DataFrame, date_col: str) -> DataFrame:
    """Return the non-null rates from ``catchment_case_rate``, keyed by ``site``, with the date named ``date_col``."""
    return catchment_rates.filter(F.col("case_rate").isNotNull()).select(
        "region",
        F.col("catchment").alias("site"),
        F.col("date").alias(date_col),
        "cases_rolling",
        "case_rate",
    )


def _region_start_per_site(load: DataFrame) -> DataFrame:
    """Return each sampled site with its region's earliest sample date.

    Spark reuses a scan and its exchange only when consumers read the same rows and columns. Aggregating a struct of
    the date and value, rather than the date alone, therefore avoids two extra scans of the assays.
    """
    first_by_site = load.groupBy(*SITE_KEYS).agg(
        F.min(F.struct("sample_date", "gene_copies")).alias("site_first")
    )
    first_by_region = first_by_site.groupBy("region").agg(
        F.min("site_first").alias("region_first")
    )
    region_start = F.least("site_first", "region_first")["sample_date"].alias(
        "region_start"
    )
    return join_lookup_table(first_by_site, first_by_region, "region").select(
        *SITE_KEYS, region_start
    )


def load_vs_cases(
    load: DataFrame, catchment_rates: DataFrame, lineage_sheets: DataFrame
) -> DataFrame:
    """Align each site's load with its catchment's cases per 100,000, and flag the date range with lineage data.

    Cases are shown from the day after the region's first wastewater sample, but smoothed over all days.
    """
    load = load.filter(F.col("region").isNotNull() & F.col("site").isNotNull())
    lineage_date_ranges = lineage_sheets.groupBy(*SITE_KEYS).agg(
        F.min("sample_date").alias("lineages_from"),
        F.max("sample_date").alias("lineages_to"),
    )
    sites = _region_start_per_site(load).join(lineage_date_ranges, SITE_KEYS, "left")

    samples = load.withColumnRenamed("sample_date", "date").withColumn(
        "sampled", F.lit(True)
    )
    rates = site_case_rates(catchment_rates, "date").drop("cases_rolling")
    day = F.col("date")
    is_after_region_start = day > F.col("region_start")
    has_lineage_data = day.between(F.col("lineages_from"), F.col("lineages_to"))
    return (
        align_daily_tables(SITE_DAILY_SERIES, samples, rates)
        .join(sites, SITE_KEYS)
        .filter(F.col("sampled") | is_after_region_start)
        .select(
            *SITE_DAILY_SERIES.row_key,
            "gene_copies",
            "gene_copies_rolling",
            F.when(is_after_region_start, F.col("case_rate") * PER_100K).alias(
                "cases_per_100k"
            ),
            F.coalesce(has_lineage_data, F.lit(False)).alias("has_lineage_data"),
        )
    )


def lead_time_correlations(
    load: DataFrame, catchment_rates: DataFrame, max_lead_days: int = MAX_LEAD_DAYS
) -> DataFrame:
    """Correlate each site's smoothed load with the case rate 0 to ``max_lead_days`` days later.

    The correlation is null if there are fewer than three pairs or either series is constant. ``is_best`` marks each
    site's highest correlation, rounded to six decimals, with ties broken by the shortest lead.

    Pairs far outnumber samples, so they are generated and aggregated within each site's partition and are never
    shuffled or broadcast.
    """
    copies = F.col("gene_copies_rolling")
    rate = F.col("case_rate")
    samples = load.select(
        *SITE_KEYS, F.col("sample_date").alias("date"), copies
    ).dropna(subset=SITE_DAILY_SERIES.row_key)
    aligned = align_daily_tables(
        SITE_DAILY_SERIES,
        samples,
        site_case_rates(catchment_rates, "date").drop("cases_rolling"),
    )
    lead_window = (
        Window.partitionBy(*SITE_KEYS)
        .orderBy(F.unix_date("date"))
        .rangeBetween(Window.currentRow, max_lead_days)
    )
    dated_rate = F.when(
        rate.isNotNull(), F.struct(F.col("date").alias("rate_date"), rate)
    )
    pairs = (
        aligned.withColumn("rates", F.collect_list(dated_rate).over(lead_window))
        .filter(copies.isNotNull())
        .select(*SITE_DAILY_SERIES.row_key, copies, F.inline("rates"))
        .withColumn("lead_days", F.datediff("rate_date", "date"))
    )

    def has_variance(value: Column) -> Column:
        return F.max(value) - F.min(value) > 1e-9 * F.max(F.abs(value))

    pearson = F.try_divide(
        F.covar_pop(copies, rate), F.stddev_pop(copies) * F.stddev_pop(rate)
    )
    correlations = pairs.groupBy(*SITE_KEYS, "lead_days").agg(
        F.count("*").alias("pair_count"),
        F.when(
            (F.count("*") >= 3) & has_variance(copies) & has_variance(rate), pearson
        ).alias("correlation"),
    )
    rank = position(
        SITE_KEYS, [F.round("correlation", 6).desc_nulls_last(), "lead_days"]
    )
    return correlations.withColumn(
        "is_best", F.col("correlation").isNotNull() & (rank == 1)
    )
