"""Wastewater surveillance jobs for COVID-19, mpox and hepatitis.

``sites`` filters by region, site or both. The site filter is applied last, so values derived from all sites in a
region, such as its primary mpox site and first sample date, do not depend on the filter.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from episurv.jobs.inputs import open_inputs
from episurv.jobs.steps import report, run_concurrently
from episurv.plans import (
    checks,
    hepatitis,
    lookups,
    mpox,
    nowcast,
    prevalence,
    site_pages,
    wastewater,
)
from episurv.plans.selection import ALL_SITES, Sites
from episurv.plans.wastewater import SITE_KEYS
from episurv.settings import DEFAULT_SETTINGS, Settings
from episurv.sources.publication import Publication
from episurv.workspace import materialize

NOWCAST_TRAINING_END = date(2023, 7, 1)


def wastewater_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    sites: Sites = ALL_SITES,
) -> DataFrame:
    """Publish raw and smoothed viral load per site, and report series that are too short to smooth."""
    filtered_load = open_inputs(spark, input_dir, region=sites.region).load.filter(
        sites.condition()
    )
    with Publication(spark, output_dir, "wastewater_load").new_version() as version:
        load = version.write("load", filtered_load)
        report(
            version,
            "short_series",
            wastewater.short_series(load),
            "sites have too few loads to smooth",
        )
    return load


def refresh_wastewater_from_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fully refresh the table of raw and smoothed COVID-19 and mpox loads, and report series too short to smooth.

    Pathogens, regions and sites are discovered from the input files.
    """
    inputs = open_inputs(spark, input_dir)
    with Publication(spark, output_dir, "site_loads").new_version() as version:
        inputs.store_table("wastewater_assays")
        loads = version.write(
            "loads",
            site_pages.union_pathogen_loads(
                inputs.load, mpox.smooth_concentration(inputs.mpox_copies)
            ),
        )
        report(
            version,
            "short_series",
            site_pages.short_series(loads),
            "series have too few loads to smooth",
        )
    return loads.drop("window_length")


def wastewater_site_pages(
    spark: SparkSession,
    input_dir: str,
    sites: Sites | DataFrame = ALL_SITES,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the load, lineage and mpox chart series for the selected sites in long format.

    ``sites`` may also be a DataFrame with ``region`` and ``site`` columns. Duplicate and unknown sites are ignored.
    """
    inputs = open_inputs(
        spark, input_dir, settings, sites.region if isinstance(sites, Sites) else None
    )

    def filter_sites(df: DataFrame) -> DataFrame:
        return (
            df.filter(sites.condition())
            if isinstance(sites, Sites)
            else df.join(sites, SITE_KEYS, "left_semi")
        )

    reused_dfs = (
        inputs.load,
        inputs.catchment_rates,
        filter_sites(inputs.prevalence(smooth=True)),
    )
    load, rates, shares = run_concurrently(
        spark, [partial(materialize, df) for df in reused_dfs]
    )
    covid_df = wastewater.load_vs_cases(load, rates, inputs["wastewater_lineages"])
    mpox_df = mpox.load_vs_cases(
        mpox.smooth_concentration(inputs.mpox_copies), inputs.mpox_cases
    )
    charts = [
        (
            filter_sites(covid_df),
            ["gene_copies", "gene_copies_rolling", "cases_per_100k"],
        ),
        (filter_sites(mpox_df), ["copies", "copies_rolling", "cases_rolling"]),
        (shares, ["prevalence"]),
        (prevalence.variant_load(shares, load), ["variant_copies"]),
        (prevalence.variant_cases(shares, load, rates), ["variant_cases"]),
    ]
    return site_pages.unpivot_chart_series(charts)


def newest_site_pages(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the chart series for each region's newest site, for review before its page is published."""
    newest_sites = materialize(
        site_pages.get_newest_sites(open_inputs(spark, input_dir).daily_load)
    )
    return wastewater_site_pages(spark, input_dir, newest_sites, settings)


def series_extents(
    spark: SparkSession, input_dir: str, sites: Sites = ALL_SITES
) -> DataFrame:
    """Return the first and last sample date of each wastewater series, and the enclosing month boundaries."""
    return wastewater.series_extents(
        open_inputs(spark, input_dir)["wastewater_assays"].filter(sites.condition())
    )


def catchment_case_rate(
    spark: SparkSession,
    input_dir: str,
    sites: Sites = ALL_SITES,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return daily reported cases per wastewater catchment, smoothed and normalized by population."""
    return open_inputs(spark, input_dir, settings, sites.region).catchment_rates.filter(
        sites.condition("catchment")
    )


def wastewater_vs_cases(
    spark: SparkSession,
    input_dir: str,
    sites: Sites = ALL_SITES,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Join each site's viral load with its catchment's cases per 100,000."""
    inputs = open_inputs(spark, input_dir, settings, sites.region)
    daily_df = wastewater.load_vs_cases(
        inputs.load, inputs.catchment_rates, inputs["wastewater_lineages"]
    )
    return daily_df.filter(sites.condition())


def wastewater_lead_time(
    spark: SparkSession,
    input_dir: str,
    sites: Sites = ALL_SITES,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Estimate the lead time, in days, of each site's viral load over reported cases in its catchment."""
    inputs = open_inputs(spark, input_dir, settings, sites.region)
    return wastewater.lead_time_correlations(
        inputs.load.filter(sites.condition()), inputs.catchment_rates
    )


def nowcast_cases_from_wastewater(
    spark: SparkSession,
    input_dir: str,
    train_until: date = NOWCAST_TRAINING_END,
    sites: Sites = ALL_SITES,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Predict case rates after ``train_until`` from wastewater alone, and return them with the reported rates.

    The model is trained on all regions, regardless of the site filter.
    """
    inputs = open_inputs(spark, input_dir, settings)
    examples = nowcast.label_examples(
        nowcast.build_load_features(inputs.daily_load), inputs.catchment_rates
    )
    return nowcast.predict_holdout(materialize(examples), train_until).filter(
        sites.condition()
    )


def unpivot_wastewater_lineages(
    spark: SparkSession, input_dir: str, sites: Sites = ALL_SITES
) -> DataFrame:
    """Unpivot the sites' lineage sheets to long format, with each lineage's share of its sample."""
    return prevalence.lineage_shares(
        open_inputs(spark, input_dir)["wastewater_lineages"].filter(sites.condition())
    )


def wastewater_prevalence(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    sites: Sites = ALL_SITES,
) -> DataFrame:
    """Publish each lineage group's percentage per sample, and report group members that are never observed."""
    inputs = open_inputs(spark, input_dir, region=sites.region)
    unobserved_df = checks.find_unobserved_members(
        lookups.explode_group_members(inputs.groups), inputs["wastewater_lineages"]
    )
    with Publication(
        spark, output_dir, "wastewater_prevalence"
    ).new_version() as version:
        steps = [
            partial(
                version.write,
                "prevalence",
                inputs.prevalence(smooth=False).filter(sites.condition()),
            ),
            partial(
                report,
                version,
                "unknown_members",
                unobserved_df,
                "group members occur in no sample",
            ),
        ]
        prevalence_df, _ = run_concurrently(spark, steps)
    return prevalence_df


def wastewater_prevalence_smoothed(
    spark: SparkSession, input_dir: str, sites: Sites = ALL_SITES
) -> DataFrame:
    """Return smoothed lineage group percentages per site, normalized to sum to 100 on each sample date."""
    return (
        open_inputs(spark, input_dir, region=sites.region)
        .prevalence(smooth=True)
        .filter(sites.condition())
    )


def wastewater_variant_load(
    spark: SparkSession, input_dir: str, smooth: bool = True, sites: Sites = ALL_SITES
) -> DataFrame:
    """Apportion each site's smoothed viral load to lineage groups by their smoothed or raw prevalence."""
    inputs = open_inputs(spark, input_dir, region=sites.region)
    return prevalence.variant_load(
        inputs.prevalence(smooth=smooth), inputs.load
    ).filter(sites.condition())


def wastewater_variant_load_raw(
    spark: SparkSession, input_dir: str, sites: Sites = ALL_SITES
) -> DataFrame:
    """Apportion each site's smoothed viral load by raw prevalence, which is available even with few samples."""
    return wastewater_variant_load(spark, input_dir, smooth=False, sites=sites)


def wastewater_variant_cases(
    spark: SparkSession,
    input_dir: str,
    smooth: bool = True,
    sites: Sites = ALL_SITES,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Apportion each catchment's smoothed cases to lineage groups by their smoothed or raw prevalence."""
    inputs = open_inputs(spark, input_dir, settings, sites.region)
    shares = inputs.prevalence(smooth=smooth).filter(sites.condition())
    return prevalence.variant_cases(shares, inputs.daily_load, inputs.catchment_rates)


def clinical_vs_wastewater(
    spark: SparkSession,
    input_dir: str,
    sites: Sites = ALL_SITES,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compare weekly lineage group prevalence in each site's wastewater and its catchment's clinical samples."""
    inputs = open_inputs(spark, input_dir, settings, sites.region)
    shares = inputs.prevalence(smooth=False).filter(sites.condition())
    return prevalence.clinical_vs_wastewater(
        shares, inputs.samples, inputs.directory, inputs.groups
    )


def mpox_load(
    spark: SparkSession, input_dir: str, sites: Sites = ALL_SITES
) -> DataFrame:
    """Return the smoothed mpox concentration per site, with non-detects flagged."""
    return mpox.smooth_concentration(
        open_inputs(spark, input_dir, region=sites.region).mpox_copies
    ).filter(sites.condition())


def mpox_cases(
    spark: SparkSession, input_dir: str, sites: Sites = ALL_SITES
) -> DataFrame:
    """Derive daily and smoothed mpox cases per region from cumulative reports. Only the region filter applies."""
    return open_inputs(spark, input_dir, region=sites.region).mpox_cases


def mpox_load_vs_cases(
    spark: SparkSession, input_dir: str, sites: Sites = ALL_SITES
) -> DataFrame:
    """Join each site's mpox concentration with its region's smoothed cases."""
    return mpox.load_vs_cases(
        mpox_load(spark, input_dir, sites), mpox_cases(spark, input_dir, sites)
    )


def sampling_calendar(
    spark: SparkSession, input_dir: str, sites: Sites = ALL_SITES
) -> DataFrame:
    """Build a daily calendar of when each site was sampled for mpox and when it was below the detection limit."""
    inputs = open_inputs(spark, input_dir, region=sites.region)
    return mpox.sampling_calendar(
        inputs.mpox_copies.filter(sites.condition()), inputs.mpox_cases
    )


def ingest_hepatitis_sheets(
    spark: SparkSession, input_dir: str, sites: Sites = ALL_SITES
) -> DataFrame:
    """Aggregate each site's well-level hepatitis sheet into a daily Ct series, with the well count for each mean."""
    return hepatitis.daily_ct(
        open_inputs(spark, input_dir)["wastewater_assays"].filter(sites.condition())
    )


def ct_daily_means(
    spark: SparkSession, input_dir: str, sites: Sites = ALL_SITES
) -> DataFrame:
    """Return the mean hepatitis Ct per site and day, with non-detects imputed and a trailing mean."""
    return ingest_hepatitis_sheets(spark, input_dir, sites).drop("detected_wells")


def ct_trend_band(
    spark: SparkSession,
    input_dir: str,
    resamples: int = 1000,
    seed: int = 0,
    sites: Sites = ALL_SITES,
) -> DataFrame:
    """Estimate each site's hepatitis Ct trend as a bootstrap median with a 95% confidence band."""
    return hepatitis.ct_trend_band(
        ct_daily_means(spark, input_dir, sites), resamples, seed
    )
