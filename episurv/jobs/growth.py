"""Jobs for variant growth: S-gene target failure (SGTF) trends, and fitted and reported growth rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episurv.jobs.inputs import RawInputs, open_inputs
from episurv.jobs.steps import report
from episurv.plans import backtest, growth_reports, lineage_growth, sgtf
from episurv.settings import DEFAULT_SETTINGS, Settings
from episurv.sources.publication import Publication, Version
from episurv.sources.schemas import SGTF_FITS_SCHEMA
from episurv.workspace import materialize

SAVED_FIT = "sgtf_fit"


def sgtf_daily(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the raw and smoothed daily share of positive tests with SGTF, per region."""
    return open_inputs(spark, input_dir).sgtf_daily


def sgtf_weekly(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return weekly SGTF counts and shares per region, with a 95% interval for each share."""
    return sgtf.weekly_share(
        sgtf.daily_counts(open_inputs(spark, input_dir)["sgtf_tests"])
    )


def _save_fits(version: Version, fits: DataFrame) -> DataFrame:
    saved_fits = version.write("parameters", fits)
    report(
        version,
        "not_converged",
        saved_fits.filter(~F.col("converged")),
        "fits did not converge",
    )
    return saved_fits


def _publish_fits(
    spark: SparkSession, output_dir: str | None, name: str, fits: DataFrame
) -> DataFrame:
    with Publication(spark, output_dir, name).new_version() as version:
        return _save_fits(version, fits)


def fit_sgtf_mixture(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a five-component logistic mixture to each region's SGTF share, save the fits and report non-convergence."""
    fits = sgtf.fit_mixture(sgtf_daily(spark, input_dir))
    return _publish_fits(spark, output_dir, SAVED_FIT, fits).drop(
        "first_date", "error_factor"
    )


def _read_mixture_fits(
    spark: SparkSession, raw_dir: str, fit_dir: str | None
) -> DataFrame:
    if fit_dir is None:
        return sgtf.fit_mixture(sgtf_daily(spark, raw_dir))
    return (
        Publication(spark, fit_dir, SAVED_FIT)
        .current()
        .read(spark, "parameters", SGTF_FITS_SCHEMA)
    )


def project_sgtf_curve(
    spark: SparkSession,
    input_dir: str,
    fit_dir: str | None = None,
    days: int = sgtf.PROJECTION_DAYS,
    origin: int = 1,
) -> DataFrame:
    """Project each region's fitted SGTF curve with its uncertainty band.

    ``fit_dir`` is the output directory of a previous ``fit_sgtf_mixture`` run. If omitted, the curves are refitted.
    ``origin`` is the index (0 or 1) of the first projected day.
    """
    return sgtf.project_curve(
        _read_mixture_fits(spark, input_dir, fit_dir), days, origin=origin
    )


def sgtf_confidence_band(
    spark: SparkSession,
    input_dir: str,
    fit_dir: str | None = None,
    days: int = sgtf.PROJECTION_DAYS,
    origin: int = 0,
) -> DataFrame:
    """Return each region's fitted SGTF curve with a pointwise 95% confidence band from the full covariance matrix.

    Takes the same parameters as ``project_sgtf_curve``, except that ``origin`` defaults to 0.
    """
    return sgtf.confidence_band(
        _read_mixture_fits(spark, input_dir, fit_dir), days, origin
    )


def sgtf_estimates(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    origin: int = 1,
) -> DataFrame:
    """Estimate the latest wave's growth and its 50% and 99% dates per region, with lower and upper bounds.

    The daily shares, parameters, curves and estimates come from the same fit and are published together. ``origin`` is
    the index (0 or 1) of the first projected day.
    """
    with Publication(spark, output_dir, "sgtf").new_version() as version:
        fits = _save_fits(
            version,
            sgtf.fit_mixture(version.write("daily", sgtf_daily(spark, input_dir))),
        )
        curve = version.write("curve", sgtf.project_curve(fits, origin=origin))
        return version.write(
            "estimates", sgtf.estimates(fits, curve, settings.latest_wave_after)
        )


def growth_captions(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    origin: int = 1,
) -> DataFrame:
    """Format each region's growth estimates for display as 'value (low-high)', with an en dash between the bounds."""
    fits = materialize(sgtf.fit_mixture(sgtf_daily(spark, input_dir)))
    return sgtf.format_captions(
        sgtf.estimates(
            fits, sgtf.project_curve(fits, origin=origin), settings.latest_wave_after
        )
    )


def fit_sgtf_latest_wave(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit a single logistic curve to each region's latest SGTF wave, save the fits and report non-convergence."""
    fits = sgtf.fit_latest_wave(
        sgtf_daily(spark, input_dir), settings.latest_wave_after
    )
    return _publish_fits(spark, output_dir, "sgtf_latest_wave", fits).drop("converged")


def fit_lineage_growth(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Estimate each circulating lineage's growth rate and its current and projected share of a region's sequences.

    Saves the fits and reports any that did not converge.
    """
    fits = lineage_growth.estimate_clinical_growth(
        open_inputs(spark, input_dir, settings).samples
    )
    return _publish_fits(spark, output_dir, "lineage_growth", fits).drop("converged")


def backtest_lineage_projections(
    spark: SparkSession,
    input_dir: str,
    window_days: int = lineage_growth.FIT_WINDOW_DAYS,
    projection_days: int = lineage_growth.PROJECTION_DAYS,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score the lineage shares projected on the first day of each past month against the shares observed later."""
    inputs = RawInputs(spark, input_dir, settings)
    tables = [
        inputs[table] for table in ("sample_metadata", "lineage_calls", "sample_lists")
    ]
    return backtest.score_projections(*tables, settings, window_days, projection_days)


def fit_wastewater_advantage(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    resamples: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Estimate each lineage's growth advantage in wastewater per region and period, with a bootstrap 95% interval.

    Saves the fits and reports any that did not converge.
    """
    wastewater_lineages = open_inputs(spark, input_dir)["wastewater_lineages"]
    fits = lineage_growth.wastewater_advantage(
        wastewater_lineages, resamples=resamples, seed=seed
    )
    return _publish_fits(spark, output_dir, "wastewater_advantage", fits)


def growth_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the reported lineage growth rates that meet the minimum sequence count, labeled as rising or falling."""
    return growth_reports.clinical_growth_table(
        open_inputs(spark, input_dir)["growth_reports"]
    )


def wastewater_growth_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the reported growth advantages of wastewater lineages, formatted for display."""
    return growth_reports.wastewater_growth_table(
        open_inputs(spark, input_dir)["growth_reports"]
    )
