"""S-gene target failure (SGTF): a PCR marker for some variants, available days before sequencing results."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episurv.functions.captions import (
    day_text,
    format_estimate,
    number_text,
    percent_text,
)
from episurv.functions.growth import (
    LogisticComponent,
    doubling_time,
    logistic_mixture,
    mixture_gradient,
    mixture_stderr,
    transmission_increase,
)
from episurv.functions.intervals import jeffreys_interval
from episurv.functions.numeric import Z_95, finite, ratio_or_zero
from episurv.operators.curve_fit import fit_logistic_mixtures, fit_single_logistics
from episurv.operators.partitioning import repartition_by_key
from episurv.operators.smoothing import savgol_smooth
from episurv.operators.timeseries import (
    SeriesSpec,
    day_number,
    first_day_above,
    sum_by_epiweek,
)

TEST_DAILY_SERIES = SeriesSpec(("region",), "test_date")
COUNT_COLUMNS = ["sgtf_all", "sgtf_likely", "sgtf_unlikely", "total_positive"]
SHARE_WINDOW = 7
# Minimum number of days required to fit a single wave.
MIN_WAVE_DAYS = 7
# Days between successive infections, used to convert a daily growth rate into a transmission increase.
SERIAL_INTERVAL = 5.5
PROJECTION_DAYS = 1500

# The share has risen and declined twice and is rising a third time, giving five logistic components.
# INITIAL_PARAMS holds the initial guess of each component's starting share and rate. BAND_SHIFTS holds the
# number of standard errors added to each parameter for the lower edge of the band.
WAVES = (
    LogisticComponent(1),
    LogisticComponent(-1),
    LogisticComponent(1),
    LogisticComponent(-1),
    LogisticComponent(1, delay=50),
)
INITIAL_PARAMS = (0.01, 0.1, 0.003, 0.1, 2e-7, 0.1, 1e-9, 0.1, 1e-11, 0.05)
BAND_SHIFTS = (1, 1, 1, 1, -1, -1, 1, 1, -0.5, -1)

# Maps each bound to the curve used for its crossing dates and the standard errors added to its growth rate.
ESTIMATE_BOUNDS = {
    "estimate": ("fit_y", 0),
    "lower": ("fit_lower", -1),
    "upper": ("fit_upper", 1),
}


def daily_counts(tests: DataFrame) -> DataFrame:
    """Return the latest revision of the counts for each region and test date."""
    by_day = tests.filter(F.col("test_date").isNotNull()).groupBy(
        *TEST_DAILY_SERIES.row_key
    )
    return by_day.agg(*[F.max_by(name, "row_id").alias(name) for name in COUNT_COLUMNS])


def daily_share(tests: DataFrame) -> DataFrame:
    """Return ``daily_counts`` with the raw and smoothed SGTF share and the day number.

    The share is 0 on days without a count. Failures with a total of 0 are a source data error and yield null.
    """
    share = ratio_or_zero(F.col("sgtf_all"), F.col("total_positive"))
    daily = repartition_by_key(daily_counts(tests), "region").withColumn(
        "sgtf_share", share
    )
    smoothed = savgol_smooth(
        daily,
        TEST_DAILY_SERIES,
        "sgtf_share",
        "share_smoothed",
        window=SHARE_WINDOW,
        degree=2,
    )
    return smoothed.withColumn("ndays", day_number(TEST_DAILY_SERIES))


def weekly_share(daily: DataFrame) -> DataFrame:
    """Sum ``daily_counts`` by epiweek and add the SGTF share with its 95% Jeffreys interval."""
    failures = F.col("sgtf_all")
    total = F.col("total_positive")
    weekly = sum_by_epiweek(daily, TEST_DAILY_SERIES, COUNT_COLUMNS)
    return weekly.withColumn("interval", jeffreys_interval(failures, total)).select(
        *weekly.columns,
        (total - F.col("sgtf_likely") - F.col("sgtf_unlikely")).alias("remainder"),
        F.try_divide(failures, total).alias("sgtf_share"),
        "interval.*",
    )


def fit_mixture(daily: DataFrame) -> DataFrame:
    """Fit ``WAVES`` to each region's smoothed share. ``first_date`` is the date of the curve's day 1."""
    points = daily.select(
        "region",
        F.date_sub("test_date", F.col("ndays") - 1).alias("first_date"),
        F.col("ndays").alias("day"),
        F.col("share_smoothed").alias("share"),
    )
    return fit_logistic_mixtures(
        points, ["region", "first_date"], WAVES, INITIAL_PARAMS
    )


def _explode_projection_days(fits: DataFrame, num_days: int, origin: int) -> DataFrame:
    """Explode each fit into ``num_days`` daily rows from ``first_date``, with ``ndays`` starting at ``origin``."""
    if origin not in (0, 1):
        raise ValueError("the first projected day counts as 0 or as 1")
    exploded = fits.withColumn(
        "ndays", F.explode(F.sequence(F.lit(origin), F.lit(origin + num_days - 1)))
    )
    return exploded.withColumn(
        "date", F.date_add("first_date", F.col("ndays") - origin)
    )


def project_curve(
    fits: DataFrame,
    num_days: int = PROJECTION_DAYS,
    shifts: Sequence[float] = BAND_SHIFTS,
    origin: int = 1,
) -> DataFrame:
    """Evaluate each fitted curve over ``num_days`` days, with a band from shifting its parameters in both directions.

    This is a sensitivity band, not a confidence interval, and it may cross the curve. The fit numbers a region's
    first day as 1, so with ``origin=0`` every value is dated one day later.
    """
    offsets = F.zip_with(
        "stderr",
        F.array(*[F.lit(float(shift)) for shift in shifts]),
        lambda se, factor: se * factor,
    )
    curve_params = {
        "fit_y": F.col("params"),
        "fit_lower": F.zip_with(
            "params", offsets, lambda param, offset: param + offset
        ),
        "fit_upper": F.zip_with(
            "params", offsets, lambda param, offset: param - offset
        ),
    }
    curve_cols = [
        logistic_mixture(F.col("ndays"), F.col(name), WAVES).alias(name)
        for name in curve_params
    ]
    shifted = repartition_by_key(fits, "region").withColumns(curve_params)
    return _explode_projection_days(shifted, num_days, origin).select(
        "region", "date", "ndays", *curve_cols
    )


def confidence_band(
    fits: DataFrame, num_days: int = PROJECTION_DAYS, origin: int = 1
) -> DataFrame:
    """Evaluate each fitted curve on the ``project_curve`` dates, with its standard error and a pointwise 95% band.

    The full covariance is needed because the errors in a wave's starting share and rate largely cancel. Coverage is
    nominal: it assumes independent residuals, which does not hold for a smoothed share. Values are not clipped to
    [0, 1], and a fit without standard errors has no band.
    """
    day = F.col("ndays")
    params = F.col("params")
    fitted = F.col("fit_y")
    gradient_cols = {
        f"slope{i}": derivative
        for i, derivative in enumerate(mixture_gradient(day, params, WAVES))
    }
    margin = Z_95 * F.col("fit_se")
    return (
        _explode_projection_days(repartition_by_key(fits, "region"), num_days, origin)
        .withColumns(gradient_cols | {"fit_y": logistic_mixture(day, params, WAVES)})
        .withColumn(
            "fit_se",
            mixture_stderr([*map(F.col, gradient_cols)], F.col("error_factor")),
        )
        .withColumns(
            {"ci_lower": finite(fitted - margin), "ci_upper": finite(fitted + margin)}
        )
        .select("region", "date", "ndays", "fit_y", "fit_se", "ci_lower", "ci_upper")
    )


def _with_growth_metrics(rates: DataFrame) -> DataFrame:
    rate = F.col("growth_rate")
    return rates.withColumns(
        {
            "doubling_time": doubling_time(rate),
            "transmission_increase": transmission_increase(rate, SERIAL_INTERVAL),
        }
    )


def estimates(fits: DataFrame, curve: DataFrame, cutoff_date: date) -> DataFrame:
    """Estimate the latest wave's growth and its first dates above 50% and 99% after ``cutoff_date``, with bounds."""
    eligible_date = F.when(F.col("date") > cutoff_date, F.col("date"))
    crossings = [
        F.struct(
            F.lit(bound).alias("bound"),
            first_day_above(F.col(curve_col), 0.5, eligible_date).alias("date50"),
            first_day_above(F.col(curve_col), 0.99, eligible_date).alias("date99"),
            F.lit(se_factor).alias("errors"),
        )
        for bound, (curve_col, se_factor) in ESTIMATE_BOUNDS.items()
    ]
    se_factor = F.col("errors")
    rate = F.element_at("params", -1) + F.when(se_factor == 0, 0.0).otherwise(
        se_factor * F.element_at("stderr", -1)
    )
    bounds = (
        curve.groupBy("region").agg(F.inline(F.array(*crossings))).join(fits, "region")
    )
    return _with_growth_metrics(
        bounds.select("region", "bound", "date50", "date99", rate.alias("growth_rate"))
    )


def format_captions(region_estimates: DataFrame) -> DataFrame:
    """Format the ``estimates`` output as one row per region, with a value-and-range caption for each metric."""

    def build_caption(
        column: str,
        formatter: Callable[[Column], Column],
        low: str = "lower",
        high: str = "upper",
    ) -> Column:
        values = [
            F.max(F.when(F.col("bound") == bound, F.col(column)))
            for bound in ("estimate", low, high)
        ]
        return format_estimate(*map(formatter, values))

    return region_estimates.groupBy("region").agg(
        build_caption("growth_rate", partial(percent_text, decimals=1)).alias(
            "growth_text"
        ),
        # Swap the bounds because faster growth means a shorter doubling time.
        build_caption(
            "doubling_time", partial(number_text, decimals=1), "upper", "lower"
        ).alias("doubling_text"),
        build_caption("transmission_increase", partial(percent_text, decimals=0)).alias(
            "transmission_text"
        ),
        build_caption("date50", day_text).alias("date50_text"),
        build_caption("date99", day_text).alias("date99_text"),
    )


def fit_latest_wave(daily: DataFrame, cutoff_date: date) -> DataFrame:
    """Fit a single logistic curve to each region's smoothed share after ``cutoff_date``, which is day 0."""
    points = daily.filter(F.col("test_date") > cutoff_date).select(
        "region",
        F.datediff("test_date", F.lit(cutoff_date)).alias("day"),
        F.col("share_smoothed").alias("share"),
    )
    return _with_growth_metrics(
        fit_single_logistics(points, ["region"], least_points=MIN_WAVE_DAYS)
    )
