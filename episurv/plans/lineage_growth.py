"""Growth rates of each lineage relative to the others in its region, from clinical and wastewater samples."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episurv.functions.captions import format_estimate, percent_text
from episurv.functions.growth import transmission_increase
from episurv.functions.numeric import Z_95
from episurv.operators.joins import join_lookup_table
from episurv.operators.logistic_trend import (
    bootstrap_rate,
    build_daily_profiles,
    fit_trend,
)
from episurv.plans.growth_reports import MIN_SEQUENCES
from episurv.plans.lineages import filter_known_lineage
from episurv.plans.prevalence import lineage_shares
from episurv.workspace import materialize

LINEAGE_KEYS = ["region", "lineage"]
# Fitting window and projection horizon of the clinical trend.
FIT_WINDOW_DAYS = 112
PROJECTION_DAYS = 21
# Days between successive infections, used to convert a daily wastewater growth rate to a growth advantage.
WASTEWATER_SERIAL_INTERVAL = 3.1
# A wastewater trend requires detections on at least this many days.
MIN_DETECTION_DAYS = 3


def _fitted_share(days_ahead: int) -> Column:
    return 1 / (1 + F.exp(-F.col("trend.log_odds") - F.col("trend.rate") * days_ahead))


def estimate_clinical_growth(
    sequences: DataFrame,
    window_days: int = FIT_WINDOW_DAYS,
    projection_days: int = PROJECTION_DAYS,
    group_keys: Sequence[str] = ("region",),
    weight_column: str | None = None,
) -> DataFrame:
    """Estimate the daily growth rate and 95% Wald interval of each lineage seen in the last ``window_days``.

    ``est_proportion`` is the fitted share on the latest collection date. Sequences arrive weeks late, so
    ``now_proportion`` extrapolates the trend by ``projection_days``. Lineages are compared within the groups defined
    by ``group_keys``. Each row counts as one sequence unless ``weight_column`` gives its count.
    """
    lineage_keys = [*group_keys, "lineage"]
    sequence_count = F.count("*") if weight_column is None else F.sum(weight_column)
    age_in_window = F.when(F.col("days_past") <= window_days, F.col("days_past")).alias(
        "days_past"
    )
    counts = (
        filter_known_lineage(sequences)
        .groupBy(*lineage_keys, age_in_window)
        .agg(sequence_count.alias("weight"))
    )
    rate = F.col("trend.rate")
    margin = Z_95 * F.col("trend.stderr")
    return (
        build_daily_profiles(counts, group_keys, "lineage", window_days)
        .filter(F.col("whole_weight") > MIN_SEQUENCES)
        .withColumn("trend", fit_trend(F.col("own"), F.col("total")))
        .select(
            *lineage_keys,
            F.col("whole_weight").alias("total_count"),
            F.col("recent_weight").alias("recent_count"),
            rate.alias("growth_rate"),
            (rate - margin).alias("rate_lower"),
            (rate + margin).alias("rate_upper"),
            _fitted_share(0).alias("est_proportion"),
            _fitted_share(projection_days).alias("now_proportion"),
            "trend.converged",
        )
    )


def _detections_by_period(lineage_sheets: DataFrame, period_days: int) -> DataFrame:
    """Sum each lineage's percentages over a region's sites per day, with one row per period containing that day."""
    detections = lineage_shares(lineage_sheets).filter(F.col("pct") > 0)
    pooled = materialize(
        detections.groupBy(*LINEAGE_KEYS, "sample_date").agg(
            F.sum("pct").alias("weight")
        )
    )
    latest_dates = pooled.groupBy("region").agg(
        F.max("sample_date").alias("newest_date")
    )
    age = F.datediff("newest_date", "sample_date")
    step = (period_days + 1) // 2
    days_past = F.col("days_past")
    period_offsets = F.sequence(
        age % step, F.least(age, F.lit(period_days - 1)), F.lit(step)
    )
    exploded = join_lookup_table(pooled, latest_dates, "region").withColumn(
        "days_past", F.explode(period_offsets)
    )
    last_date = F.date_add("sample_date", days_past).alias("last_date")
    return exploded.select(
        *LINEAGE_KEYS,
        "weight",
        last_date,
        days_past,
        (days_past == age).alias("is_current"),
    )


def wastewater_advantage(
    lineage_sheets: DataFrame,
    period_days: int = 112,
    resamples: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Estimate each lineage's per-generation growth advantage in its region's wastewater, for each period.

    An advantage is relative to the co-circulating lineages, so it changes over time. A region's history is
    therefore split into periods, counted back from its latest sample, and a lineage has a row for every period
    in which it was detected. Periods overlap by half so that a short wave is not lost at a boundary. ``is_current``
    marks the latest period. Estimates are null for periods with fewer than ``MIN_DETECTION_DAYS`` detection days.

    The region's sites are pooled per day and the lineage's share of the pool, 0 where absent, is regressed
    on time. The advantage is the daily rate times the serial interval, with a 95% interval from resampling days.
    """
    lineage_weights = F.col("own")
    total_weights = F.col("total")
    daily = _detections_by_period(lineage_sheets, period_days)
    periods = build_daily_profiles(
        daily, ["region", "last_date", "is_current"], "lineage", period_days - 1
    ).withColumns(
        {
            "sample_days": F.array_size(F.array_remove(total_weights, 0.0)),
            "detection_days": F.array_size(F.array_remove(lineage_weights, 0.0)),
        }
    )
    has_min_detections = F.col("detection_days") >= MIN_DETECTION_DAYS
    interval = bootstrap_rate(
        F.to_json(F.struct(*LINEAGE_KEYS, "last_date")),
        F.when(has_min_detections, lineage_weights),
        total_weights,
        resamples,
        seed,
    )
    rate_columns = {
        "advantage": "trend.rate",
        "advantage_lower": "interval.lower",
        "advantage_upper": "interval.upper",
    }
    advantages = {
        name: F.when(
            has_min_detections,
            transmission_increase(F.col(rate_column), WASTEWATER_SERIAL_INTERVAL),
        )
        for name, rate_column in rate_columns.items()
    }
    return periods.withColumns(
        {"trend": fit_trend(lineage_weights, total_weights), "interval": interval}
    ).select(
        *LINEAGE_KEYS,
        F.date_sub("last_date", period_days - 1).alias("first_date"),
        "last_date",
        "is_current",
        "sample_days",
        "detection_days",
        F.when(has_min_detections, _fitted_share(0)).alias("est_proportion"),
        F.when(has_min_detections, F.col("trend.rate")).alias("growth_rate"),
        *[value.alias(name) for name, value in advantages.items()],
        format_estimate(
            *[percent_text(value, 1) for value in advantages.values()]
        ).alias("advantage_text"),
        "trend.converged",
    )
