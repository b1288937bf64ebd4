"""Backtest past months' projected lineage shares against the sequences observed later.

Sequences are not recomputed for each month. A sample's state changes only in months when one of its records or calls
arrives, so a single pass over the raw rows yields counts that each have a validity period. All forecasts and
outcomes are then derived from these counts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episurv.functions.dates import month_start
from episurv.functions.numeric import coalesce_zero
from episurv.operators.partitioning import repartition_by_key
from episurv.plans.lineage_growth import (
    FIT_WINDOW_DAYS,
    LINEAGE_KEYS,
    PROJECTION_DAYS,
    estimate_clinical_growth,
)
from episurv.plans.lineages import filter_known_lineage
from episurv.plans.sequences import (
    VERDICT_ACCEPTED,
    build_sample_state_history,
    screen_sample_state,
)
from episurv.settings import DEFAULT_SETTINGS, Settings
from episurv.workspace import materialize

FORECAST_KEYS = ["as_of", "target_date", "region"]
# The observed share uses samples collected within this many days before or after the target date.
OUTCOME_DAYS = 3


def score_projections(
    metadata_df: DataFrame,
    calls_df: DataFrame,
    sample_lists_df: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    window_days: int = FIT_WINDOW_DAYS,
    projection_days: int = PROJECTION_DAYS,
) -> DataFrame:
    """Score the shares that ``estimate_clinical_growth`` would have ``projected`` on the first day of each month.

    Each forecast uses only rows received before its ``as_of`` date, but applies the current sample lists. The outcome
    is ``later_count`` out of ``later_total`` sequences with a lineage call around ``target_date``, using current data.
    ``projection_error`` is the projected share minus the observed share, and ``no_change_error`` is the error of a
    naive baseline that holds the fitted share constant. Both are null if nothing was sequenced.
    """
    history_df = materialize(
        _count_samples_by_validity_period(
            metadata_df, calls_df, sample_lists_df, settings
        )
    )
    calendar = _build_as_of_calendar(history_df, metadata_df)
    called_df = filter_known_lineage(history_df)

    def explode_by_month(df: DataFrame) -> DataFrame:
        monthly_df = df.withColumn("calendar", calendar).select(
            *df.columns, F.inline("calendar")
        )
        return monthly_df.withColumn(
            "target_date", F.date_add("newest_date", projection_days)
        )

    # Partition by lineage before exploding by month, so the exploded rows are aggregated without a shuffle.
    partitioned_df = repartition_by_key(called_df, *LINEAGE_KEYS).sortWithinPartitions(
        LINEAGE_KEYS
    )
    as_of, until = F.col("as_of"), F.col("until")
    snapshots_df = explode_by_month(partitioned_df).filter(
        (F.col("since") <= as_of) & (until.isNull() | (as_of < until))
    )
    training_df = snapshots_df.withColumn(
        "days_past", F.datediff("newest_date", "collection_date")
    )
    fits_df = estimate_clinical_growth(
        training_df, window_days, projection_days, FORECAST_KEYS, "samples"
    )
    # Materialize the fits, or Spark computes each one twice: once for the filter and once for the output.
    materialized_df = materialize(
        fits_df.select(*FORECAST_KEYS, "lineage", "est_proportion", "now_proportion")
    )
    forecasts_df = materialized_df.dropna(subset="now_proportion")

    is_near_target = F.abs(F.datediff("collection_date", "target_date")) <= OUTCOME_DAYS
    outcomes_df = explode_by_month(called_df).filter(until.isNull() & is_near_target)
    counts_df = outcomes_df.groupBy(*FORECAST_KEYS, "lineage").agg(
        F.sum("samples").alias("later_count")
    )
    totals_df = counts_df.groupBy(FORECAST_KEYS).agg(
        F.sum("later_count").alias("later_total")
    )
    count = coalesce_zero(F.col("later_count"))
    total = coalesce_zero(F.col("later_total"))
    observed_share = F.try_divide(count, total)
    return (
        forecasts_df.join(counts_df, [*FORECAST_KEYS, "lineage"], "left")
        .join(totals_df, FORECAST_KEYS, "left")
        .select(
            "as_of",
            "region",
            "lineage",
            "target_date",
            F.col("now_proportion").alias("projected"),
            count.alias("later_count"),
            total.alias("later_total"),
            (F.col("now_proportion") - observed_share).alias("projection_error"),
            (F.col("est_proportion") - observed_share).alias("no_change_error"),
        )
    )


def _count_samples_by_validity_period(
    metadata_df: DataFrame,
    calls_df: DataFrame,
    sample_lists_df: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Count accepted ``samples`` by region, lineage, collection date and validity period [``since``, ``until``).

    Samples without a usable call get a null lineage. They are kept because ``days_past`` is measured from the latest
    accepted sample.
    """
    next_month = F.add_months(month_start(F.col("received_at").cast("date")), 1)
    screened_df = screen_sample_state(
        build_sample_state_history(metadata_df, calls_df, next_month, settings),
        sample_lists_df,
        settings,
    )
    lineage = F.when(F.col("is_sequence"), F.col("lineage")).alias("lineage")
    validity_cols = [F.col("as_of").alias("since"), "until"]
    accepted_df = screened_df.filter(F.col("verdict") == VERDICT_ACCEPTED)
    return accepted_df.groupBy(
        "region", lineage, "collection_date", *validity_cols
    ).agg(F.count("*").alias("samples"))


def _build_as_of_calendar(history_df: DataFrame, metadata_df: DataFrame) -> Column:
    """Build an array with one entry per month, up to the month in which the last record was received.

    Each entry holds ``as_of`` and ``newest_date``, the latest collection date accepted at that point.
    """
    last_month = metadata_df.agg(
        month_start(F.max("received_at").cast("date"))
    ).scalar()
    max_month_offset = F.months_between(
        F.least(F.add_months("until", -1), last_month), "since"
    ).cast("int")
    months_df = (
        history_df.groupBy("since", "until")
        .agg(F.max("collection_date").alias("newest_date"))
        .withColumn("further_months", max_month_offset)
        .filter(F.col("further_months") >= 0)
        .withColumn("month", F.explode(F.sequence(F.lit(0), "further_months")))
        .groupBy(F.add_months("since", "month").alias("as_of"))
        .agg(F.max("newest_date").alias("newest_date"))
    )
    return materialize(
        months_df.agg(
            F.collect_list(F.struct("as_of", "newest_date")).alias("calendar")
        )
    ).scalar()
