"""Nowcast case rates from wastewater, for when case reports are delayed or discontinued.

Viral shedding is proportional to the number of infections, but how much reaches a sampler depends on the sewer
network, and how far the load leads case reports depends on local testing. Two parameters are therefore fitted
per site: cases per gene copy, and the length of the trailing window over which the load is averaged. Both are
estimated with medians, which are robust to outliers in either series.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from episurv.functions.numeric import PER_100K, finite
from episurv.plans.wastewater import SITE_KEYS, SITE_SAMPLE_SERIES, site_case_rates

AVERAGING_WINDOW_DAYS = (7, 14, 21, 28)
MIN_TRAINING_EXAMPLES = 21


def build_load_features(daily_load: DataFrame) -> DataFrame:
    """For each positive load, build the ``loads`` array of geometric means over each of ``AVERAGING_WINDOW_DAYS``.

    The windows cover only the current and earlier days, unlike the smoothed load, whose window looks ahead.
    """
    site_window = Window.partitionBy(*SITE_KEYS).orderBy(F.unix_date("sample_date"))
    means = [
        F.exp(F.avg(F.log("gene_copies")).over(site_window.rangeBetween(1 - days, 0)))
        for days in AVERAGING_WINDOW_DAYS
    ]
    return daily_load.filter(F.col("gene_copies") > 0).select(
        *SITE_SAMPLE_SERIES.row_key, F.array(*means).alias("loads")
    )


def label_examples(features: DataFrame, catchment_rates: DataFrame) -> DataFrame:
    """Label ``build_load_features`` rows with the case rate per 100,000 as ``actual``, dropping days without one."""
    rates = site_case_rates(catchment_rates, "sample_date")
    actual = (F.col("case_rate") * PER_100K).alias("actual")
    return features.join(rates, SITE_SAMPLE_SERIES.row_key).select(
        *features.columns, actual
    )


def train(examples: DataFrame) -> DataFrame:
    """Fit each site with enough examples: the ``feature`` with the lowest median absolute error, and its scale factor.

    ``baseline`` is the site's median case rate, the best prediction without wastewater data.
    """
    candidates = examples.select(
        *SITE_KEYS, "actual", F.posexplode("loads").alias("feature", "load")
    )
    scale_factor = F.median(F.try_divide("actual", "load")).over(
        Window.partitionBy(*SITE_KEYS, "feature")
    )
    scored = (
        candidates.repartition(*SITE_KEYS)
        .withColumn("cases_per_copy", scale_factor)
        .groupBy(*SITE_KEYS, "feature", "cases_per_copy")
        .agg(
            F.median(
                F.abs(F.col("actual") - F.col("cases_per_copy") * F.col("load"))
            ).alias("error"),
            F.median("actual").alias("baseline"),
            F.count("*").alias("examples"),
        )
        .filter(F.col("examples") >= MIN_TRAINING_EXAMPLES)
    )
    best_model = F.min(
        F.struct("error", "feature", "cases_per_copy", "baseline")
    ).alias("best")
    return scored.groupBy(*SITE_KEYS).agg(best_model).select(*SITE_KEYS, "best.*")


def predict(features: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``baseline`` and ``predicted`` cases per 100,000 to the ``build_load_features`` rows of sites with a model."""
    predicted = finite(F.col("cases_per_copy") * F.get("loads", F.col("feature")))
    scored = features.join(models, SITE_KEYS).withColumn(
        "predicted", F.coalesce(predicted, "baseline")
    )
    return scored.select(*features.drop("loads").columns, "baseline", "predicted")


def predict_holdout(examples: DataFrame, train_until: date) -> DataFrame:
    """Train on the examples up to and including ``train_until``, and predict all later ones."""
    is_training = F.col("sample_date") <= train_until
    return predict(examples.filter(~is_training), train(examples.filter(is_training)))
