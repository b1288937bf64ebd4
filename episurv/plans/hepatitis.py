"""Hepatitis in wastewater, measured as the PCR cycle threshold (Ct). A lower Ct means a higher viral load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episurv.functions.text import cast_if_matches
from episurv.operators.bootstrap import bootstrap_trailing_mean
from episurv.operators.partitioning import repartition_by_key
from episurv.operators.timeseries import trailing_mean
from episurv.plans.wastewater import SITE_SAMPLE_SERIES, get_latest_daily_assays

TRAILING_ROWS = 14


def detected_ct_values(wells: Column) -> Column:
    """Parse the numeric Ct values from an array of wells, dropping 'ND' and free-text entries."""
    parsed = F.transform(
        wells,
        lambda well: cast_if_matches(F.trim(well), r"[0-9]+(\.[0-9]+)?", "double"),
    )
    return F.coalesce(F.array_compact(parsed), F.array())


def daily_ct(assays: DataFrame) -> DataFrame:
    """Average Ct over the ``detected_wells`` per site and sample date, impute non-detects and add a trailing mean.

    A non-detect lies above every Ct observed at the site, so it is imputed as the site's maximum, rounded up, plus one.
    """
    wells = repartition_by_key(
        get_latest_daily_assays(assays, "hepatitis", F.col("ct_replicates"), "wells"),
        *SITE_SAMPLE_SERIES.keys
    )
    # Round to six decimals first so that a mean of 38.000000000000004 is not rounded up to 39.
    imputed_ct = F.ceil(F.round(F.max("ct").over(SITE_SAMPLE_SERIES.whole), 6)) + 1.0
    count = F.size("values")
    total = F.aggregate("values", F.lit(0.0), lambda acc, x: acc + x)
    return (
        wells.withColumn("values", detected_ct_values(F.col("wells")))
        .select(
            *SITE_SAMPLE_SERIES.row_key,
            count.alias("detected_wells"),
            F.try_divide(total, count).alias("ct")
        )
        .withColumn("ct_filled", F.coalesce("ct", imputed_ct))
        .withColumn(
            "ct_trailing",
            trailing_mean(F.col("ct_filled"), SITE_SAMPLE_SERIES, TRAILING_ROWS),
        )
    )


def ct_trend_band(daily: DataFrame, resamples: int = 1000, seed: int = 0) -> DataFrame:
    """Return the bootstrap median and 95% confidence band of the trailing mean in ``daily_ct``."""
    ct_values = daily.select(*SITE_SAMPLE_SERIES.row_key, "ct", "ct_filled")
    quantiles = {"smooth_lower": 0.025, "smooth_median": 0.5, "smooth_upper": 0.975}
    band = bootstrap_trailing_mean(
        ct_values,
        SITE_SAMPLE_SERIES,
        "ct_filled",
        TRAILING_ROWS,
        quantiles,
        resamples,
        seed,
    )
    return band.drop("ct_filled")
