"""Jobs that measure the freshness and latency of the surveillance data."""

from pyspark.sql import DataFrame, SparkSession

from episurv.jobs.inputs import RawInputs, open_inputs
from episurv.plans import timeliness
from episurv.settings import DEFAULT_SETTINGS, Settings


def feed_freshness(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the lag in days per region and feed, and the number of ZIP codes and sites that stopped reporting."""
    inputs = RawInputs(spark, input_dir)
    feed_dfs = [
        inputs[table]
        for table in (
            "case_reports",
            "wastewater_assays",
            "wastewater_lineages",
            "sgtf_tests",
        )
    ]
    return timeliness.feed_freshness(*feed_dfs, settings.as_of)


def sequencing_turnaround(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the turnaround time in days from sample collection to lineage call, per region and month."""
    inputs = RawInputs(spark, input_dir, settings)
    metadata_df = inputs["sample_metadata"]
    calls_df = inputs["lineage_calls"]
    return timeliness.sequencing_turnaround(
        inputs.samples, metadata_df, calls_df, settings
    )


def wastewater_early_warning(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the lead time in days of wastewater detection over clinical detection, per region and lineage."""
    inputs = open_inputs(spark, input_dir, settings)
    return timeliness.wastewater_early_warning(
        inputs["wastewater_lineages"], inputs.samples
    )
