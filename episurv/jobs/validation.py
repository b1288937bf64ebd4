"""Jobs that run data quality checks on the raw inputs before they are used."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episurv.jobs.inputs import RawInputs
from episurv.jobs.steps import report, run_concurrently
from episurv.operators.guards import DataQualityError
from episurv.operators.reshape import find_all_null_columns, count_non_null_cells
from episurv.plans import checks
from episurv.settings import DEFAULT_SETTINGS, Settings
from episurv.sources.publication import Publication


def check_lookup_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the lines of the variant files that do not have exactly two fields."""
    return checks.find_malformed_lookup_lines(
        RawInputs(spark, input_dir)["lookup_lines"]
    )


def check_zip_codes(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the accepted samples whose ZIP code is present but not numeric."""
    inputs = RawInputs(spark, input_dir)
    return checks.find_invalid_zip_codes(
        inputs["sample_metadata"], inputs["sample_lists"], settings
    )


def check_join_keys(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return duplicate sample keys and ZIP codes. Downstream jobs use only the latest row for each key."""
    inputs = RawInputs(spark, input_dir)
    return checks.find_duplicate_join_keys(
        inputs["sample_metadata"],
        inputs["lineage_calls"],
        inputs["zip_areas"],
        settings,
    )


def check_lineage_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return incomplete lineage group definitions, including members not found in any wastewater sample."""
    inputs = RawInputs(spark, input_dir)
    return checks.find_incomplete_groups(
        inputs["lineage_groups"], inputs["wastewater_lineages"]
    )


def validate_inputs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    strict: bool = False,
) -> DataFrame:
    """Run all input checks, publish the failing rows, and return the violation count per check.

    A ``strict`` run fails after publishing if there are any violations, so that a scheduler can block the refresh.
    """
    violations_by_check = {
        "check_lookup_lines": check_lookup_lines(spark, input_dir),
        "check_zip_codes": check_zip_codes(spark, input_dir, settings),
        "check_join_keys": check_join_keys(spark, input_dir, settings),
        "check_lineage_groups": check_lineage_groups(spark, input_dir),
    }
    with Publication(spark, output_dir, "validation").new_version() as version:
        steps = [
            partial(report, version, name, df, f"violations of {name}")
            for name, df in violations_by_check.items()
        ]
        counts_by_check = dict(
            zip(violations_by_check, run_concurrently(spark, steps), strict=True)
        )
    if strict and any(counts_by_check.values()):
        raise DataQualityError(
            f"input checks failed: {counts_by_check}; see {version.path('')}"
        )
    violation_count = F.count("*")
    summary_dfs = [
        version.read(spark, name, df.schema).select(
            F.lit(name).alias("check_name"),
            violation_count.alias("violations"),
            (violation_count == 0).alias("passed"),
        )
        for name, df in violations_by_check.items()
    ]
    return reduce(DataFrame.union, summary_dfs)


def find_empty_columns(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count non-null values per region and column of the SGTF tests, and publish the table without all-null columns."""
    sgtf_df = RawInputs(spark, input_dir)["sgtf_tests"]
    value_cols = sgtf_df.drop("row_id", "region").columns
    all_null_cols = find_all_null_columns(sgtf_df, value_cols)
    with Publication(spark, output_dir, "test_sheet").new_version() as version:
        version.write("sgtf_tests", sgtf_df.drop(*all_null_cols))
    return count_non_null_cells(sgtf_df.distinct(), ["region"], value_cols).withColumns(
        {
            "is_empty": F.col("filled_rows") == 0,
            "dropped": F.col("column_name").isin(*all_null_cols),
        }
    )
