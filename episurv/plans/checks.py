"""Data quality checks on the raw inputs. Each returns its violations, so valid data yields an empty DataFrame."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episurv.functions.text import is_missing_zip
from episurv.plans.lookups import (
    OTHER,
    VARIANTS_OF_CONCERN,
    VARIANTS_OF_INTEREST,
    get_latest_group_definitions,
)
from episurv.plans.sequences import (
    filter_accepted,
    prepare_keyed_calls,
    prepare_keyed_records,
    get_latest_records,
)
from episurv.settings import DEFAULT_SETTINGS, Settings


def find_malformed_lookup_lines(lookup_lines_df: DataFrame) -> DataFrame:
    """Return the lines of the variant files that do not have exactly two comma-separated fields."""
    variant_lines_df = lookup_lines_df.filter(
        F.col("file_name").isin(VARIANTS_OF_CONCERN, VARIANTS_OF_INTEREST)
    )
    return variant_lines_df.withColumn(
        "field_count", F.size(F.split("line_text", ","))
    ).filter(F.col("field_count") != 2)


def find_invalid_zip_codes(
    metadata_df: DataFrame,
    sample_lists_df: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the accepted samples whose ZIP code is present but not numeric."""
    records_df = get_latest_records(
        metadata_df, settings, carry=[F.col("zipcode").alias("raw_zipcode")]
    )
    return (
        filter_accepted(records_df, sample_lists_df, settings)
        .filter(F.col("zipcode").isNull() & ~is_missing_zip(F.col("raw_zipcode")))
        .select("record_id", "sample_id", "region", "raw_zipcode")
    )


def find_duplicate_join_keys(
    metadata_df: DataFrame,
    calls_df: DataFrame,
    zip_areas_df: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the join keys shared by multiple distinct samples, calls or ZIP areas. Redelivered rows count once."""

    def find_duplicates(
        side: str, df: DataFrame, key_col: str, id_col: str
    ) -> DataFrame:
        return (
            df.groupBy(F.col(key_col).alias("join_key"))
            .agg(
                F.count_distinct(id_col).alias("record_count"),
                F.max(id_col).alias("newest_id"),
            )
            .filter(F.col("join_key").isNotNull() & (F.col("record_count") > 1))
            .select(F.lit(side).alias("side"), "*")
        )

    return (
        find_duplicates(
            "samples",
            prepare_keyed_records(metadata_df, settings),
            "sample_key",
            "record_id",
        )
        .union(
            find_duplicates(
                "calls",
                prepare_keyed_calls(calls_df, settings),
                "sample_key",
                "call_id",
            )
        )
        .union(find_duplicates("zips", zip_areas_df, "zip", "area_id"))
    )


def find_unobserved_members(
    members_df: DataFrame, lineage_sheets_df: DataFrame
) -> DataFrame:
    """Return the rows of ``members_df`` whose ``lineage`` appears in no lineage sheet, which suggests a typo."""
    observed_df = lineage_sheets_df.select(
        F.explode("shares.lineage").alias("lineage")
    ).distinct()
    return members_df.filter(F.col("lineage").isNotNull()).join(
        observed_df, "lineage", "left_anti"
    )


def find_incomplete_groups(
    group_entries_df: DataFrame, lineage_sheets_df: DataFrame
) -> DataFrame:
    """Return the missing entries and unknown references in each lineage group configuration."""
    groups_df = get_latest_group_definitions(group_entries_df)
    named_groups_df = groups_df.filter(F.col("group_key") != OTHER)

    def build_violations(
        problem: str, df: DataFrame, detail: Column | None = None
    ) -> DataFrame:
        detail = F.lit("") if detail is None else detail
        return df.select(
            "config",
            "group_key",
            F.lit(problem).alias("problem"),
            detail.alias("detail"),
        )

    configs_df = groups_df.groupBy("config").agg(
        F.bool_or(F.col("group_key") == OTHER).alias("has_other")
    )
    parents_df = groups_df.select("config", F.col("group_key").alias("parent"))
    children_df = groups_df.filter(F.col("parent").isNotNull())
    members_df = named_groups_df.select(
        "config", "group_key", F.explode(F.array_distinct("members")).alias("lineage")
    )
    violation_dfs = [
        build_violations(
            "no_other",
            configs_df.filter(~F.col("has_other")).withColumn(
                "group_key", F.lit(OTHER)
            ),
        ),
        build_violations("no_name", groups_df.filter(F.col("display_name").isNull())),
        build_violations(
            "no_members",
            named_groups_df.filter(
                F.col("members").isNull() | (F.array_size("members") == 0)
            ),
        ),
        build_violations(
            "no_color_or_parent",
            groups_df.filter(F.coalesce("color", "parent").isNull()),
        ),
        build_violations(
            "unknown_parent",
            children_df.join(parents_df, ["config", "parent"], "left_anti"),
            F.col("parent"),
        ),
        build_violations(
            "unknown_member",
            find_unobserved_members(members_df, lineage_sheets_df),
            F.col("lineage"),
        ),
    ]
    return reduce(DataFrame.union, violation_dfs)
