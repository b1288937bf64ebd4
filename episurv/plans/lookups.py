"""Manually maintained lookup tables, each deduplicated to one row per key so that joins never fan out."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from episurv.functions.text import parse_population, trim_whitespace
from episurv.operators.joins import join_lookup_table
from episurv.operators.latest import get_latest_rows

# Fallback label for values that belong to no named family, group or catchment.
OTHER = "Other"

VARIANTS_OF_CONCERN = "voc.txt"
VARIANTS_OF_INTEREST = "voi.txt"
LAB_ALIASES = "lab_aliases.txt"
PROVIDER_ALIASES = "provider_aliases.txt"


def parse_lookups(lookup_lines: DataFrame) -> DataFrame:
    """Parse headerless 'key,value' files into one row per file and key, keeping the last line for each key.

    Each line is trimmed and split at its first comma. Lines that lack a key or a value are skipped.
    """
    fields = F.split(trim_whitespace(F.col("line_text")), ",", 2)
    entries = lookup_lines.withColumns(
        {"lookup_key": F.get(fields, 0), "lookup_value": F.get(fields, 1)}
    )
    return (
        entries.filter((F.col("lookup_key") != "") & (F.col("lookup_value") != ""))
        .groupBy("file_name", "lookup_key")
        .agg(
            F.max_by("lookup_value", "line_id").alias("lookup_value"),
            F.count("*").alias("line_count"),
        )
    )


def with_lookup(
    df: DataFrame,
    lookups: DataFrame,
    file_name: str,
    key_column: str,
    output_column: str,
) -> DataFrame:
    """Look up ``key_column`` in one lookup file and add the value as ``output_column``; null for unmatched keys."""
    entries = lookups.filter(F.col("file_name") == file_name).select(
        F.col("lookup_key").alias(key_column),
        F.col("lookup_value").alias(output_column),
    )
    return join_lookup_table(df, entries, key_column)


def get_latest_areas(zip_areas: DataFrame) -> DataFrame:
    """Return the latest row for each ZIP code. The plant defaults to 'Other' for areas that no plant serves."""
    areas = get_latest_rows(
        zip_areas.filter(F.col("zip").isNotNull()), ["zip"], "area_id"
    )
    return areas.fillna({"plant": OTHER})


def build_zip_directory(zip_areas: DataFrame) -> DataFrame:
    """Return each ZIP code's population and catchment, with spaces removed to match wastewater site names."""
    return get_latest_areas(zip_areas.drop("geojson")).select(
        "zip",
        parse_population(F.col("total_population")).alias("population"),
        F.replace("plant", F.lit(" ")).alias("catchment"),
    )


def get_latest_group_definitions(group_entries: DataFrame) -> DataFrame:
    """Return the latest definition of each lineage group per configuration, with the ID of its first entry."""
    return group_entries.groupBy("config", "group_key").agg(
        F.min("entry_id").alias("first_entry"),
        *[
            F.max_by(name, "entry_id").alias(name)
            for name in ("display_name", "members", "parent", "color")
        ],
    )


def get_active_groups(group_entries: DataFrame) -> DataFrame:
    """Return the lineage groups of the primary configuration, or of the fallback if there is none, in file order."""
    config = F.col("config")
    active_config = group_entries.agg(
        F.when(F.bool_or(config == "primary"), "primary").otherwise("fallback")
    )
    members = F.coalesce("members", F.array().cast("array<string>"))
    return (
        get_latest_group_definitions(group_entries)
        .filter(config == active_config.scalar())
        .select(
            "group_key",
            "display_name",
            "parent",
            F.sort_array(F.array_distinct(F.array_compact(members))).alias("members"),
            F.row_number()
            .over(Window.partitionBy("config").orderBy("first_entry"))
            .alias("position"),
        )
    )


def explode_group_members(groups: DataFrame) -> DataFrame:
    """Return one row per named group and member lineage. 'Other' is a catch-all and has no members."""
    named_groups = groups.filter(F.col("group_key") != OTHER)
    return named_groups.select("group_key", F.explode("members").alias("lineage"))
