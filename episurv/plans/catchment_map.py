"""Parse, validate and simplify ZIP code geometries for the wastewater catchment map."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episurv.functions.geometry import (
    is_well_formed,
    parse_multipolygon,
    point_count,
    simplify_multipolygon,
)
from episurv.functions.topology import outline_fault, simplify_preserving_topology
from episurv.operators.partitioning import repartition_by_key
from episurv.plans.lookups import get_latest_areas

# In degrees: about 200 metres.
SIMPLIFY_TOLERANCE = 0.002
# Simplification tolerance for each level of detail.
TOLERANCE_BY_LEVEL = {"detail": SIMPLIFY_TOLERANCE, "overview": 0.02}


def parse_areas(zip_areas_df: DataFrame) -> DataFrame:
    """Return each ZIP code's plant and parsed ``outline``, with the reason in ``problem`` if it is unusable.

    The raw ``geojson`` is kept only for rows with a problem.
    """
    outline = F.col("outline")
    geojson = F.col("geojson")
    problem = (
        F.when(geojson.isNull(), "no_geometry")
        .when(outline.isNull(), "not_a_polygon")
        .when(~is_well_formed(outline), "bad_rings")
    )
    return (
        get_latest_areas(zip_areas_df.drop("total_population"))
        .withColumn("outline", parse_multipolygon(geojson))
        .withColumn("problem", problem)
        .withColumn("geojson", F.when(F.col("problem").isNotNull(), geojson))
    )


def unusable_areas(areas_df: DataFrame) -> DataFrame:
    """Return the rows from ``parse_areas`` with missing or malformed geometry."""
    return areas_df.filter(F.col("problem").isNotNull()).select(
        "area_id", "zip", "plant", "geojson", "problem"
    )


def simplify_areas(
    areas_df: DataFrame, tolerance: float = SIMPLIFY_TOLERANCE
) -> DataFrame:
    """Simplify the usable geometries from ``parse_areas`` and report their point counts before and after."""
    outline = F.col("outline")
    return (
        areas_df.filter(F.col("problem").isNull())
        .withColumns(
            {
                "points_before": point_count(outline),
                "outline": simplify_multipolygon(outline, tolerance),
            }
        )
        .select(
            "zip",
            "plant",
            "outline",
            "points_before",
            point_count(outline).alias("points_after"),
        )
    )


def validate_areas(areas_df: DataFrame) -> DataFrame:
    """Validate the usable geometries from ``parse_areas``, recording any topology error in ``fault``."""
    usable_df = repartition_by_key(areas_df.filter(F.col("problem").isNull()), "zip")
    return usable_df.select(
        "zip", "plant", "outline", outline_fault(F.col("outline")).alias("fault")
    )


def invalid_areas(validated_df: DataFrame) -> DataFrame:
    """Return the invalid areas from ``validate_areas``, with the reason and location of each error."""
    return validated_df.filter(F.col("fault").isNotNull()).select(
        "zip", "plant", "fault.*"
    )


def build_levels_of_detail(
    validated_df: DataFrame, levels: Mapping[str, float] = TOLERANCE_BY_LEVEL
) -> DataFrame:
    """Simplify each area from ``validate_areas`` at each ``level``, preserving topology. Invalid areas are unchanged."""
    outline = F.col("outline")
    was_valid = F.col("fault").isNull()
    level_structs = [
        F.struct(
            F.lit(level).alias("level"),
            simplify_preserving_topology(outline, was_valid, tolerance).alias(
                "outline"
            ),
        )
        for level, tolerance in levels.items()
    ]
    annotated_df = validated_df.withColumns(
        {"was_valid": was_valid, "points_before": point_count(outline)}
    )
    return annotated_df.select(
        "zip", "plant", "was_valid", "points_before", F.inline(F.array(level_structs))
    ).select(
        "zip",
        "level",
        "plant",
        "was_valid",
        "outline",
        "points_before",
        point_count(outline).alias("points_after"),
    )
