"""Read JSON exports of map layers: documents that contain an array of features.

Map servers paginate layer exports, which produces many small documents. By default the input has one document per
line, and each is parsed whole. With ``multi_line``, documents may have any formatting and size: a file is split across
tasks, and no task holds more than a few megabytes of it, or a single feature, in memory.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episurv.functions.dates import day_of_epoch_millis
from episurv.operators.reshape import quote_column_name
from episurv.sources.feature_syntax import FEATURE_SYNTAX
from episurv.sources.split_records import read_records

CASE_ATTRIBUTES = """
    object_id bigint, region string, pathogen string, ziptext string, case_count double, updatedate bigint"""
AREA_PROPERTIES = {
    "area_id": "bigint",
    "zip": "string",
    "total_population": "string",
    "plant": "string",
}


def _read_features(
    spark: SparkSession, path: str, feature_schema: str, multi_line: bool
) -> DataFrame:
    """Return one row per feature with its fields and a ``place`` index that increases within its document."""
    if multi_line:
        feature = F.from_json("record", feature_schema, {"mode": "FAILFAST"})
        records = read_records(spark, path, FEATURE_SYNTAX)
        return records.select(
            F.col("record_no").alias("place"), F.inline_outer(F.array(feature))
        )
    pages = spark.read.json(
        path, f"features array<struct<{feature_schema}>>", mode="FAILFAST"
    )
    return pages.select(F.posexplode("features").alias("place", "feature")).select(
        "place", "feature.*"
    )


def read_case_layers(
    spark: SparkSession, path: str, *, multi_line: bool = False
) -> DataFrame:
    """Read one case report per ``object_id``, truncating ``updatedate`` to the day and deduplicating across pages."""
    reports = _read_features(
        spark, path, f"attributes struct<{CASE_ATTRIBUTES}>", multi_line
    ).select("attributes.*")
    return reports.withColumn(
        "updatedate", day_of_epoch_millis(F.col("updatedate"))
    ).distinct()


def read_area_collections(
    spark: SparkSession,
    path: str,
    *,
    multi_line: bool = False,
    titles: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read GeoJSON feature collections as a ``zip_areas`` table of each feature's properties and geometry string.

    ``titles`` maps a column name to its property name where they differ. A missing ``area_id`` defaults to the
    feature's position, so that later features in a collection take precedence.
    """
    property_names = {
        name: quote_column_name((titles or {}).get(name, name))
        for name in AREA_PROPERTIES
    }
    properties_schema = ", ".join(
        f"{property_names[name]} {data_type}"
        for name, data_type in AREA_PROPERTIES.items()
    )
    features = _read_features(
        spark,
        path,
        f"properties struct<{properties_schema}>, geometry string",
        multi_line,
    )
    columns = [
        F.col(f"properties.{property_name}").alias(name)
        for name, property_name in property_names.items()
    ]
    areas = features.select("place", *columns, F.col("geometry").alias("geojson"))
    return areas.withColumn("area_id", F.ifnull("area_id", "place")).drop("place")
