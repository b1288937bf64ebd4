"""Jobs that read a single input file of any size in parallel across tasks."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from episurv.jobs.steps import report
from episurv.operators.guards import DataQualityError
from episurv.plans import catchment_map
from episurv.sources.csv_files import read_csv_by_header, find_csv_errors
from episurv.sources.map_layers import read_area_collections
from episurv.sources.publication import Publication
from episurv.sources.schemas import METADATA_EXPORT_SCHEMA, RAW_TABLE_SCHEMAS
from episurv.sources.tables import optional_columns
from episurv.workspace import materialize


def load_metadata_export(
    spark: SparkSession, input_file: str, titles: Mapping[str, str] | None = None
) -> DataFrame:
    """Load a sample metadata CSV export as typed records, each with its ``record_no`` and ``first_line``.

    No records are filtered out, so an issue can be traced to its source line even though author lists span lines.
    The header is line 1. Columns are matched by name, or by the header names in ``titles``; others are ignored.
    The file is validated eagerly and may be reread when the result is evaluated, so it must not change until then.
    """
    return read_csv_by_header(
        spark, input_file, METADATA_EXPORT_SCHEMA, titles, placed=True, single_use=True
    ).drop("file_no")


def check_csv_export(
    spark: SparkSession,
    input_file: str,
    output_dir: str | None = None,
    table: str = "sample_metadata",
    titles: Mapping[str, str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate a raw table's CSV export and publish a report of malformed records by file and line.

    An unquoted comma shifts later values into the wrong columns, concatenated exports repeat their header, and a value
    that cannot be cast to its type becomes null. None of these fail a load, so validate each delivery before a refresh.
    With ``strict``, any malformed record raises ``DataQualityError`` after the report is published.
    """
    schema = RAW_TABLE_SCHEMAS[table]
    errors_df = find_csv_errors(
        spark,
        input_file,
        schema,
        titles,
        optional=optional_columns(schema),
        single_use=True,
    )
    with Publication(spark, output_dir, f"{table}_faults").new_version() as version:
        report_df = version.write("faults", errors_df)
    if strict and not report_df.isEmpty():
        raise DataQualityError(
            f"{input_file} has faulty records; see {version.path('faults')}"
        )
    return report_df


def publish_valid_outlines(
    spark: SparkSession,
    input_file: str,
    output_dir: str | None = None,
    levels: Mapping[str, float] = catchment_map.TOLERANCE_BY_LEVEL,
    titles: Mapping[str, str] | None = None,
) -> DataFrame:
    """Rebuild the ZIP area map from a GeoJSON file, preserving polygon validity at each level of detail.

    Features have ``zip`` and ``plant`` properties, unless ``titles`` maps them to other names. ``levels`` gives each
    level's simplification tolerance in degrees. Areas that are already invalid are published unchanged and reported
    with the error location. Areas that are not polygons are reported but not published. A file that is truncated or is
    not a feature collection is rejected, leaving the existing map unchanged.
    """
    features = read_area_collections(spark, input_file, multi_line=True, titles=titles)
    areas = materialize(catchment_map.parse_areas(features))
    validated_areas = materialize(catchment_map.validate_areas(areas))
    with Publication(spark, output_dir, "valid_outlines").new_version() as version:
        report(
            version,
            "unusable_areas",
            catchment_map.unusable_areas(areas),
            "ZIP areas cannot be drawn",
        )
        report(
            version,
            "invalid_areas",
            catchment_map.invalid_areas(validated_areas),
            "ZIP areas are invalid",
        )
        return version.write(
            "outlines", catchment_map.build_levels_of_detail(validated_areas, levels)
        )
