"""Tests for CSV export validation. All test data is synthetic and deliberately malformed."""

import pytest

from episurv.jobs import exports
from episurv.operators.guards import DataQualityError
from episurv.session import session_conf
from episurv.sources.csv_files import find_csv_errors
from tests.helpers import (
    NO_BROADCAST_CONF,
    get_query_plan,
    read_published,
    tuples,
    write_files,
)

CSV_LINES = [
    "name,People,day",
    '"Lab, ""North""\n,wing","1,200",2024-01-02',
    "Lab, South,7,2024-01-02",
    '3" pipe,ND,""',
    "",
    '"one\nfield"',
    "name,People,day",
    "x,many,2024-02-30",
    '5" pipe,6" pipe,1,',
]


@pytest.mark.parametrize("split_bytes", [40, 1 << 20])
def test_errors_report_file_and_line_regardless_of_split_size(
    spark, tmp_path, split_bytes
):
    files = {
        "1.csv": "\r\n".join(CSV_LINES),
        "2.csv": "day,unused,People,name\n,?,1,a\n,,1\n",
        "3.csv": CSV_LINES[0],
    }
    schema = "name string, people bigint, day date"
    header_mapping = {"people": "People"}
    with session_conf(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        errors_df = find_csv_errors(
            spark, write_files(tmp_path, files), schema, header_mapping, missing=["ND"]
        )
    assert [(path.rsplit("/")[-1], *rest) for path, *rest in tuples(errors_df)] == [
        ("1.csv", 2, 4, 4, "extra_fields", None, None),
        ("1.csv", 4, 7, 1, "missing_fields", None, None),
        ("1.csv", 5, 9, 3, "repeated_header", None, None),
        ("1.csv", 6, 10, 3, "unreadable", "day", "2024-02-30"),
        ("1.csv", 6, 10, 3, "unreadable", "people", "many"),
        ("1.csv", 7, 11, 4, "extra_fields", None, None),
        ("2.csv", 2, 3, 3, "missing_fields", None, None),
    ]


def test_validates_raw_records_without_shuffle_or_json_conversion(spark, tmp_path):
    csv_dir = write_files(
        tmp_path, {"one.csv": "name,,people\na,,1\nname,people,\nname,,people\n"}
    )
    with session_conf(spark, NO_BROADCAST_CONF):
        errors_df = find_csv_errors(spark, csv_dir, "name string, people bigint")
        plan = get_query_plan(errors_df)
    assert "hashpartitioning" not in plan and "json" not in plan.lower()
    assert tuples(errors_df, "record_no", "problem") == [(3, "repeated_header")]


def test_strict_check_accepts_valid_export_and_publishes_errors_before_raising(
    spark, tmp_path
):
    valid_csv = "taxon,lineage\nSEQ-1,A.1\n"
    output_dir = str(tmp_path / "out")
    csv_dir = write_files(
        tmp_path, {"sound.csv": valid_csv, "shifted.csv": valid_csv + "SEQ,2,A.1\n"}
    )
    assert exports.check_csv_export(
        spark, f"{csv_dir}/sound.csv", output_dir, "lineage_calls", strict=True
    ).isEmpty()
    with pytest.raises(DataQualityError, match="shifted.csv has faulty records"):
        exports.check_csv_export(
            spark, f"{csv_dir}/shifted.csv", output_dir, "lineage_calls", strict=True
        )
    errors_df = read_published(spark, output_dir, "lineage_calls_faults", "faults")
    assert tuples(errors_df, "first_line", "problem") == [(3, "extra_fields")]
