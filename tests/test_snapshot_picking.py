"""Tests that state snapshots are selected by file name and that only the selected files are read."""

import re
import struct

import pytest

from episurv.jobs import ingest
from episurv.jobs.inputs import RawInputs
from episurv.jobs.sql import get_equivalent_sql
from episurv.plans import state_cases
from tests.helpers import (
    assert_same_rows,
    get_query_plan,
    read_published,
    run_sql,
    tuples,
    write_files,
)


def corrupt_checksum(path):
    """Write an invalid CRC checksum for the file so that Hadoop fails when reading it."""
    path.with_name(f".{path.name}.crc").write_bytes(
        b"crc\0" + struct.pack(">ii", 512, 0)
    )


def test_reads_only_selected_snapshot_files(spark, tmp_path):
    selected_files = [
        "north+1 [a]/daily_cases_20240120.csv",
        "south/daily_cases_20240112.csv",
    ]
    skipped_files = [
        f"north+1 [a]/daily_cases_{suffix}"
        for suffix in ("20240112.csv", "20240122.csv", "20240121.csv.tmp")
    ]
    skipped_files.append("stale/daily_cases_20240111.csv")
    file_contents = {
        name: f"code,people,name,10-01-2024\n1,900,{name[:5]},3\n"
        for name in selected_files + skipped_files
    }
    write_files(tmp_path / "state_case_files", file_contents)
    for name in skipped_files:
        corrupt_checksum(tmp_path / "state_case_files" / name)

    data_dir = str(tmp_path)
    cases_df = ingest.build_state_cases(spark, data_dir, data_dir)
    assert tuples(cases_df, "region", "days_past") == [("north", 10), ("south", 2)]
    assert tuples(read_published(spark, data_dir, "state_cases", "stale_feeds")) == [
        ("stale",)
    ]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        ingest.state_case_revisions(spark, data_dir).collect()


def test_selected_file_names_are_pushed_down_to_parquet_scan(spark, odd_dir):
    (pushed_filters,) = re.findall(
        "PushedFilters: .*",
        get_query_plan(RawInputs(spark, odd_dir).state_cases, "formatted"),
    )
    assert (
        "In(file_name" in pushed_filters
        and "b/daily_cases_20240121.csv" in pushed_filters
    )
    assert "b/daily_cases_20240115.csv" not in pushed_filters


def test_falls_back_to_suffix_filter_and_join_above_max_listed_names(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(state_cases, "MAX_LISTED_NAMES", 2)
    cases_df = RawInputs(spark, odd_dir).state_cases
    scan_filters = re.findall(
        "PushedFilters: .*", get_query_plan(cases_df, "formatted")
    )
    assert [
        pushed_filters.count("StringEndsWith") for pushed_filters in scan_filters
    ] == [10, 10]
    assert_same_rows(
        cases_df, run_sql(odd_dir, get_equivalent_sql("build_state_cases"))
    )
