"""Tests for dashboard filters, non-default settings and the CLI."""

import inspect
from datetime import date, datetime

import pyarrow.compute as pc
import pytest

from episurv import cli
from episurv.jobs import coverage, lineages
from episurv.plans.selection import Selection
from tests.helpers import query_as_tuples, tuples, write_inputs


@pytest.fixture(scope="module")
def small_county(spark, tmp_path_factory):
    reports = [
        {
            "region": "A",
            "pathogen": "covid",
            "ziptext": zipcode,
            "updatedate": datetime(2021, 5, day),
            "case_count": count,
        }
        for zipcode, day, count in [
            ("1", 1, 10),
            ("1", 2, 8),
            ("1", 4, 13),
            ("2", 4, 100),
        ]
    ]
    samples = [
        {
            "sample_id": f"SEQ-{i}",
            "collection_date": f"2021-5-{day}",
            "location": "Veloria/T/A",
            "zipcode": zipcode,
        }
        for i, (zipcode, day) in enumerate([("1", 2), ("1", 2), ("1", 3), (None, 3)])
    ]
    return write_inputs(
        tmp_path_factory.mktemp("county"), case_reports=reports, sample_metadata=samples
    )


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _master: spark)
    return lambda *args: cli.main(list(map(str, args)))


@pytest.mark.parametrize(
    ("selection", "condition"),
    [
        (
            Selection(region="Ashby", window_days=0),
            "region = 'Ashby' AND days_past <= 0",
        ),
        (
            Selection(provider="", sequencer="Core Lab"),
            "provider = '' AND sequencer = 'Core Lab'",
        ),
        (Selection(zipcodes="02139"), "zipcode = '02139'"),
        (
            Selection(zipcodes=("02139", "92037"), window_days=30),
            "zipcode IN ('02139', '92037') AND days_past <= 30",
        ),
    ],
)
def test_all_specified_filters_are_applied(spark, odd_dir, selection, condition):
    counts = tuples(
        lineages.lineage_counts(spark, odd_dir, selection),
        "region",
        "lineage",
        "sequences",
    )
    expected_sql = f"SELECT region, lineage, count(*) FROM classified_sequences WHERE {condition} GROUP BY ALL"
    assert counts == query_as_tuples(odd_dir, expected_sql) != []


def test_zip_filter_applies_to_both_cases_and_sequences(spark, small_county):
    selection = Selection(zipcodes=("1",))
    daily_df = coverage.seqs_per_case(spark, small_county, selection)
    assert [row[2:] for row in tuples(daily_df)] == [
        (10, 0, 0, 0),
        (10, 0, 2, 2),
        (10, 0, 1, 3),
        (15, 5, 0, 3),
    ]
    weekly_df = coverage.weekly_sampling_fraction(spark, small_county, selection)
    assert tuples(weekly_df) == [("A", date(2021, 5, 2), 5, 3, 0.6)]


def test_region_totals_match_seqs_per_case_with_same_filters(spark, small_county):
    for selection in (Selection(), Selection(region="A", zipcodes=("1", "7"))):
        region_totals_df = coverage.seqs_per_case_filtered(
            spark, small_county, selection
        ).filter("ziptext IS NULL")
        assert tuples(region_totals_df.drop("ziptext")) == tuples(
            coverage.seqs_per_case(spark, small_county, selection)
        )


def test_variant_summary_ignores_window_days(spark, small_county):
    summary_df = lineages.variant_summary(spark, small_county, Selection(window_days=0))
    assert tuples(summary_df) == [("A", "all", "Sequences", 4, 4)]


def test_other_count_equals_total_when_no_lineage_is_selected(spark, odd_dir):
    weekly_df = lineages.lineage_over_time(spark, odd_dir, lineage=None)
    expected_sql = "SELECT region, epiweek, 0, count(*), 0.0, 1 FROM classified_sequences GROUP BY ALL"
    assert tuples(weekly_df) == query_as_tuples(odd_dir, expected_sql)


def test_list_describes_every_job_and_live_table(command, capsys):
    command("list")
    listed_names = {
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if len(line.split()) > 3
    }
    assert (
        listed_names
        == {*cli.JOBS, *cli.LIVE_TABLES}
        >= {"refresh_surveillance_tables", "merge_sequences", "sequences"}
    )


def test_run_accepts_filters_settings_and_parameters(
    spark, command, small_county, tmp_path
):
    (tmp_path / "settings.yml").write_text(
        "core_lab: Main Lab\nfailed_calls: [Failed]\n"
    )
    common_args = [
        "--input",
        small_county,
        "--settings",
        tmp_path / "settings.yml",
        "--as-of",
        "2021-05-05",
    ]
    command(
        "run",
        "load_sequences_snapshot",
        *common_args,
        "--zip",
        "1",
        "--window-days",
        "0",
        "--save",
        tmp_path / "a",
    )
    assert tuples(
        spark.read.parquet(str(tmp_path / "a")), "sample_id", "sequencer"
    ) == [("SEQ-2", "Main Lab")]
    command(
        "run",
        "top_zips_by_recency",
        *common_args,
        "--set",
        "limit",
        "1",
        "--save",
        tmp_path / "b",
    )
    assert (
        tuples(spark.read.parquet(str(tmp_path / "b")), "ziptext", "fraction")
        == [("1", 0.2)] * 4
    )


def test_run_accepts_region_and_site_filters(spark, command, tmp_path):
    samples = [("A", "main", 1), ("A", "main", 2), ("A", "minor", 1), ("B", "minor", 1)]
    assays = [
        {"region": r, "site": s, "pathogen": "mpox", "sample_date": date(2022, 7, day)}
        for r, s, day in samples
    ]
    data_dir = write_inputs(tmp_path, wastewater_assays=assays)
    command(
        "run",
        "mpox_load",
        "--input",
        data_dir,
        "--region",
        "A",
        "--site",
        "minor",
        "--save",
        tmp_path / "out",
    )
    assert tuples(
        spark.read.parquet(f"{data_dir}/out"), "region", "site", "window_length"
    ) == [("A", "minor", 3)]


def test_run_rejects_options_unsupported_by_job(command, small_county):
    with pytest.raises(SystemExit, match="selection"):
        command("run", "mpox_cases", "--input", small_county, "--provider", "A")
    with pytest.raises(SystemExit, match="sites"):
        command("run", "seqs_per_case", "--input", small_county, "--site", "A")
    with pytest.raises(SystemExit, match="as-of"):
        command("run", "mpox_cases", "--input", small_county, "--as-of", "2022-01-01")


def test_missing_input_error_includes_table_name(command, tmp_path):
    with pytest.raises(SystemExit, match="no table case_reports"):
        command("run", "mpox_cases", "--input", tmp_path)
    with pytest.raises(SystemExit, match="no Parquet table case_reports"):
        command("stream", "case_increments", "--input", tmp_path, "--output", tmp_path)


def test_stream_supports_single_file_table(spark, command, generated_dir, tmp_path):
    command(
        "stream",
        "state_counts",
        "--input",
        generated_dir,
        "--output",
        tmp_path,
        "--state-partitions",
        2,
    )
    live_table = cli.LIVE_TABLES["state_counts"](spark, generated_dir, str(tmp_path))
    assert tuples(live_table.read()) == query_as_tuples(
        generated_dir, "FROM newest_state_counts"
    )
    assert sorted(
        partition_dir.name
        for partition_dir in tmp_path.glob("*/_stream/state/0/[0-9]*")
    ) == ["0", "1"]


def test_stream_processes_available_data_and_stops(
    spark, command, small_county, tmp_path
):
    command(
        "stream", "weekly_sample_counts", "--input", small_county, "--output", tmp_path
    )
    live_table = cli.LIVE_TABLES["weekly_sample_counts"](
        spark, small_county, str(tmp_path)
    )
    assert tuples(live_table.read()) == [("A", date(2021, 5, 2), 4, 3)]
