"""Tests for sequencing page requests and data skipping on the clustered tables they read."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from episurv.jobs import coverage, ingest, lineages
from episurv.jobs.dashboard import sequencing_page_requests
from episurv.operators.guards import DataQualityError
from episurv.plans.selection import Selection
from episurv.session import session_conf
from episurv.settings import Settings
from episurv.sources import clustered
from episurv.sources.clustered import (
    ReadFilter,
    read_clustered,
    read_for_requests,
    write_clustered,
)
from episurv.sources.curated import get_latest_refresh, read_curated
from tests.helpers import assert_same_rows, get_query_plan, tuples, written_plans

SCHEMA = "id bigint, region string, days_past int"
REQUESTS = {
    "all": Selection("Ashby"),
    "labs": Selection("Ashby", 183, "Public Lab", "Core Lab"),
    "places": Selection("Ashby", 40, zipcodes=("02139", "92037", "92037")),
    "elsewhere": Selection("Río d'Or", zipcodes="92038"),
    "state": Selection("Upland", 7),
    "unknown": Selection("Nowhere"),
}


@pytest.fixture(scope="module")
def stored(spark, odd_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("refreshed"))
    ingest.refresh_surveillance_tables(spark, odd_dir, output_dir)
    return Settings(refreshed_dir=output_dir)


@pytest.fixture(scope="module")
def answers(spark, odd_dir, stored):
    return spark.createDataFrame(
        sequencing_page_requests(
            spark, odd_dir, requests=REQUESTS, settings=stored
        ).toArrow()
    )


@pytest.fixture(scope="module")
def large_table(spark, tmp_path_factory):
    """Write a clustered table of 1,000 days and 100 regions, skewed so that region 0 has a third of the rows."""
    path = str(tmp_path_factory.mktemp("clustered") / "the table")
    region_expr = "string(if(id % 3 = 0, 0, id % 100)) AS region"
    days_past_expr = "int(pmod(hash(id), 1000) - 2) AS days_past"
    df = spark.range(600_000).selectExpr("id", region_expr, days_past_expr)
    with session_conf(
        spark,
        {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"},
    ):
        write_clustered(
            df.union(spark.createDataFrame([(-1, None, 1), (-2, "7", None)], SCHEMA)),
            path,
        )
    return path


def count_scanned_rows(df):
    """Execute the query and return the number of rows its scan outputs after data skipping."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def count_input_file_rows(df, path_filter=""):
    return sum(
        pq.read_metadata(file).num_rows
        for file in df.inputFiles()
        if path_filter in file
    )


@pytest.mark.parametrize("name", ["all", "labs", "places", "elsewhere"])
def test_each_panel_matches_standalone_job_with_same_filters(
    spark, odd_dir, stored, answers, name
):
    def assert_panel(
        panel,
        job,
        label,
        sequences="sequences",
        week="null",
        ratio="null",
        where="true",
        **overrides,
    ):
        job_df = job(
            spark,
            odd_dir,
            selection=replace(REQUESTS[name], **overrides),
            settings=stored,
        ).filter(where)
        expected_df = job_df.selectExpr(
            "region", label, f"date({week})", sequences, f"double({ratio})"
        )
        actual_df = answers.filter(
            (F.col("request") == name) & (F.col("panel") == panel)
        ).drop("request", "panel")
        assert_same_rows(actual_df, expected_df.toDF(*actual_df.columns))

    assert (
        answers.filter(F.col("request") == name).select("panel").distinct().count() >= 5
    )
    assert_panel("lineage_counts", lineages.lineage_counts, "lineage")
    assert_panel(
        "variant_over_time",
        lineages.variant_over_time,
        "family",
        week="epiweek",
        ratio="share",
    )
    weekly_columns = {
        "sequences": "new_sequences",
        "week": "epiweek",
        "ratio": "fraction",
    }
    assert_panel(
        "weekly_sampling_fraction",
        coverage.weekly_sampling_fraction,
        "''",
        **weekly_columns,
    )
    assert_panel(
        "zip_summary", coverage.zip_summary, "ziptext", ratio="fraction", zipcodes=()
    )
    assert_panel(
        "providers", lineages.facet_counts, "facet_value", where="facet = 'provider'"
    )
    assert_panel(
        "sequencers", lineages.facet_counts, "facet_value", where="facet = 'sequencer'"
    )


def test_lineage_counts_and_facets_share_one_sequences_scan(spark, odd_dir, stored):
    plan = get_query_plan(
        sequencing_page_requests(spark, odd_dir, requests=REQUESTS, settings=stored),
        "formatted",
    )
    assert (
        sum(
            line.startswith("ReadSchema") and "zipcode:" in line
            for line in plan.splitlines()
        )
        == 4
    )


def test_single_duplicate_and_batched_requests_return_same_result(
    spark, odd_dir, stored, answers, monkeypatch
):
    expected_df = answers.filter("request = 'places'").drop("request")
    single_result_df = sequencing_page_requests(
        spark, odd_dir, selection=REQUESTS["places"], settings=stored
    )
    assert_same_rows(single_result_df.drop("request"), expected_df)
    assert answers.filter("request IN ('state', 'unknown')").isEmpty()

    monkeypatch.setattr(clustered, "MAX_NAMED_REGIONS", 0)
    duplicate_requests = [(["92037", "02139"], 40, "Ashby")] * 2
    requests_df = spark.createDataFrame(
        duplicate_requests, "zipcodes array<string>, window_days bigint, region string"
    )
    assert_same_rows(
        sequencing_page_requests(
            spark, odd_dir, requests=requests_df, settings=stored
        ).drop("request"),
        expected_df,
    )


@pytest.mark.parametrize(
    ("rows", "finding"),
    [
        ("VALUES (string(null)) AS asked(region)", "needs a region"),
        ("VALUES ('A', 7) AS asked(region, window)", "no filter"),
        (
            "VALUES ('A', 'x', 7), ('A', 'x', 8) AS asked(region, request, window_days)",
            "repeated keys",
        ),
    ],
)
def test_invalid_requests_raise_data_quality_error(
    spark, odd_dir, stored, rows, finding
):
    with pytest.raises(DataQualityError, match=finding):
        sequencing_page_requests(
            spark, odd_dir, requests=spark.sql(rows), settings=stored
        )


def test_30_day_request_for_largest_region_reads_under_10_percent_of_rows(
    spark, generated_dir, tmp_path
):
    ingest.refresh_surveillance_tables(spark, generated_dir, str(tmp_path))
    job_kwargs = {
        "selection": Selection("Marrowgate", 30),
        "settings": Settings(refreshed_dir=str(tmp_path)),
    }
    for job in (sequencing_page_requests, coverage.weekly_sampling_fraction):
        result_df = job(spark, generated_dir, **job_kwargs)
        assert {
            Path(file).name for file in result_df.inputFiles() if generated_dir in file
        } <= {"lookup_lines.parquet"}
        assert (
            "LessThanOrEqual(days_past,30)" in get_query_plan(result_df, "formatted")
            and not result_df.isEmpty()
        )
        for table in ("sequences", "cases"):
            full_df = read_curated(
                spark, get_latest_refresh(spark, str(tmp_path)), table
            )
            assert (
                0
                < count_input_file_rows(result_df, f"/{table}/")
                < full_df.count() / 10
            )


@pytest.mark.parametrize(
    ("scope", "condition", "share_read"),
    [
        (ReadFilter(["0"], 30), "region = '0' AND days_past <= 30", 0.03),
        (ReadFilter(["7"]), "region = '7'", 0.07),
        (ReadFilter(["7", "70"], 8), "region IN ('7', '70') AND days_past <= 8", 0.03),
        (ReadFilter(None, 183), "days_past <= 183", 0.2),
        (ReadFilter(None, -1), "days_past <= -1", 0.02),
        (ReadFilter(), "true", 1),
    ],
)
def test_read_filter_returns_matching_rows_and_skips_most_others(
    spark, large_table, scope, condition, share_read
):
    # Range boundaries are sampled, so the thresholds allow for a region that spans a boundary in every age band.
    filtered_df = read_clustered(spark, large_table, SCHEMA, scope)
    full_df = spark.read.parquet(large_table)
    checksum_aggs = [F.count("*"), F.sum(F.hash(*filtered_df.columns))]
    assert (
        filtered_df.agg(*checksum_aggs).first()
        == full_df.filter(condition).agg(*checksum_aggs).first()
    )
    assert 0 < count_scanned_rows(filtered_df) <= share_read * 600_002
    assert (
        scope.regions is None
        or len(filtered_df.inputFiles()) <= 10 < len(full_df.inputFiles()) / 3
    )


@pytest.mark.parametrize("regions", [3, 100])
def test_unbounded_request_does_not_widen_scan_for_other_regions(
    spark, large_table, regions
):
    requests = [
        *((str(region), 7) for region in range(regions)),
        ("7", 30),
        ("7", None),
        ("absent", None),
    ]
    df = read_for_requests(
        large_table,
        SCHEMA,
        spark.createDataFrame(requests, "region string, window_days int"),
    )
    condition = f"region = '7' OR (int(region) < {regions} AND days_past <= 7)"
    assert tuples(df.filter(condition), "id") == tuples(
        spark.read.parquet(large_table).filter(condition), "id"
    )
    assert count_input_file_rows(df) < 0.35 * 600_002
    assert (
        regions > clustered.MAX_NAMED_REGIONS or count_scanned_rows(df) < 0.1 * 600_002
    )


def test_empty_requests_read_no_files(spark, large_table):
    df = read_for_requests(
        large_table, SCHEMA, spark.createDataFrame([], "region string, window_days int")
    )
    assert (df.inputFiles(), tuples(df)) == ([], [])


def test_read_filter_without_matches_reads_no_files(spark, large_table):
    for read_filter in (
        ReadFilter([]),
        ReadFilter(["beyond all"]),
        ReadFilter(["7 and a half"]),
        ReadFilter(["7"], -3),
    ):
        df = read_clustered(spark, large_table, SCHEMA, read_filter)
        assert (df.inputFiles(), tuples(df)) == ([], [])


def test_range_partition_sampling_does_not_recompute_joins(spark, tmp_path):
    df = (
        spark.range(100)
        .join(spark.range(50), "id")
        .selectExpr("id", "'A' AS region", "int(id) AS days_past")
    )
    with written_plans() as plans:
        write_clustered(df, f"{tmp_path}/table")
    (range_partition_plan,) = (plan for plan in plans if "rangepartitioning" in plan)
    assert "Join" not in range_partition_plan
    assert tuples(
        read_clustered(spark, f"{tmp_path}/table", SCHEMA, ReadFilter(["A"]))
    ) == tuples(df)


def test_skewed_day_is_spread_across_all_write_tasks(spark, tmp_path):
    with session_conf(
        spark,
        {"spark.sql.shuffle.partitions": "8", "spark.sql.adaptive.enabled": "false"},
    ):
        write_clustered(
            spark.range(8000).selectExpr("id", "'A' AS region", "0 AS days_past"),
            f"{tmp_path}/table",
        )
    assert (
        len(
            read_clustered(
                spark, f"{tmp_path}/table", SCHEMA, ReadFilter(["A"], 0)
            ).inputFiles()
        )
        == 8
    )
