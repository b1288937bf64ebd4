"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from episurv.jobs import coverage, dashboard, inputs, lineages, wastewater
from episurv.jobs.inputs import RawInputs
from episurv.operators.joins import broadcast_if_small, join_lookup_table
from episurv.plans import sequences
from episurv.plans.selection import Selection, Sites
from episurv.session import session_conf
from tests.helpers import (
    FOLDER_JOBS,
    NO_BROADCAST_CONF,
    get_query_plan,
    get_shuffle_keys,
    tuples,
    write_files,
    written_plans,
)

# A window spec lists its partition columns first, followed by its sort order and frame.
UNPARTITIONED_WINDOW_PATTERN = (
    r"windowspecdefinition\((specifiedwindowframe|[^,]* NULLS )"
)
JOBS_WITH_PYTHON = {
    "backtest_lineage_projections",
    "build_catchment_map",
    "ct_trend_band",
    "fit_lineage_growth",
    "fit_sgtf_latest_wave",
    "fit_sgtf_mixture",
    "fit_wastewater_advantage",
    "growth_captions",
    "project_sgtf_curve",
    "publish_dashboard_tables",
    "sgtf_confidence_band",
    "sgtf_estimates",
    "sgtf_weekly",
    "variant_share_intervals",
}


@pytest.fixture(scope="module")
def plans_of_large_inputs(spark, odd_dir, tmp_path_factory):
    """Return the result and write plans for each job, with broadcasting disabled to simulate large inputs."""
    plans = defaultdict(list)
    spark_context = spark.sparkContext

    def with_plan_capture(write_method):
        def capture_and_write(writer, *args, **kwargs):
            plans[spark_context.getLocalProperty("job")].append(
                writer._df._jdf.queryExecution().simpleString()
            )
            write_method(writer, *args, **kwargs)

        return capture_and_write

    def run_job(job):
        spark_context.setLocalProperty("job", job)
        output_args = (
            [str(tmp_path_factory.mktemp(job))] if job.startswith("merge_") else []
        )
        plans[job].append(
            FOLDER_JOBS[job](spark, odd_dir, *output_args)
            ._jdf.queryExecution()
            .simpleString()
        )

    with pytest.MonkeyPatch.context() as patch, session_conf(
        spark, NO_BROADCAST_CONF
    ), ThreadPoolExecutor(6) as pool:
        for module in (inputs, dashboard):
            patch.setattr(
                module,
                "broadcast_if_small",
                lambda df: broadcast_if_small(df, max_bytes=0),
            )
        for method_name in ("parquet", "csv", "text", "saveAsTable"):
            patch.setattr(
                DataFrameWriter,
                method_name,
                with_plan_capture(getattr(DataFrameWriter, method_name)),
            )
        list(pool.map(run_job, FOLDER_JOBS))
    assert plans.keys() == FOLDER_JOBS.keys()
    return {job: "\n".join(job_plans) for job, job_plans in plans.items()}


@pytest.mark.parametrize("job", FOLDER_JOBS)
def test_job_avoids_cross_joins_forced_broadcasts_and_unexpected_python_udfs(
    plans_of_large_inputs, job
):
    plan = plans_of_large_inputs[job]
    assert not re.search("Cartesian|Broadcast|BatchEvalPython", plan)
    assert bool(re.search("EvalPython|InPandas", plan)) == (job in JOBS_WITH_PYTHON)
    assert not re.search(UNPARTITIONED_WINDOW_PATTERN, plan)


def test_samples_are_shuffled_once_without_broadcast_joins(spark, generated_dir):
    with session_conf(spark, NO_BROADCAST_CONF):
        shuffle_keys = get_shuffle_keys(
            RawInputs(spark, generated_dir).samples.drop("days_past")
        )
    assert sorted(shuffle_keys) == [
        "listed_id",
        "listed_key",
        "sample_key",
        "sample_key",
    ]


def test_daily_zip_rows_are_exploded_after_last_shuffle_and_window(
    spark, generated_dir
):
    cases_df = RawInputs(spark, generated_dir).zip_cases
    assert get_shuffle_keys(cases_df) == [
        "region, ziptext",
        "region, ziptext, updatedate",
        "zip",
    ]
    assert not re.search(
        "Window|Sort|Exchange", get_query_plan(cases_df).split("Generate")[0]
    )


def test_daily_zip_rows_join_sequences_without_extra_shuffle(spark, generated_dir):
    shuffle_keys = get_shuffle_keys(
        coverage.zip_weekly_sampling_fraction(spark, generated_dir)
    )
    assert shuffle_keys.count("region, ziptext") == 2


def test_filters_are_pushed_down_and_wide_columns_are_pruned(spark, generated_dir):
    plan = get_query_plan(
        coverage.weekly_sampling_fraction(spark, generated_dir, Selection(region="A")),
        "formatted",
    )
    pushed_filters = " ".join(re.findall("PushedFilters: .*", plan))
    assert (
        "EqualTo(pathogen,covid)" in pushed_filters
        and "EqualTo(region,A)" in pushed_filters
    )
    assert not re.search("ReadSchema: .*(authors|geojson)", plan)


def test_region_filter_is_pushed_down_to_every_scan_with_region_column(
    spark, generated_dir
):
    plan = get_query_plan(
        wastewater.wastewater_vs_cases(spark, generated_dir, Sites("A", "n")),
        "formatted",
    )
    scan_filters = re.findall(r"(.*)\nReadSchema: .*region", plan)
    assert scan_filters and all(
        "EqualTo(region,A)" in pushed_filters for pushed_filters in scan_filters
    )


def test_accepted_records_are_filtered_out_before_authors_are_aggregated_or_shuffled(
    spark, generated_dir
):
    raw_inputs = RawInputs(spark, generated_dir)
    plan = get_query_plan(
        sequences.get_rejected_records(
            raw_inputs["sample_metadata"], raw_inputs.contested_samples
        )
    )
    after_filter, before_filter = plan.split("Filter", 1)
    assert "Aggregate" in after_filter and "authors" in before_filter
    assert not re.search("Aggregate|Exchange hashpartitioning", before_filter)


def test_exploded_rows_exclude_raw_file_and_line_columns(spark, odd_dir):
    passthrough_columns = re.findall(
        r"Generate .*, \[(.*)\], (?:true|false), ",
        get_query_plan(RawInputs(spark, odd_dir).state_cases),
    )
    assert len(passthrough_columns) == 2 and not re.search(
        "lines|fields|file_text", " ".join(passthrough_columns)
    )


def test_sample_age_reuses_sample_key_exchange(spark, odd_dir):
    summary_df = lineages.variant_summary(spark, odd_dir)
    summary_df.collect()
    assert re.search(r"ReusedExchange \[sample_key", get_query_plan(summary_df))


def test_wastewater_vs_cases_scans_assays_once(spark, generated_dir):
    with session_conf(spark, NO_BROADCAST_CONF):
        daily_df = wastewater.wastewater_vs_cases(spark, generated_dir)
        daily_df.collect()
    final_plan = get_query_plan(daily_df).split("== Initial Plan ==")[0]
    assert (
        len(re.findall(r"FileScan parquet \[[^]]*site#[^]]*pathogen#", final_plan)) == 1
    )


def test_lead_time_pairs_are_exploded_after_last_shuffle_or_broadcast(spark, odd_dir):
    after_explode = get_query_plan(
        wastewater.wastewater_lead_time(spark, odd_dir)
    ).split("Generate")[0]
    assert "covar_pop" in after_explode and not re.search(
        "Exchange|Join", after_explode
    )


def test_top_zips_limit_is_applied_before_shuffle(spark, odd_dir):
    assert re.search(
        "WindowGroupLimit .*Partial",
        get_query_plan(coverage.top_zips_by_recency(spark, odd_dir)),
    )


def test_wastewater_refresh_scans_site_files_once(spark, tmp_path):
    csv_by_pathogen = {
        "covid": "date,copies\n2024-01-02,5\n",
        "mpox": "date,site,copies\n2024-01-02,n,7\n",
    }
    files = {
        f"wastewater_assays/pathogen={pathogen}/region=A/site=n/1.csv": text
        for pathogen, text in csv_by_pathogen.items()
    }
    with written_plans() as plans:
        loads_df = wastewater.refresh_wastewater_from_files(
            spark, write_files(tmp_path, files)
        )
    assert "".join(plans).count("FileScan text") == 1
    assert tuples(loads_df, "pathogen", "copies") == [("covid", 5), ("mpox", 7)]


def test_skew_join_splits_hot_key_when_lookup_is_too_large_to_broadcast(spark):
    skewed_df = spark.range(30_000, numPartitions=8).selectExpr(
        "id", "string(if(id % 2 = 0, 0, id % 500)) AS key"
    )
    skew_join_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with session_conf(spark, NO_BROADCAST_CONF | skew_join_conf):
        joined_df = join_lookup_table(
            skewed_df, skewed_df.groupBy("key").agg(F.min("id").alias("first")), "key"
        )
        assert len(joined_df.collect()) == 30_000
        assert "skew=true" in get_query_plan(joined_df)
