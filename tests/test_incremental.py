"""Test that merges and streaming tables match a full rebuild, regardless of input batching or interruptions."""

import re
from datetime import date, datetime

import pytest

from episurv import streaming
from episurv.jobs import merge
from episurv.jobs.sql import prepend_definitions
from episurv.operators.guards import DataQualityError
from episurv.session import session_conf
from episurv.sources import publication, store
from tests.helpers import (
    NO_BROADCAST_CONF,
    SimulatedFailure,
    assert_same_rows,
    interrupt,
    append_raw_file,
    run_sql,
    tuples,
    write_inputs,
    written_plans,
)

CUTOFF = datetime(2023, 7, 1)
MERGE_CASES = [
    (
        merge.merge_sequences,
        merge.stored_sequences,
        "SELECT * EXCLUDE (days_past) FROM build_sequences",
    ),
    (merge.merge_zip_cases, merge.stored_zip_cases, "FROM build_zip_cases"),
]
LIVE_TABLES = [
    (streaming.LiveSequences, ["sample_metadata", "lineage_calls"], "live_sequences"),
    (streaming.LiveWeeklySampleCounts, ["sample_metadata"], "weekly_sample_counts"),
    (streaming.LiveCaseIncrements, ["case_reports"], "zip_case_increments"),
    (streaming.LiveWastewaterLoad, ["wastewater_assays"], "wastewater_load"),
    (streaming.LiveStateCounts, ["state_case_files"], "newest_state_counts"),
    (streaming.LiveLineageSightings, ["wastewater_lineages"], "lineage_sightings"),
]


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with session_conf(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def large_commits(monkeypatch):
    """Lower the bulk commit threshold so that a few rows reach it, and capture the query plans of all writes."""
    monkeypatch.setattr(store, "BULK_ROWS_PER_BUCKET", 1)
    with written_plans() as plans:
        yield plans


def sample(record_id, sample_id, day="2024-01-02", **fields):
    return {
        "record_id": record_id,
        "sample_id": sample_id,
        "collection_date": day,
        "location": "Veloria/T/A",
        **fields,
    }


@pytest.mark.parametrize(
    ("job", "stored", "rebuilt"), MERGE_CASES, ids=["sequences", "zip_cases"]
)
def test_merges_are_atomic_and_idempotent(
    spark, odd_dir, tmp_path, monkeypatch, job, stored, rebuilt
):
    output_dir = str(tmp_path)
    job(spark, odd_dir, output_dir, received_before=CUTOFF)
    initial = stored(spark, output_dir).toArrow()
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(publication, "create_empty_file", interrupt)
        job(spark, odd_dir, output_dir, received_since=CUTOFF)
    assert_same_rows(stored(spark, output_dir), initial)

    assert ("updated",) in tuples(
        job(spark, odd_dir, output_dir, received_since=CUTOFF), "action"
    )
    assert set(
        tuples(job(spark, odd_dir, output_dir, received_since=CUTOFF), "action")
    ) <= {("unchanged",)}
    assert_same_rows(
        stored(spark, output_dir), run_sql(odd_dir, prepend_definitions(rebuilt))
    )


def test_bulk_merge_shuffles_samples_once(spark, odd_dir, tmp_path, large_commits):
    job, read_stored, rebuild_sql = MERGE_CASES[0]
    job(spark, odd_dir, str(tmp_path), received_before=CUTOFF)
    assert "".join(large_commits).count("Exchange hashpartitioning(sample_key") == 1
    job(spark, odd_dir, str(tmp_path), received_since=CUTOFF)
    assert not any(
        "hashpartitioning(key_bucket" in plan or "Sort [key_bucket" in plan
        for plan in large_commits
    )
    assert_same_rows(
        read_stored(spark, str(tmp_path)),
        run_sql(odd_dir, prepend_definitions(rebuild_sql)),
    )


def test_merge_reports_action_per_sample(spark, tmp_path):
    first_batch_dir = write_inputs(
        tmp_path / "first",
        sample_metadata=[sample(10 + n, f"SEQ-{n}") for n in (1, 2, 3, 4)],
        lineage_calls=[{"call_id": 1, "taxon": "SEQ-5", "lineage": "EARLY"}],
    )
    second_batch_dir = write_inputs(
        tmp_path / "second",
        sample_metadata=[
            sample(1, "SEQ-1", "Unknown"),
            sample(20, "SEQ-4-R2"),
            sample(21, "SEQ-5"),
        ],
        lineage_calls=[
            {"call_id": n, "taxon": f"SEQ-{n}", "lineage": name}
            for n, name in ((2, "LATE"), (3, "None"))
        ],
    )
    merge.merge_sequences(spark, first_batch_dir, str(tmp_path))
    assert tuples(
        merge.merge_sequences(spark, second_batch_dir, str(tmp_path)),
        "sample_id",
        "action",
        "lineage",
    ) == [
        ("SEQ-1", "unchanged", None),
        ("SEQ-2", "updated", "LATE"),
        ("SEQ-3", "deleted", None),
        ("SEQ-4", "deleted", None),
        ("SEQ-4-R2", "inserted", None),
        ("SEQ-5", "inserted", "EARLY"),
    ]


def test_late_report_recomputes_subsequent_days(spark, tmp_path):
    def write_reports(name, counts):
        series_key = {"region": "A", "pathogen": "covid", "ziptext": "1"}
        rows = [
            {
                **series_key,
                "object_id": day,
                "updatedate": datetime(2021, 6, day),
                "case_count": count,
            }
            for day, count in counts.items()
        ]
        return write_inputs(tmp_path / name, case_reports=rows)

    merge.merge_zip_cases(
        spark, write_reports("first", {1: 5, 3: 8, 4: 9}), str(tmp_path)
    )
    changes_df = merge.merge_zip_cases(
        spark, write_reports("late", {2: 10}), str(tmp_path)
    )
    assert tuples(changes_df.drop("region", "ziptext")) == [
        (date(2021, 6, 2), "inserted", 5, 10, None),
        (date(2021, 6, 3), "updated", 0, 10, 8),
        (date(2021, 6, 4), "updated", 1, 11, 9),
    ]


def test_recomputed_days_are_compared_and_written_without_shuffle(
    spark, odd_dir, tmp_path, large_commits
):
    job, read_stored, rebuild_sql = MERGE_CASES[1]
    job(spark, odd_dir, str(tmp_path), received_before=CUTOFF)
    job(spark, odd_dir, str(tmp_path), received_since=CUTOFF)
    recompute_plans = "".join(plan for plan in large_commits if "Generate" in plan)
    assert recompute_plans and not re.search(
        r"hashpartitioning\([^)]*updatedate", recompute_plans
    )
    assert "hashpartitioning(key_bucket" not in "".join(large_commits)
    assert_same_rows(
        read_stored(spark, str(tmp_path)),
        run_sql(odd_dir, prepend_definitions(rebuild_sql)),
    )


def test_time_range_filter_rejects_null_received_at(spark, tmp_path):
    report = {
        "region": "A",
        "pathogen": "covid",
        "ziptext": "1",
        "updatedate": CUTOFF,
        "received_at": None,
    }
    data_dir = write_inputs(tmp_path, case_reports=[report])
    for time_range in ({"received_since": CUTOFF}, {"received_before": CUTOFF}):
        with pytest.raises(
            DataQualityError, match="case_reports has rows without received_at"
        ):
            merge.merge_zip_cases(spark, data_dir, data_dir, **time_range)
    assert tuples(merge.merge_zip_cases(spark, data_dir, data_dir), "action") == [
        ("inserted",)
    ]


def test_streamed_samples_are_not_reshuffled_after_stateful_operator(
    spark, tmp_path, large_commits
):
    excluded = [{"list_name": "excluded", "sample_id": "SEQ-0"}]
    metadata = [sample(n, f"SEQ-{n}") for n in range(10)]
    landing_dir = write_inputs(
        tmp_path / "landing", sample_metadata=metadata, sample_lists=excluded
    )
    with session_conf(spark, NO_BROADCAST_CONF):
        sequences_df = streaming.LiveSequences(
            spark, landing_dir, str(tmp_path)
        ).catch_up()
    assert tuples(sequences_df, "sample_id") == [(f"SEQ-{n}",) for n in range(1, 10)]
    plans = "".join(large_commits)
    assert "listed_id" in plans
    assert (
        "hashpartitioning(sample_key" not in plans
        and "hashpartitioning(key_bucket" not in plans
    )


def test_latest_lineage_call_deletes_or_restores_sample(spark, tmp_path):
    landing_dir = write_inputs(
        tmp_path / "landing", sample_metadata=[sample(1, "SEQ-1")]
    )
    live_table = streaming.LiveSequences(spark, landing_dir, str(tmp_path))
    assert tuples(live_table.catch_up(), "lineage") == [(None,)]
    for call_id, lineage, expected in [
        (5, "Unassigned", []),
        (4, "OLDER", []),
        (6, "NEWER", [("NEWER",)]),
    ]:
        append_raw_file(
            landing_dir,
            "lineage_calls",
            [{"call_id": call_id, "taxon": "run|SEQ-1", "lineage": lineage}],
        )
        assert tuples(live_table.catch_up(), "lineage") == expected


def test_large_batch_is_filtered_and_compared_with_counted_samples_once(
    spark, tmp_path, large_commits
):
    landing_dir = write_inputs(
        tmp_path / "landing", sample_metadata=[sample(n, f"SEQ-{n}") for n in range(20)]
    )
    live_table = streaming.LiveWeeklySampleCounts(spark, landing_dir, str(tmp_path))
    live_table.catch_up()
    append_raw_file(
        landing_dir,
        "sample_metadata",
        [sample(100 + n, f"SEQ-{n}", "2024-01-09") for n in range(15, 30)],
    )
    large_commits.clear()
    assert tuples(live_table.catch_up()) == [
        ("A", date(2023, 12, 31), 15, 0),
        ("A", date(2024, 1, 7), 15, 0),
    ]
    assert sum("listed_id" in plan for plan in large_commits) == 1
    assert "hashpartitioning(key_bucket" not in "".join(large_commits)


def test_rejected_resubmission_removes_weekly_count(spark, tmp_path):
    landing_dir = write_inputs(
        tmp_path / "landing", sample_metadata=[sample(1, "SEQ-1", zipcode="02139")]
    )
    live_table = streaming.LiveWeeklySampleCounts(spark, landing_dir, str(tmp_path))
    assert tuples(live_table.catch_up()) == [("A", date(2023, 12, 31), 1, 1)]
    append_raw_file(
        landing_dir, "sample_metadata", [sample(2, "SEQ-1", host="Environment")]
    )
    assert live_table.catch_up().collect() == []


@pytest.mark.parametrize(
    "preset", ["HDFSBackedStateStoreProvider", "RocksDBStateStoreProvider"]
)
def test_uses_rocksdb_state_store_regardless_of_session_conf(spark, tmp_path, preset):
    conf_key = "spark.sql.streaming.stateStore.providerClass"
    provider = f"org.apache.spark.sql.execution.streaming.state.{preset}"
    landing_dir = write_inputs(
        tmp_path / "landing", sample_metadata=[sample(1, "SEQ-1")]
    )
    with session_conf(spark, {conf_key: provider}):
        streaming.LiveSequences(spark, landing_dir, str(tmp_path)).catch_up()
        assert spark.conf.get(conf_key) == provider
    assert "RocksDB" in next(tmp_path.glob("*/_stream/offsets/0")).read_text()
