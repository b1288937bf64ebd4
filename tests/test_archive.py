"""Test that the bucketed archive matches a full rebuild for any delivery sequence and never shuffles samples."""

import re

import pytest

from episurv.jobs import archive
from episurv.jobs.inputs import RawInputs
from episurv.jobs.sql import get_equivalent_sql
from episurv.session import session_conf
from episurv.settings import Settings
from episurv.sources import publication
from tests.helpers import (
    NO_BROADCAST_CONF,
    SimulatedFailure,
    assert_same_rows,
    interrupt,
    append_raw_file,
    get_query_plan,
    run_sql,
    get_shuffle_keys,
    tuples,
    write_inputs,
)

ID_COLUMNS = {"sample_metadata": "record_id", "lineage_calls": "call_id"}
SAMPLE = {
    "sample_id": "SEQ-1",
    "collection_date": "2024-01-02",
    "location": "Veloria/T/A",
    "originating_lab": "Lab",
}


@pytest.fixture(scope="module")
def archive_dir(spark, odd_dir, tmp_path_factory):
    """Archive three overlapping, out-of-order deliveries. The later ones request bucket counts that are ignored."""
    base_dir = tmp_path_factory.mktemp("deliveries")
    for batch_id in range(3):
        for table, id_column in ID_COLUMNS.items():
            append_raw_file(
                base_dir / str(batch_id),
                table,
                run_sql(
                    odd_dir,
                    f"FROM {table} WHERE hash({id_column}) % 4 IN ({batch_id}, 3)",
                ),
            )
        archive.archive_delivery(
            spark,
            f"{base_dir}/{batch_id}",
            f"{base_dir}/Rio's 100%",
            Settings(archive_buckets=3 + batch_id),
        )
    return f"{base_dir}/Rio's 100%"


def test_archive_matches_full_rebuild_without_existing_catalog_tables(
    spark, odd_dir, archive_dir
):
    for table in spark.catalog.listTables(pattern="episurv_*"):
        spark.sql(f"DROP TABLE {table.name}")
    rebuilt_df = archive.build_sequences_from_archive(spark, odd_dir, archive_dir)
    assert_same_rows(
        rebuilt_df, run_sql(odd_dir, get_equivalent_sql("build_sequences"))
    )


def test_joins_to_calls_and_lists_do_not_shuffle_samples(spark, odd_dir, archive_dir):
    with session_conf(spark, NO_BROADCAST_CONF):
        rebuilt_df = archive.read_archived_sequences(
            RawInputs(spark, odd_dir), archive_dir
        )
        plan = get_query_plan(rebuilt_df)
        shuffle_keys = get_shuffle_keys(rebuilt_df)
    assert (
        re.search(r"SortMergeJoin \[sample_key#\d+\], \[sample_key#\d+\]", plan)
        and "Bucketed: false" not in plan
    )
    assert "listed_key" in shuffle_keys and not any(
        "sample_key" in key for key in shuffle_keys
    )


def test_failed_delivery_is_not_committed_and_compaction_preserves_data(
    spark, tmp_path, monkeypatch
):
    def deliver_and_read(call_id, buckets=2):
        calls = [{"call_id": call_id, "taxon": "SEQ-1", "lineage": f"L.{call_id}"}]
        delivery_dir = write_inputs(
            tmp_path / str(call_id),
            lineage_calls=calls,
            sample_metadata=[SAMPLE] * (call_id == 1),
        )
        archive.archive_delivery(
            spark, delivery_dir, str(tmp_path), Settings(archive_buckets=buckets)
        )
        return archive.read_archived_sequences(
            RawInputs(spark, delivery_dir), str(tmp_path)
        )

    monkeypatch.setattr(archive, "MAX_LAYERS", 2)
    first_df = deliver_and_read(1)
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(publication, "create_empty_file", interrupt)
        deliver_and_read(9)
    second_df = deliver_and_read(5)
    compacted_df = deliver_and_read(3, buckets=4)
    assert [tuples(df, "lineage") for df in (first_df, second_df, compacted_df)] == [
        [("L.1",)],
        [("L.5",)],
        [("L.5",)],
    ]
    assert (
        len(
            publication.Publication(
                spark, str(tmp_path), archive.ARCHIVE
            ).live_versions()
        )
        == 1
    )
    assert "SelectedBucketsCount: 4 out of 4" in get_query_plan(compacted_df)


def test_rebuild_requires_archive_and_applies_current_lists(spark, tmp_path):
    samples = [SAMPLE, SAMPLE | {"sample_id": "SEQ-2"}]
    updated_inputs_dir = write_inputs(
        tmp_path / "edits",
        sample_lists=[{"list_name": "excluded", "sample_id": "SEQ-1"}],
        lookup_lines=[{"file_name": "lab_aliases.txt", "line_text": "Lab,Main Lab"}],
    )
    with pytest.raises(FileNotFoundError, match="archived"):
        archive.build_sequences_from_archive(spark, updated_inputs_dir, str(tmp_path))
    archive.archive_delivery(
        spark,
        write_inputs(tmp_path / "delivery", sample_metadata=samples),
        str(tmp_path),
    )
    rebuilt_df = archive.build_sequences_from_archive(
        spark, updated_inputs_dir, str(tmp_path)
    )
    assert tuples(rebuilt_df, "sample_id", "provider") == [("SEQ-2", "Main Lab")]
