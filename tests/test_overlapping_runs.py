"""Test concurrent runs on the same output: one publishes, and the others fail without overwriting its result."""

import threading
from concurrent.futures import ThreadPoolExecutor

import pytest

from episurv.filesystem import create_if_absent
from episurv.jobs import merge
from episurv.sources import publication
from episurv.sources.publication import OverlappingRunError, Publication
from episurv.sources.store import TableStore
from tests.helpers import SimulatedFailure, interrupt, tuples, write_inputs


@pytest.fixture
def output(spark, tmp_path):
    return Publication(spark, str(tmp_path), "output")


def publish(output):
    with output.new_version() as version:
        return version


def run_before_next_call(monkeypatch, target, name, action):
    """Patch the function ``name`` on ``target`` to run ``action`` once, just before its next call."""
    original = getattr(target, name)

    def wrapper(*args, **kwargs):
        monkeypatch.setattr(target, name, original)
        action()
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)


def test_slower_concurrent_run_fails_and_can_be_retried(output):
    with pytest.raises(OverlappingRunError), output.new_version():
        winning_version = publish(output)
    assert output.current() == winning_version
    assert publish(output).number == 2


def test_exactly_one_simultaneous_run_publishes(output):
    barrier = threading.Barrier(8)

    def run():
        with output.new_version() as version:
            barrier.wait()
        return version

    for version_number in range(1, 6):
        with ThreadPoolExecutor(8) as pool:
            futures = [pool.submit(run) for _ in range(8)]
        winners = [
            future.result()
            for future in futures
            if not isinstance(future.exception(), OverlappingRunError)
        ]
        assert winners == [output.current()] and winners[0].number == version_number


def test_stale_claim_from_failed_run_does_not_block_later_runs(output, monkeypatch):
    run_before_next_call(monkeypatch, publication, "create_empty_file", interrupt)
    with pytest.raises(SimulatedFailure):
        publish(output)
    assert output.live_versions() == []
    assert publish(output) == output.current()


def test_run_fails_if_superseded_between_claim_and_commit(output, monkeypatch):
    run_before_next_call(
        monkeypatch, publication, "create_empty_file", lambda: publish(output)
    )
    with pytest.raises(OverlappingRunError, match="overtook"):
        publish(output)
    assert output.current().number == 2


def test_create_if_absent_works_on_hadoop_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.claims.link./out", f"file://{tmp_path}"
    )
    assert [create_if_absent(spark, "viewfs://claims/out/new/1") for _ in range(2)] == [
        True,
        False,
    ]


def test_concurrent_merges_do_not_lose_updates(spark, tmp_path, monkeypatch):
    sample = {
        "sample_id": "SEQ-1",
        "collection_date": "2024-01-02",
        "location": "Veloria/T/A",
    }
    submission_dir = write_inputs(tmp_path / "submission", sample_metadata=[sample])
    lineage_call_dir = write_inputs(
        tmp_path / "call", lineage_calls=[{"taxon": "SEQ-1", "lineage": "X.1"}]
    )
    store_dir = str(tmp_path)
    run_before_next_call(
        monkeypatch,
        TableStore,
        "commit",
        lambda: merge.merge_sequences(spark, submission_dir, store_dir),
    )
    with pytest.raises(OverlappingRunError):
        merge.merge_sequences(spark, lineage_call_dir, store_dir)
    assert tuples(merge.stored_sequences(spark, store_dir), "sample_id", "lineage") == [
        ("SEQ-1", None)
    ]
    merge.merge_sequences(spark, lineage_call_dir, store_dir)
    assert tuples(merge.stored_sequences(spark, store_dir), "sample_id", "lineage") == [
        ("SEQ-1", "X.1")
    ]
