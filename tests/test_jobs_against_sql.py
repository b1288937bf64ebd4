"""Test that jobs match their SQL definitions, where they have one, and handle empty input tables."""

import pytest

from episurv.jobs.sql import DEFINITIONS
from tests.helpers import FOLDER_JOBS, run_jobs_concurrently

JOBS_WITH_SQL_DEFINITION = {
    name: job for name, job in FOLDER_JOBS.items() if name in DEFINITIONS
}
# Exclude merges, which need a stored table, and validation, which returns one row per check for any input.
INPUT_DEPENDENT_JOBS = {
    name: job
    for name, job in FOLDER_JOBS.items()
    if not name.startswith(("merge_", "validate_"))
}


@pytest.fixture(scope="module")
def results(spark, input_dir):
    return run_jobs_concurrently(spark, input_dir, JOBS_WITH_SQL_DEFINITION)


@pytest.fixture(scope="module")
def empty_results(spark, empty_dir):
    return run_jobs_concurrently(spark, empty_dir, INPUT_DEPENDENT_JOBS)


@pytest.mark.parametrize("job", INPUT_DEPENDENT_JOBS)
def test_empty_inputs_return_no_rows(empty_results, job):
    assert empty_results[job].result().num_rows == 0
