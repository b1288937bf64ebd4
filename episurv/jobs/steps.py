"""Shared helpers for the jobs that publish tables."""

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from episurv.sources.publication import Version

log = logging.getLogger("episurv")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, steps: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps as concurrent Spark jobs, so that small stages do not leave cores idle.

    Waits for all steps to finish, then raises the first error in step order, if any.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def report(
    version: Version,
    table: str,
    rows: DataFrame,
    finding: str,
    level: int = logging.WARNING,
) -> int:
    """Write rows that need review, log their output path if there are any, and return the row count."""
    row_count = version.write(table, rows).count()
    if row_count:
        log.log(level, "%d %s; see %s", row_count, finding, version.path(table))
    return row_count
