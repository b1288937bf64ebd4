"""Test helpers for building small input datasets and comparing results."""

import contextlib
import inspect
import io
import math
import os
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from episurv.cli import JOBS
from episurv.jobs.sql import prepend_definitions
from episurv.sources.publication import Publication
from episurv.sources.schemas import RAW_TABLE_SCHEMAS

FOLDER_JOBS = {
    name: job
    for name, job in JOBS.items()
    if "input_dir" in inspect.signature(job).parameters
}
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


class SimulatedFailure(Exception):
    """Raised by tests to simulate an arbitrary job failure."""


def interrupt(*_arguments: object) -> None:
    """Abort the calling job by raising ``SimulatedFailure``."""
    raise SimulatedFailure


def get_data_dir(scale: str) -> str:
    """Return the directory of generated input tables for a scale factor, such as 'sf0.001'."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def days(start: str, count: int, step: int = 1) -> list[date]:
    """Return ``count`` dates beginning at ``start``, spaced ``step`` days apart."""
    return [date.fromisoformat(start) + timedelta(days=step * i) for i in range(count)]


def append_raw_file(
    folder: Path | str, table: str, rows: Iterable[Mapping] | pa.Table
) -> None:
    """Append a Parquet file to a raw table. Missing ids and arrival times get defaults; other missing columns are null."""
    if not isinstance(rows, pa.Table):
        schema = to_arrow_schema(StructType.fromDDL(RAW_TABLE_SCHEMAS[table]))
        records = [
            {schema.names[0]: i, "received_at": datetime(2023, 1, 1), **row}
            for i, row in enumerate(rows, 1)
        ]
        rows = pa.Table.from_pylist(records, schema)
    table_dir = Path(folder, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def write_inputs(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write the given rows to an input directory. Unspecified tables are written empty."""
    for table in RAW_TABLE_SCHEMAS:
        append_raw_file(folder, table, tables.get(table, []))
    return str(folder)


def write_files(folder: Path, contents: Mapping[str, str]) -> str:
    """Write text files at the given relative paths, preserving line endings."""
    for name, text in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def run_jobs_concurrently(
    spark: SparkSession, input_dir: str, jobs: Mapping[str, Callable]
) -> dict[str, Future[pa.Table]]:
    """Run jobs concurrently, which is several times faster on small inputs. Each future holds its job's result or error."""
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda job: job(spark, input_dir).toArrow(), job)
            for name, job in jobs.items()
        }


def run_sql(input_dir: str, statement: str) -> pa.Table:
    """Run DuckDB SQL against the raw tables in an input directory."""
    with duckdb.connect() as connection:
        for table in RAW_TABLE_SCHEMAS:
            path = Path(input_dir, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return pa.table(connection.sql(statement))


def query_as_pandas(input_dir: str, statement: str) -> pd.DataFrame:
    """Run a query that may reference the jobs' SQL definitions and return a pandas DataFrame."""
    return run_sql(input_dir, prepend_definitions(statement)).to_pandas()


def query_as_tuples(input_dir: str, statement: str) -> list[tuple]:
    """Like ``query_as_pandas``, but return the rows as sorted tuples."""
    return sorted_rows(run_sql(input_dir, prepend_definitions(statement)))


def read_published(
    spark: SparkSession, output_dir: str, name: str, table: str
) -> DataFrame:
    """Read a Parquet table from the latest published version of a job's output."""
    return spark.read.parquet(
        Publication(spark, output_dir, name).current().path(table)
    )


def get_query_plan(rows: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``explain`` as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        rows.explain(mode)
    return stdout.getvalue()


@contextlib.contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the query plan of every Parquet write within the block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(
        writer: DataFrameWriter, *args: object, **kwargs: object
    ) -> None:
        plans.append(writer._df._jdf.queryExecution().simpleString())
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
        yield plans


def get_shuffle_keys(rows: DataFrame) -> list[str]:
    """Return the partitioning keys of each hash shuffle in the query plan."""
    matches = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\), ", get_query_plan(rows)
    )
    return [re.sub(r"#\d+L?", "", keys) for keys in matches]


def jeffreys_cdf(x: float, k: int, n: int) -> float:
    """Evaluate the Beta(k + 1/2, n - k + 1/2) CDF by recurrence from the arcsine distribution."""

    def term(a: float, b: float) -> float:
        return math.exp(
            a * math.log(x)
            + b * math.log1p(-x)
            + math.lgamma(a + b)
            - math.lgamma(a)
            - math.lgamma(b)
        )

    success_terms = sum(term(i + 0.5, 0.5) / (i + 0.5) for i in range(k))
    failure_terms = sum(term(k + 0.5, j + 0.5) / (j + 0.5) for j in range(n - k))
    return 2 / math.pi * math.asin(math.sqrt(x)) - success_terms + failure_terms


def tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    return sorted(
        (tuple(row) for row in rows.select(*columns or "*").collect()), key=_sort_key
    )


def values(rows: DataFrame, column: str, order_by: str) -> list:
    """Collect the values of ``column``, sorted by ``order_by``."""
    return [row[0] for row in rows.orderBy(order_by).select(column).collect()]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding errors."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert [(field.name, field.type.id) for field in actual.schema] == [
        (field.name, field.type.id) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    tolerances = [
        _rounding_tolerance(column.to_pylist()) for column in expected.columns
    ]
    for actual_row, expected_row in zip(
        sorted_rows(actual), sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row, tolerances)
        ), f"{actual_row} != {expected_row}"


def sorted_rows(table: pa.Table) -> list[tuple]:
    """Return the rows of an Arrow table as sorted tuples."""
    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=_sort_key,
    )


def _sort_key(row: Sequence) -> list:
    """Return a sort key that orders nulls and NaN first."""
    return [(0, 0) if value is None or value != value else (1, value) for value in row]


def _rounding_tolerance(column: list) -> float:
    """Return an absolute tolerance for cancellation error, scaled to the column's largest finite magnitude."""
    return (
        1e-12
        * max(
            (abs(v) for v in column if isinstance(v, float) and math.isfinite(v)),
            default=0,
        )
        + 1e-12
    )


def _is_close(found: object, wanted: object, noise: float) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=noise) or (
            found != found and wanted != wanted
        )
    return found == wanted
