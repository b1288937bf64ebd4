"""Read text files of any size in parallel, even when records span multiple lines and cross input split boundaries.

A task cannot tell from its own split whether it starts inside a quoted field or a nested object. Therefore:

1. Each task summarizes how its split changes the parser state, for every possible start state.
2. A cumulative window over these summaries, one row per split, resolves each split's actual start state.
3. Each task rereads its split from that state, then extracts and parses the records.
4. The few records that cross a boundary are reassembled before parsing. No other text is shuffled.

A file that fits in one split has a known start state, so it skips the first two steps and is read once. Files are
opened with Spark's text source, so any storage backend and compressed files are supported. For large uncompressed files
on a mounted disk, tasks read the same lines faster via ``byte_ranges``. A ``RecordSyntax`` supplies the format-specific
logic.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from episurv.operators.guards import DataQualityError
from episurv.operators.joins import fits_broadcast
from episurv.operators.partitioning import repartition_by_key
from episurv.session import clone_session, get_conf_bytes
from episurv.shipping import register_pickle_by_value
from episurv.sources.byte_ranges import (
    is_plain_and_mounted,
    read_lines,
    with_byte_ranges,
)
from episurv.sources.folder_names import source_path
from episurv.workspace import materialize

register_pickle_by_value(__name__)

SPLIT_KEY_COLUMNS = ["file", "split"]
# Partial records keep their raw ``text``. If ``is_whole`` is null, ``text`` holds the file's error message instead.
FRAGMENT_FIELDS = {
    "file": "int64",
    "record_no": "int64",
    "first_line": "int64",
    "is_whole": "bool",
    "text": "string",
}
MIN_PARTITION_NUM_KEY = "spark.sql.files.minPartitionNum"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
OPEN_COST_BYTES_KEY = "spark.sql.files.openCostInBytes"
BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "-1",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


class RecordFragments(NamedTuple):
    """Byte ranges of the record fragments in a batch of lines, each with its record number within the file."""

    numbers: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    is_whole: np.ndarray


class RecordSyntax(NamedTuple):
    """Parsing rules for a format whose records consist of lines terminated by a single-byte ``separator``.

    ``summarise`` reduces a split's line batches to a struct of ``summary_type``. ``carry`` takes the DataFrame with
    each split's ``summary`` and adds the split's start ``state`` as a struct; every file starts in ``first_state``.
    ``cut`` takes a batch and its start state and returns the batch's fragments and end state. The end state includes
    the error (``fault``), if any, to report if the file ends there. ``parse`` converts the text of complete records
    to values of ``record_type``.
    """

    separator: str
    first_state: dict
    summary_type: str
    summarise: Callable[[Iterable[pa.Array]], dict]
    carry: Callable[[DataFrame], DataFrame]
    cut: Callable[[pa.Array, dict], tuple[RecordFragments, dict]]
    record_type: pa.DataType
    parse: Callable[[pa.Array], pa.Array]


class _SplitPlan(NamedTuple):
    """How input files are split across tasks. ``has_large_file`` is true if any file exceeds the split size."""

    split_bytes: int
    tasks: int
    has_large_file: bool
    is_plain_and_mounted: bool


def read_records(
    spark: SparkSession, path: str, syntax: RecordSyntax, single_use: bool = False
) -> DataFrame:
    """Return each parsed ``record`` at ``path`` with its ``file`` and its 1-based ``record_no`` and ``first_line``.

    Records are materialized in the shared directory, so downstream steps can reread them without Python workers. The
    result does not depend on how files are split. Truncated or otherwise malformed files raise ``DataQualityError``.

    Materializing records costs more than rereading byte ranges. So when ``single_use`` is set and files are read as
    byte ranges, only each file's first record and the records that cross a boundary are materialized. The rest are
    parsed lazily by the consuming tasks, and the files must not change until then. Malformed files are rejected
    eagerly in both modes.
    """
    split_plan = _plan_splits(spark, path)
    use_byte_ranges = split_plan.has_large_file and split_plan.is_plain_and_mounted
    splits_df = (
        _read_ranges_with_state if use_byte_ranges else _read_lines_with_state
    )(spark, path, syntax, split_plan)
    schema = pa.schema(FRAGMENT_FIELDS | {"record": syntax.record_type})
    parse_splits = partial(
        _parse_splits,
        cut=syntax.cut,
        first_state=syntax.first_state,
        parse=syntax.parse,
        schema=schema,
    )
    is_deferred = single_use and use_byte_ranges
    fragments_df = materialize(
        splits_df.mapInArrow(
            partial(parse_splits, edges_only=is_deferred), from_arrow_schema(schema)
        ),
        spark,
    )
    if (
        error_row := fragments_df.where(F.col("is_whole").isNull())
        .select("file", "text")
        .orderBy("file")
        .first()
    ):
        file_path = (
            list_file_paths(spark, path)
            .where(F.col("file") == error_row.file)
            .first()
            .path
        )
        raise DataQualityError(f"{file_path} {error_row.text}")
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("first_line", "text")))["text"], ""
    )
    parse_udf = F.arrow_udf(syntax.parse, from_arrow_type(syntax.record_type))
    grouped_fragments = fragments_df.where(~F.col("is_whole")).groupBy(
        "file", "record_no"
    )
    reassembled_df = grouped_fragments.agg(
        F.min("first_line").alias("first_line"), parse_udf(record_text).alias("record")
    )
    if is_deferred:
        fragments_df = (
            splits_df.mapInArrow(parse_splits, from_arrow_schema(schema))
            .where(F.col("record_no") > 1)
            .union(fragments_df)
        )
    return (
        fragments_df.where("is_whole")
        .select(reassembled_df.columns)
        .union(materialize(reassembled_df))
    )


def list_file_paths(spark: SparkSession, path: str) -> DataFrame:
    """Map each ``file`` ID from ``read_records`` to its ``path``, without opening any files."""
    return spark.read.load(path, "binaryFile").select(
        _file_path_hash(), source_path().alias("path")
    )


def preceding_splits_window() -> WindowSpec:
    """Return a window over all preceding splits of the same file."""
    return (
        Window.partitionBy("file")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def get_line_buffers(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the raw bytes of a batch of lines and the offsets of each line's start and the last line's end."""
    binary_lines = lines.cast(pa.large_binary())
    _, offset_buffer, data = binary_lines.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary_lines.offset : binary_lines.offset + len(binary_lines) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def build_string_array(
    data: np.ndarray, offsets: np.ndarray, is_valid: np.ndarray | None = None
) -> pa.Array:
    """Build a string array from the bytes between consecutive offsets, without copying them or validating UTF-8."""
    validity = (
        None
        if is_valid is None
        else pa.py_buffer(np.packbits(is_valid, bitorder="little"))
    )
    buffers = [validity, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)


def build_fragments(
    begins: np.ndarray,
    ends: np.ndarray,
    size: int,
    records_before: int,
    starts_mid_record: bool,
) -> RecordFragments:
    """Build the fragments of a batch of ``size`` bytes from its record start and end offsets."""
    begins = np.insert(begins, 0, 0) if starts_mid_record else begins
    indices = np.arange(len(begins))
    is_whole = (indices >= starts_mid_record) & (indices < len(ends))
    return RecordFragments(
        records_before + indices + (not starts_mid_record),
        begins,
        np.append(ends, size)[: len(begins)],
        is_whole,
    )


def _file_path_hash() -> Column:
    """Return a hash of the file path to use as the file ID, since the path itself is longer than most lines."""
    return F.xxhash64("_metadata.file_path").alias("file")


def _plan_splits(spark: SparkSession, path: str) -> _SplitPlan:
    """Compute the split size and task count from the session config, without opening any files."""
    max_partition_bytes, open_cost = (
        get_conf_bytes(spark, key)
        for key in (MAX_PARTITION_BYTES_KEY, OPEN_COST_BYTES_KEY)
    )
    min_partitions = int(
        spark.conf.get(MIN_PARTITION_NUM_KEY, None)
        or spark.sparkContext.defaultParallelism
    )
    agg_exprs = (
        F.sum(F.col("length") + open_cost),
        F.max("length"),
        F.bool_and(is_plain_and_mounted()),
    )
    total_bytes, max_file_bytes, is_plain = (
        value or 0
        for value in spark.read.load(path, "binaryFile").agg(*agg_exprs).first()
    )
    split_bytes = min(
        max_partition_bytes, max(open_cost, total_bytes // min_partitions, 1)
    )
    return _SplitPlan(
        split_bytes,
        math.ceil(total_bytes / split_bytes),
        max_file_bytes > split_bytes,
        bool(is_plain),
    )


def _read_lines_with_state(
    spark: SparkSession, path: str, syntax: RecordSyntax, listing: _SplitPlan
) -> DataFrame:
    """Return one row per ``line``, with its split's ``start`` state if the file has multiple splits."""
    # Spark derives the split size from a scan's files and cores. Pin it so both passes use the same boundaries.
    session = clone_session(
        spark,
        BATCH_CONF
        | {
            MIN_PARTITION_NUM_KEY: "1",
            MAX_PARTITION_BYTES_KEY: str(listing.split_bytes),
        },
    )
    text_df = session.read.text(path, lineSep=syntax.separator)
    if not listing.has_large_file:
        return _select_lines(text_df, syntax).withColumn("start", F.lit(None))
    large_files_df = text_df.where(F.col("_metadata.file_size") > listing.split_bytes)
    return _join_start_states(
        _select_lines(text_df, syntax),
        materialize(_split_starts(_select_lines(large_files_df, syntax), syntax)),
    )


def _read_ranges_with_state(
    spark: SparkSession, path: str, syntax: RecordSyntax, listing: _SplitPlan
) -> DataFrame:
    """Return one row per split with its byte ``range``, and its ``start`` state if the file has multiple splits."""
    ranges_df = with_byte_ranges(
        spark.read.load(path, "binaryFile"), listing.split_bytes, syntax.separator
    )
    splits_df = ranges_df.select(_file_path_hash(), "split", "range")
    large_file_splits_df = splits_df.where(
        F.col("range.size") > listing.split_bytes
    ).repartitionByRange(listing.tasks, *SPLIT_KEY_COLUMNS)
    start_states_df = materialize(_split_starts(large_file_splits_df, syntax))
    return splits_df.join(
        start_states_df, SPLIT_KEY_COLUMNS, "left"
    ).repartitionByRange(listing.tasks, *SPLIT_KEY_COLUMNS)


def _select_lines(text_df: DataFrame, syntax: RecordSyntax) -> DataFrame:
    line = F.concat("value", F.lit(syntax.separator)).cast("binary")
    return text_df.select(
        _file_path_hash(),
        F.col("_metadata.file_block_start").alias("split"),
        line.alias("line"),
    )


def _split_starts(lines: DataFrame, syntax: RecordSyntax) -> DataFrame:
    """Compute each split's ``start`` struct: its parser ``state``, ``lines_before`` count and ``ends_file`` flag."""
    schema = StructType.fromDDL(
        f"file long, split long, lines long, summary {syntax.summary_type}"
    )
    summarise = partial(
        _summarise_splits, summarise=syntax.summarise, schema=to_arrow_schema(schema)
    )
    summaries_df = lines.mapInArrow(summarise, schema)
    lines_before = F.ifnull(
        F.sum("lines").over(preceding_splits_window()), F.lit(0)
    ).alias("lines_before")
    ends_file = (
        F.col("split") == F.max("split").over(Window.partitionBy("file"))
    ).alias("ends_file")
    return syntax.carry(summaries_df).select(
        *SPLIT_KEY_COLUMNS, F.struct("state", lines_before, ends_file).alias("start")
    )


def _join_start_states(lines: DataFrame, start_states_df: DataFrame) -> DataFrame:
    """Left-join lines to their split's start state, shuffling lines only if the states are too large to broadcast."""
    if fits_broadcast(start_states_df):
        return lines.join(F.broadcast(start_states_df), SPLIT_KEY_COLUMNS, "left")
    indexed_df = lines.withColumn("place", F.monotonically_increasing_id())
    return (
        repartition_by_key(
            indexed_df.join(start_states_df, SPLIT_KEY_COLUMNS, "left"),
            *SPLIT_KEY_COLUMNS,
        )
        .sortWithinPartitions(*SPLIT_KEY_COLUMNS, "place")
        .drop("place")
    )


def _group_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, Iterator[pa.Array]]]:
    """Group a task's input into ``(split, line batches)`` pairs. Input rows may be lines or byte ranges."""

    def iter_line_batches(batch: pa.RecordBatch) -> Iterator[tuple[dict, pa.Array]]:
        if "range" in batch.column_names:
            return (
                (split, lines)
                for split in batch.to_pylist()
                for lines in read_lines(**split["range"])
            )
        run_ends = np.union1d(
            *[pc.run_end_encode(batch[name]).run_ends for name in SPLIT_KEY_COLUMNS]
        )
        chunks = (batch[start:stop] for start, stop in pairwise([0, *run_ends]))
        return (
            (chunk[:1].drop_columns("line").to_pylist()[0], chunk["line"])
            for chunk in chunks
        )

    grouped = groupby(
        chain.from_iterable(map(iter_line_batches, batches)), itemgetter(0)
    )
    return ((split, map(itemgetter(1), group)) for split, group in grouped)


def _summarise_splits(
    batches: Iterable[pa.RecordBatch], summarise: Callable, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    def track_line_count(
        line_batches: Iterable[pa.Array], row: dict
    ) -> Iterator[pa.Array]:
        for lines in line_batches:
            row["lines"] += len(lines)
            yield lines

    for split, line_batches in _group_by_split(batches):
        row = {"file": split["file"], "split": split["split"], "lines": 0}
        row["summary"] = summarise(track_line_count(line_batches, row))
        yield pa.RecordBatch.from_pylist([row], schema)


def _parse_splits(
    batches: Iterable[pa.RecordBatch],
    cut: Callable,
    first_state: dict,
    parse: Callable,
    schema: pa.Schema,
    edges_only: bool = False,
) -> Iterator[pa.RecordBatch]:
    """Yield fragments and errors for a task's splits. ``edges_only`` skips complete records after a file's first."""
    for split, line_batches in _group_by_split(batches):
        file_id = split["file"]
        start = split["start"] or {
            "state": first_state,
            "lines_before": 0,
            "ends_file": True,
        }
        state = start["state"]
        lines_before = start["lines_before"]
        for lines in line_batches:
            fragments, state = cut(lines, state)
            if edges_only:
                is_edge = ~fragments.is_whole | (fragments.numbers == 1)
                fragments = RecordFragments(*[column[is_edge] for column in fragments])
            data, offsets = get_line_buffers(lines)
            spans = build_string_array(
                data,
                np.append(
                    np.column_stack([fragments.begins, fragments.ends]), len(data)
                ),
            )
            fragment_indices = np.arange(0, len(spans), 2)
            columns = {
                "file": pa.repeat(file_id, len(fragment_indices)),
                "record_no": fragments.numbers,
                "first_line": lines_before
                + np.searchsorted(offsets, fragments.begins, side="right"),
                "is_whole": fragments.is_whole,
                "text": spans.take(pa.array(fragment_indices, mask=fragments.is_whole)),
                "record": parse(
                    spans.take(pa.array(fragment_indices, mask=~fragments.is_whole))
                ),
            }
            yield pa.record_batch(columns, schema=schema)
            lines_before += len(lines)
        if start["ends_file"] and state["fault"]:
            yield pa.RecordBatch.from_pylist(
                [{"file": file_id, "text": state["fault"]}], schema
            )
