"""Find CSV record and field boundaries: the line endings and commas outside quoted fields.

Only a quote at the start of a field opens a quoted field, so a stray quote, as in ``3" pipe``, cannot consume the rest
of the file. An even-length run of quotes therefore leaves the quote state unchanged. An odd-length run toggles the
state after a comma or line ending, and resets it to unquoted anywhere else. The state at any position is thus the
parity of the toggles since the last reset, and the same holds across whole splits. Blank lines are skipped.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episurv.functions.numeric import coalesce_zero
from episurv.shipping import register_pickle_by_value
from episurv.sources.split_records import (
    RecordFragments,
    RecordSyntax,
    preceding_splits_window,
    get_line_buffers,
    build_fragments,
    build_string_array,
)

register_pickle_by_value(__name__)

QUOTE, COMMA, LINE_FEED, CARRIAGE_RETURN = b'",\n\r'
INITIAL_STATE = {"quoted": 0, "records": 0}
SUMMARY_TYPE = "struct<ends_quoted: array<int>, records: array<bigint>>"


def _find_quote_runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset and length of each run of quotes, and the state before each run and after the last.

    The states have two rows: one assuming that ``data`` starts outside quotes, and one assuming that it starts inside.
    """
    quote_positions = np.flatnonzero(data == QUOTE)
    run_start_indices = np.flatnonzero(np.diff(quote_positions, prepend=-2) > 1)
    starts = quote_positions[run_start_indices]
    lengths = np.diff(run_start_indices, append=len(quote_positions))
    # For a run at offset 0, the index wraps around to the last byte, which is also a field delimiter.
    is_odd = lengths % 2 == 1
    at_field_start = (data[starts - 1] == COMMA) | (data[starts - 1] == LINE_FEED)
    toggle_counts = np.cumsum(is_odd & at_field_start)
    is_reset = is_odd & ~at_field_start
    quoted_after = (
        toggle_counts - np.maximum.accumulate(toggle_counts * is_reset)
    ) % 2 == 1
    states = np.array(
        [
            np.append(False, quoted_after),
            np.append(True, quoted_after ^ ~np.logical_or.accumulate(is_reset)),
        ]
    )
    return starts, lengths, states


def _compute_quote_states(lines: pa.Array) -> np.ndarray:
    """Return the quote state before each line and after the last, for both an unquoted and a quoted initial state."""
    data, offsets = get_line_buffers(lines)
    starts, _, states = _find_quote_runs(data)
    return states[:, np.searchsorted(starts, offsets)]


def _find_line_bounds(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each line, excluding the trailing LF or CRLF."""
    data, offsets = get_line_buffers(lines)
    starts, line_feeds = offsets[:-1], offsets[1:] - 1
    return starts, line_feeds - (data[line_feeds - 1] == CARRIAGE_RETURN)


def _summarise_split(batches: Iterable[pa.Array]) -> dict:
    quoted = np.array([0, 1])
    record_counts = np.zeros(2, np.int64)
    for lines in batches:
        states, (starts, ends) = _compute_quote_states(lines)[
            quoted
        ], _find_line_bounds(lines)
        record_counts += (~states[:, :-1] & (starts < ends)).sum(axis=1)
        quoted = states[:, -1].astype(int)
    return {"ends_quoted": quoted.tolist(), "records": record_counts.tolist()}


def _propagate_split_state(splits: DataFrame) -> DataFrame:
    ends_quoted = F.col("summary.ends_quoted")
    quoted = F.col("quoted")
    toggles_at_reset = F.when(ends_quoted[0] == ends_quoted[1], F.col("flips"))
    preceding_records = coalesce_zero(
        F.sum(F.col("summary.records")[quoted]).over(preceding_splits_window())
    )
    return (
        splits.withColumn(
            "flips",
            coalesce_zero(F.sum(ends_quoted[0]).over(preceding_splits_window())),
        )
        .withColumn(
            "quoted",
            (
                (
                    F.col("flips")
                    - coalesce_zero(
                        F.max(toggles_at_reset).over(preceding_splits_window())
                    )
                )
                % 2
            ).cast("int"),
        )
        .withColumn("state", F.struct(quoted, preceding_records.alias("records")))
    )


def _extract_fragments(lines: pa.Array, start: dict) -> tuple[RecordFragments, dict]:
    quoted, (starts, ends) = _compute_quote_states(lines)[
        start["quoted"]
    ], _find_line_bounds(lines)
    is_record_start = ~quoted[:-1] & (starts < ends)
    is_record_end = (is_record_start | quoted[:-1]) & ~quoted[1:]
    fragments = build_fragments(
        starts[is_record_start],
        ends[is_record_end],
        lines.total_values_length,
        start["records"],
        quoted[0],
    )
    error = "is cut short or has an unclosed quote" if quoted[-1] else None
    return fragments, {
        "quoted": int(quoted[-1]),
        "records": start["records"] + is_record_start.sum(),
        "fault": error,
    }


def _split_fields(records: pa.Array) -> pa.Array:
    """Split records into unescaped fields. An unquoted empty field is null, and text after a closing quote is kept."""
    data, offsets = get_line_buffers(
        pc.binary_join_element_wise(records.cast(pa.binary()), b"", b",")
    )
    starts, lengths, (quoted, _) = _find_quote_runs(data)
    commas = np.flatnonzero(data == COMMA)
    runs_before = np.arange(len(quoted)).repeat(
        np.diff(np.searchsorted(commas, starts), prepend=0, append=len(commas))
    )
    is_delimiter = ~quoted[runs_before]
    field_ends = commas[is_delimiter]

    opens_quote = ~quoted[:-1] & (data[starts - 1] == COMMA)
    drop_counts = (lengths - (lengths - opens_quote) // 2) * (opens_quote | quoted[:-1])
    dropped_before = np.append(0, np.cumsum(drop_counts))
    keep_mask = np.ones(len(data), bool)
    keep_mask[field_ends] = keep_mask[
        (starts - dropped_before[:-1]).repeat(drop_counts)
        + np.arange(dropped_before[-1])
    ] = False
    output_ends = (
        field_ends
        - np.arange(len(field_ends))
        - dropped_before[runs_before[is_delimiter]]
    )
    fields = build_string_array(
        data[keep_mask],
        np.append(0, output_ends),
        is_valid=np.diff(field_ends, prepend=-1) > 1,
    )
    return pa.ListArray.from_arrays(np.searchsorted(field_ends, offsets), fields)


CSV_SYNTAX = RecordSyntax(
    "\n",
    INITIAL_STATE,
    SUMMARY_TYPE,
    _summarise_split,
    _propagate_split_state,
    _extract_fragments,
    pa.list_(pa.string()),
    _split_fields,
)
