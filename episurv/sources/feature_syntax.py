"""Find feature boundaries in a JSON document. Features are the objects under the top-level ``features`` key.

These documents are often a single line, so they are read in chunks delimited by a closing brace. The parser state
between chunks tracks whether a string is open, the object depth, and whether the current top-level key is ``features``.
A split's starting depth is unknown, so its summary covers every nesting level, relative to the one it starts at.

A file without that key is rejected. It may be a map server's error response and must not be read as an empty layer.
"""

from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episurv.functions.numeric import coalesce_zero
from episurv.shipping import register_pickle_by_value
from episurv.sources.split_records import (
    RecordFragments,
    RecordSyntax,
    preceding_splits_window,
    get_line_buffers,
    build_fragments,
)

register_pickle_by_value(__name__)

QUOTE, COLON, OPENING, CLOSING = b'":{}'
FEATURES_KEY_BYTES = np.frombuffer(b'"features"', np.uint8)
INITIAL_STATE = {
    "quoted": 0,
    "depth": 0,
    "in_features": False,
    "has_features": False,
    "records": 0,
}
SUMMARY_TYPE = """struct<quotes: bigint, readings: array<struct<
    rise: bigint, objects: map<bigint, bigint>, in_features: map<bigint, boolean>, feature_levels: array<bigint>>>>"""


class _StructuralIndex(NamedTuple):
    """Index of the braces and colons outside JSON strings.

    ``places`` holds their byte offsets, ``kinds`` their byte values and ``depths`` the object depth after each.
    ``names_features`` marks the colons that follow the key ``features``, and ``end`` is the final parser state.
    """

    places: np.ndarray
    kinds: np.ndarray
    depths: np.ndarray
    names_features: np.ndarray
    end: dict


def _find_structural_chars(
    pieces: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the offsets and bytes of braces, colons and unescaped quotes, and which follow ``FEATURES_KEY_BYTES``."""
    data = np.frombuffer(
        get_line_buffers(pieces)[0]
        .tobytes()
        .replace(b"\\\\", b"__")
        .replace(b'\\"', b"__"),
        np.uint8,
    )
    positions = np.flatnonzero(
        (data == QUOTE) | (data == COLON) | (data == OPENING) | (data == CLOSING)
    )
    key_candidates = np.flatnonzero(
        np.diff(positions[:-1]) == len(FEATURES_KEY_BYTES) - 1
    )
    follows_features_key = np.zeros(len(positions), bool)
    follows_features_key[key_candidates + 2] = (
        data[positions[key_candidates, None] + np.arange(len(FEATURES_KEY_BYTES))]
        == FEATURES_KEY_BYTES
    ).all(axis=1)
    return positions, data[positions], follows_features_key


def _build_structural_index(
    positions: np.ndarray,
    chars: np.ndarray,
    follows_features_key: np.ndarray,
    start: dict,
) -> _StructuralIndex:
    quoted = (start["quoted"] + np.cumsum(chars == QUOTE)) % 2
    is_structural = (quoted == 0) & (chars != QUOTE)
    depths = (
        start["depth"]
        + np.cumsum(is_structural & (chars == OPENING))
        - np.cumsum(is_structural & (chars == CLOSING))
    )
    end_state = {"quoted": int(quoted[-1]), "depth": int(depths[-1])}
    return _StructuralIndex(
        positions[is_structural],
        chars[is_structural],
        depths[is_structural],
        follows_features_key[is_structural],
        end_state,
    )


def _summarise_split(batches: Iterable[pa.Array]) -> dict:
    states = [
        {
            "quoted": n,
            "depth": 0,
            "objects": Counter(),
            "in_features": {},
            "levels": set(),
        }
        for n in (0, 1)
    ]
    for chunks in batches:
        structural_chars = _find_structural_chars(chunks)
        for state in states:
            _, chars, depths, follows_features_key, end_state = _build_structural_index(
                *structural_chars, state
            )
            state["objects"].update((depths[chars == OPENING] - 1).tolist())
            state["in_features"].update(
                zip(
                    depths[chars == COLON].tolist(),
                    follows_features_key[chars == COLON].tolist(),
                )
            )
            state["levels"].update(
                depths[(chars == COLON) & follows_features_key].tolist()
            )
            state.update(end_state)
    summaries = [
        state | {"rise": state["depth"], "feature_levels": sorted(state["levels"])}
        for state in states
    ]
    return {"quotes": states[0]["quoted"], "readings": summaries}


def _propagate_split_state(splits: DataFrame) -> DataFrame:
    def sum_preceding(value: Column) -> Column:
        return coalesce_zero(F.sum(value).over(preceding_splits_window()))

    quoted = F.col("quoted")
    depth = F.col("depth")
    quote_parity = F.col("summary.quotes")
    summary = F.col("summary.readings")[quoted]
    root_level = 1 - depth
    in_features = F.last(summary["in_features"][root_level], ignorenulls=True).over(
        preceding_splits_window()
    )
    has_features = F.bool_or(
        F.array_contains(summary["feature_levels"], root_level)
    ).over(preceding_splits_window())
    preceding_records = sum_preceding(summary["objects"][root_level])
    state_fields = [
        in_features.alias("in_features"),
        has_features.alias("has_features"),
        preceding_records.alias("records"),
    ]
    return (
        splits.withColumn("quoted", (sum_preceding(quote_parity) % 2).cast("int"))
        .withColumn("depth", sum_preceding(summary["rise"]))
        .withColumn("state", F.struct(quoted, depth, *state_fields))
    )


def _extract_fragments(pieces: pa.Array, start: dict) -> tuple[RecordFragments, dict]:
    positions, chars, depths, follows_features_key, end_state = _build_structural_index(
        *_find_structural_chars(pieces), start
    )
    object_starts = positions[(chars == OPENING) & (depths == 2)]
    object_ends = positions[(chars == CLOSING) & (depths == 1)] + 1
    fragments = build_fragments(
        object_starts,
        object_ends,
        pieces.total_values_length,
        start["records"],
        start["depth"] >= 2,
    )
    is_top_level_colon = (chars == COLON) & (depths == 1)
    in_features = np.append(
        bool(start["in_features"]), follows_features_key[is_top_level_colon]
    )
    is_feature = in_features[
        np.searchsorted(positions[is_top_level_colon], fragments.begins)
    ]
    # A file's last chunk gets a closing brace even if it had none. Directly after a feature, that brace is spurious.
    has_spurious_brace = (
        in_features[-1] and pieces[-1].as_py().strip(b", \t\r\n") == b"}"
    )
    has_features = bool(start["has_features"] or in_features.any())
    end_state |= {
        "in_features": in_features[-1],
        "has_features": has_features,
        "records": start["records"] + len(object_starts),
    }
    if end_state["quoted"] or end_state["depth"] + has_spurious_brace > 0:
        end_state["fault"] = "is cut short"
    else:
        end_state["fault"] = None if has_features else "has no member 'features'"
    return RecordFragments(*[column[is_feature] for column in fragments]), end_state


def _parse_as_text(features: pa.Array) -> pa.Array:
    """Return the features unchanged; Spark's JSON parser handles them later."""
    return features


FEATURE_SYNTAX = RecordSyntax(
    "}",
    INITIAL_STATE,
    SUMMARY_TYPE,
    _summarise_split,
    _propagate_split_state,
    _extract_fragments,
    pa.string(),
    _parse_as_text,
)
