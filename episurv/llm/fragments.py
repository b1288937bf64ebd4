"""Split texts into suffix fragments that can be sorted independently, and find repeated substrings in them.

A *window* is the first ``length`` bytes of a suffix. Its *anchor* (minimizer) is the substring of a third of that
length with the smallest hash, so equal windows have equal anchors regardless of position. Consecutive windows usually
share an anchor and are shuffled as one *fragment*, which costs a few bytes per suffix instead of a whole window.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import zstandard

from episurv.llm.arrays import (
    GOLDEN_RATIO_64,
    expand_ranges,
    lengths_to_offsets,
    run_start_mask,
)
from episurv.llm.suffix_sort import (
    deep_shallow_sort,
    padded_row_width,
    build_suffix_rows,
)

# Anchors are selected for this many windows at a time, which keeps the arrays in the CPU cache.
WINDOWS_PER_BATCH = 1 << 15
# Fragments grow many times larger when expanded into windows, so they are sorted in partitions of about this many.
WINDOWS_PER_SORT = 1 << 16
POSITION_BITS = np.uint64(16)
SIZE_BYTES = 4
DICTIONARY_BYTES = 110_000
LABEL_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("anchor", "u1")])
SPAN_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("stop", "<i4")])


class Fragments(NamedTuple):
    """Strings in ``build_suffix_rows`` format, labelled with document id, start offset and relative anchor offset."""

    labels: np.ndarray
    rows: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return self.rows[:, -1].astype(np.int64)

    def take(self, indices: np.ndarray) -> "Fragments":
        return Fragments(self.labels.take(indices), self.rows.take(indices, axis=0))

    def spans(self) -> np.ndarray:
        """Return the byte range that each fragment covers in its document."""
        spans = np.empty(len(self.labels), SPAN_DTYPE)
        spans["doc_id"], spans["start"] = self.labels["doc_id"], self.labels["start"]
        spans["stop"] = spans["start"] + self.lengths
        return spans


class BlockCodec:
    """Serializes fragments to and from compressed blocks.

    More buckets mean fewer fragments per block, until a block is too small to compress well on its own.
    The shared ``dictionary`` supplies the common strings and character frequencies of the corpus. It may be empty.
    """

    def __init__(self, length: int, dictionary: bytes) -> None:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        self._width = padded_row_width(max_fragment_length(length))
        self._pack_head = zstandard.ZstdCompressor().compress
        self._unpack_head = zstandard.ZstdDecompressor().decompress
        self._pack_strings = zstandard.ZstdCompressor(
            dict_data=zstd_dict, write_dict_id=False
        ).compress
        self._unpack_strings = zstandard.ZstdDecompressor(
            dict_data=zstd_dict
        ).decompress

    def pack(self, fragments: Fragments, boundaries: np.ndarray) -> Iterator[bytes]:
        """Yield one compressed block for the fragments between each pair of consecutive ``boundaries``.

        A block consists of the header size, the header, and the unpadded strings. The header stores labels and
        lengths as byte planes, since high bytes rarely change.
        """
        labels, rows = fragments
        headers = np.column_stack(
            [labels.view(np.uint8).reshape(-1, LABEL_DTYPE.itemsize), rows[:, -1]]
        )
        strings = rows[_valid_byte_mask(rows)]
        offsets = lengths_to_offsets(fragments.lengths)
        for start, stop in pairwise(boundaries.tolist()):
            header = self._pack_head(headers[start:stop].tobytes("F"))
            body = self._pack_strings(strings[offsets[start] : offsets[stop]])
            yield len(header).to_bytes(SIZE_BYTES, "little") + header + body

    def unpack(self, blocks: Iterable[bytes]) -> Fragments:
        """Decompress one or more blocks and concatenate their fragments."""
        headers, strings = [], bytearray()
        for block in blocks:
            header_end = SIZE_BYTES + int.from_bytes(block[:SIZE_BYTES], "little")
            header = np.frombuffer(
                self._unpack_head(block[SIZE_BYTES:header_end]), np.uint8
            )
            headers.append(header.reshape(LABEL_DTYPE.itemsize + 1, -1))
            strings += self._unpack_strings(block[header_end:])
        planes = np.hstack(headers)
        rows = np.zeros((planes.shape[1], self._width), np.uint8)
        rows[:, -1] = planes[-1]
        rows[_valid_byte_mask(rows)] = np.frombuffer(strings, np.uint8)
        return Fragments(np.frombuffer(planes[:-1].tobytes("F"), LABEL_DTYPE), rows)


def train_compression_dictionary(samples: list[bytes]) -> bytes:
    """Train a zstd dictionary for ``BlockCodec``. Return an empty one if the samples are too few or too short."""
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=200, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def anchor_length(length: int) -> int:
    """Return a third of the window length, so a window has at least that many bytes on one side of its anchor."""
    return length // 3


def max_fragment_length(length: int) -> int:
    """Return the number of bytes spanned from the window ending with an anchor to the window starting with it."""
    return 2 * length - anchor_length(length)


def extract_fragments(
    doc_ids: np.ndarray, data: np.ndarray, offsets: np.ndarray, length: int
) -> Fragments:
    """Split ``data`` into fragments that contain every window exactly once, except those crossing a document boundary.

    ``data`` may begin or end inside a document, in which case the document ``offsets`` extend beyond it.
    """
    starts, anchors = _anchor_runs(data, offsets, length)
    stops = np.append(starts[1:] + length - 1, len(data))[: len(starts)]
    doc_indices = np.searchsorted(offsets, starts, side="right") - 1
    stops = np.minimum(stops, offsets[doc_indices + 1])
    has_window = stops - starts >= length
    starts = starts[has_window]
    stops = stops[has_window]
    anchors = anchors[has_window]
    doc_indices = doc_indices[has_window]
    labels = np.empty(len(starts), LABEL_DTYPE)
    labels["doc_id"], labels["start"], labels["anchor"] = (
        doc_ids[doc_indices],
        starts - offsets[doc_indices],
        anchors - starts,
    )
    return Fragments(
        labels,
        build_suffix_rows(data, starts, stops - starts, max_fragment_length(length)),
    )


def iter_window_fragments(fragments: Fragments, length: int) -> Iterator[Fragments]:
    """Yield one fragment per window, in partitions of about ``WINDOWS_PER_SORT`` that keep equal windows together."""
    width = fragments.rows.shape[1]
    window_counts = fragments.lengths - length + 1
    num_partitions = window_counts.sum() // WINDOWS_PER_SORT + 1
    partition_ids = (anchor_hashes(fragments, length) >> POSITION_BITS).astype(
        np.int64
    ) % num_partitions
    for partition_id in np.unique(partition_ids):
        indices = np.flatnonzero(partition_ids == partition_id)
        labels, rows = fragments.take(indices)
        starts = expand_ranges(np.arange(len(rows)) * width, window_counts[indices])
        labels = labels.repeat(window_counts[indices])
        labels["start"] += starts % width
        labels["anchor"] -= (starts % width).astype(np.uint8)
        yield Fragments(
            labels,
            build_suffix_rows(
                rows.ravel(), starts, np.full(len(starts), length), width - 1
            ),
        )


def hash_substrings(
    fragments: Fragments, offsets: np.ndarray | int, size: int
) -> np.ndarray:
    """Hash the ``size`` bytes at the given offset in each fragment."""
    starts = np.arange(len(fragments.rows)) * fragments.rows.shape[1] + offsets
    return _hash_strings(fragments.rows.ravel(), starts, size)


def anchor_hashes(fragments: Fragments, length: int) -> np.ndarray:
    """Hash each fragment's anchor. Fragments that share a window get the same hash."""
    return hash_substrings(fragments, fragments.labels["anchor"], anchor_length(length))


def deduplicate_fragments(
    fragments: Fragments, length: int
) -> tuple[Fragments, np.ndarray]:
    """Drop fragments that duplicate one from a document with a smaller id. Return the rest and the dropped spans."""
    is_duplicate = np.zeros(len(fragments.labels), bool)
    candidates = _find_candidate_fragments(fragments, length)
    is_duplicate[candidates] = _has_earlier_duplicate(fragments.take(candidates))
    return fragments.take(np.flatnonzero(~is_duplicate)), merge_spans(
        fragments.spans()[is_duplicate]
    )


def find_repeated_spans(fragments: Fragments, length: int) -> np.ndarray:
    """Return the merged spans of all windows that also occur in a document with a smaller id.

    Whole fragments are deduplicated first, so only the earliest copy of a repeated passage is expanded into windows.
    """
    fragments, duplicate_spans = deduplicate_fragments(fragments, length)
    partitions = iter_window_fragments(
        fragments.take(_find_candidate_fragments(fragments, length)), length
    )
    window_spans = [
        merge_spans(windows.spans()[_has_earlier_duplicate(windows)])
        for windows in partitions
    ]
    return merge_spans(np.concatenate([duplicate_spans, *window_spans]))


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans within each document."""
    spans = spans[np.lexsort((spans["start"], spans["doc_id"]))]
    doc_base = np.cumsum(run_start_mask(spans["doc_id"])) << 32
    running_max_stop = np.maximum.accumulate(doc_base + spans["stop"])
    group_starts = np.flatnonzero(
        doc_base + spans["start"] > np.append(0, running_max_stop)[:-1]
    )
    merged = spans[group_starts]
    merged["stop"] = np.maximum.reduceat(spans["stop"], group_starts)
    return merged


def _valid_byte_mask(rows: np.ndarray) -> np.ndarray:
    """Return a mask of the string bytes in ``build_suffix_rows`` output, excluding padding and the length byte."""
    return np.arange(rows.shape[1]).astype(np.uint8) < rows[:, -1:]


def _has_earlier_duplicate(fragments: Fragments) -> np.ndarray:
    """Return a mask of the strings that have a duplicate in the suffix array from a document with a smaller id."""
    order, is_group_start = deep_shallow_sort(fragments.rows)
    doc_ids = fragments.labels["doc_id"][order]
    has_earlier = np.empty(len(order), bool)
    has_earlier[order] = (
        doc_ids
        > np.minimum.reduceat(doc_ids, np.flatnonzero(is_group_start))[
            np.cumsum(is_group_start) - 1
        ]
    )
    return has_earlier


def _find_candidate_fragments(fragments: Fragments, length: int) -> np.ndarray:
    """Return the indices of fragments whose anchor, doubled in length leftward or rightward, is in another document.

    The other fragments share no window with another document and need no sorting. A hash collision only adds work.
    """
    size = anchor_length(length)
    anchors = fragments.labels["anchor"].astype(np.int64)
    index_bits = np.uint64(len(anchors).bit_length())
    lengths = fragments.lengths
    doc_ids = np.ascontiguousarray(fragments.labels["doc_id"])
    is_candidate = np.zeros(len(anchors), bool)
    for offsets in (anchors - size, anchors):
        in_bounds = (offsets >= 0) & (offsets + 2 * size <= lengths)
        hashes = hash_substrings(fragments, offsets * in_bounds, 2 * size)[in_bounds]
        keys = np.sort(
            hashes >> index_bits << index_bits
            | np.flatnonzero(in_bounds).astype(np.uint64)
        )
        order = (keys - (keys >> index_bits << index_bits)).astype(np.int64)
        group_ids = np.cumsum(run_start_mask(keys >> index_bits))
        has_multiple_docs = np.zeros(len(keys) + 1, bool)
        has_multiple_docs[
            group_ids[run_start_mask(doc_ids[order]) & ~run_start_mask(group_ids)]
        ] = True
        is_candidate[order[has_multiple_docs[group_ids]]] = True
    return np.flatnonzero(is_candidate)


def _hash_strings(
    data: np.ndarray, starts: np.ndarray | slice, size: int
) -> np.ndarray:
    """Hash the ``size`` bytes at each start offset. The high bits of each hash are well mixed."""
    if size < 8 or len(data) < 8:
        data = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = (uint64_view[starts] << np.uint64(8 * max(8 - size, 0))) * GOLDEN_RATIO_64
    for offset in range(8, size, 8):
        hashes ^= hashes >> np.uint64(29)
        hashes += uint64_view[min(offset, size - 8) :][starts]
        hashes *= GOLDEN_RATIO_64
    return hashes


def _anchor_runs(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and anchor offsets of each run of windows sharing an anchor. Each document starts a new run."""
    size = anchor_length(length)
    candidates_per_window = length - size + 1
    is_doc_start = np.zeros(len(data) + 1, bool)
    is_doc_start[offsets.clip(0, len(data))] = True
    position_mask = (np.uint64(1) << POSITION_BITS) - np.uint64(1)
    positions = np.arange(WINDOWS_PER_BATCH + candidates_per_window, dtype=np.uint64)
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.int64)]
    for batch_start in range(0, len(data) - length + 1, WINDOWS_PER_BATCH):
        batch = data[batch_start : batch_start + WINDOWS_PER_BATCH + length - 1]
        min_hashes = _hash_strings(batch, slice(len(batch) - size + 1), size)
        min_hashes &= ~position_mask
        min_hashes |= positions[: len(min_hashes)]
        covered = 1
        while covered < candidates_per_window:
            step = min(covered, candidates_per_window - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        run_starts = np.flatnonzero(
            run_start_mask(min_hashes)
            | is_doc_start[batch_start : batch_start + len(min_hashes)]
        )
        starts.append(batch_start + run_starts)
        anchors.append(
            batch_start + (min_hashes[run_starts] & position_mask).astype(np.int64)
        )
    return np.concatenate(starts), np.concatenate(anchors)
