"""NumPy and Arrow helpers for ragged arrays: variable-length segments stored contiguously in one flat array."""

import ctypes
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Fibonacci hashing multiplier (2**64 / golden ratio). It is odd and mixes every input bit into the high bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
# Process text in chunks of this size, because intermediate arrays are about 20x larger than the input.
CHUNK_BYTES = 4 << 20
# Lookup table indexed by byte value: True for ASCII whitespace.
IS_WHITESPACE = np.array([bytes([value]).isspace() for value in range(256)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with a bijective bit mixer."""
    mixed = values * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    mixed *= GOLDEN_RATIO_64
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices ``start, start + 1, ...`` of all ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the rows of each segment. Empty segments sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], axis=0)
    return sums


def chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Split an array into slices of whole texts, each at most ``CHUNK_BYTES`` plus one text, to bound memory."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    boundaries = [*np.flatnonzero(run_start_mask(starts // CHUNK_BYTES)), len(texts)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    binary_array = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = binary_array.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from a byte buffer and 64-bit offsets."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def iter_text_windows(
    texts: pa.Array, is_split_byte: np.ndarray = IS_WHITESPACE
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield windows of about ``CHUNK_BYTES`` as (row slice, one fragment per row), splitting texts if necessary.

    ``is_split_byte`` is a lookup table of the byte values before which a text may be split. Nulls are treated as empty.
    """
    data, offsets = to_byte_buffer(texts)
    start = start_row = 0
    while start_row < len(texts):
        stop = min(start + CHUNK_BYTES, len(data))
        end_row = len(texts) if stop == len(data) else np.searchsorted(offsets, stop)
        while (
            len(
                lookahead := is_split_byte[
                    data[stop : min(stop + 4096, offsets[end_row])]
                ]
            )
            and not lookahead[0]
        ):
            stop += lookahead.argmax() or len(lookahead)
        fragments = from_byte_buffer(
            data[start:stop], offsets[start_row : end_row + 1].clip(start, stop) - start
        )
        yield slice(start_row, end_row), fragments.view(pa.large_string()).cast(
            pa.string()
        )
        start = stop
        start_row = end_row - (stop < offsets[end_row])


def release_memory() -> None:
    """Return freed memory to the OS, because the task's Python worker stays alive alongside those of later stages."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)
