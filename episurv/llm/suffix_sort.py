"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) within a single task.

Multikey quicksort orders suffixes by their first ``SHALLOW_SYMBOLS`` symbols, which fully sorts most of them. The
remaining groups share a long prefix and are sorted with blind tries, which skip the common prefix and compare only
the bytes where a group branches. A symbol is eight bytes, and each step is vectorized across all unsorted groups.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from episurv.llm.arrays import run_start_mask

SYMBOL_BYTES = 8
SHALLOW_SYMBOLS = 2
MAX_LENGTH = 255


def padded_row_width(max_length: int) -> int:
    """Return the bytes needed for a string and its length byte, rounded up to whole symbols."""
    return (max_length // SYMBOL_BYTES + 1) * SYMBOL_BYTES


def build_suffix_rows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, max_length: int
) -> np.ndarray:
    """Return the first ``lengths`` bytes of the suffixes of ``data`` at ``starts`` as fixed-width rows.

    Each row is zero-padded and ends with its length, so rows compare exactly as the byte strings do.
    """
    width = padded_row_width(max_length)
    rows = sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )[starts]
    masks = (np.arange(width) < np.arange(max_length + 1)[:, None]) * np.uint8(255)
    rows &= masks.take(lengths, axis=0)
    rows[:, -1] = lengths
    return rows


def deep_shallow_sort(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of ``build_suffix_rows`` output, and a mask of entries that differ from the previous."""
    order = np.arange(len(rows))
    is_group_start = order == 0
    _multikey_quicksort(
        rows.view(">u8")[:, :SHALLOW_SYMBOLS].astype(np.uint64), order, is_group_start
    )
    _blind_trie_sort(rows, order, is_group_start)
    return order, is_group_start


def _group_starts_and_sizes(
    is_group_start: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and size of each group."""
    starts = np.flatnonzero(is_group_start)
    return starts, np.diff(starts, append=len(is_group_start))


def _non_singleton_mask(is_group_start: np.ndarray) -> np.ndarray:
    """Return a mask of the positions whose group has more than one member."""
    return ~(
        is_group_start & np.append(is_group_start[1:], True)[: len(is_group_start)]
    )


def _split_groups(
    order: np.ndarray,
    is_group_start: np.ndarray,
    positions: np.ndarray,
    branches: np.ndarray,
) -> np.ndarray:
    """Split the groups at ``positions`` in place by ``branches`` (0 to 255), and return the reordered branches."""
    keys = np.cumsum(is_group_start[positions]) << 8 | branches
    shift = len(positions).bit_length()
    packed = np.sort(keys << shift | np.arange(len(positions)))
    order[positions] = order[positions[packed & (1 << shift) - 1]]
    is_group_start[positions] = run_start_mask(packed >> shift)
    return packed >> shift & 255


def _multikey_quicksort(
    symbols: np.ndarray, order: np.ndarray, is_group_start: np.ndarray
) -> None:
    """Three-way partition each group around a pivot symbol, advancing to the next symbol in the equal partition."""
    rng = np.random.default_rng(0)
    positions = np.flatnonzero(_non_singleton_mask(is_group_start))
    depth = np.zeros(len(positions), np.int64)
    while len(positions):
        starts, sizes = _group_starts_and_sizes(is_group_start[positions])
        keys = symbols[order[positions], depth]
        pivots = np.sort(
            keys[starts + rng.integers(sizes, size=(3, len(sizes)))], axis=0
        )[1].repeat(sizes)
        depth += (
            _split_groups(
                order,
                is_group_start,
                positions,
                (keys >= pivots).astype(np.uint8) + (keys > pivots),
            )
            == 1
        )
        is_active = _non_singleton_mask(is_group_start[positions]) & (
            depth < symbols.shape[1]
        )
        positions = positions[is_active]
        depth = depth[is_active]


def _blind_trie_sort(
    rows: np.ndarray, order: np.ndarray, is_group_start: np.ndarray
) -> None:
    """Build each group's blind trie level by level, keeping the leaves sorted.

    A node skips to the first byte at which any of its suffixes differs from its first suffix, and has one child per
    value of that byte. A node whose suffixes are all equal is a leaf.
    """
    width = rows.shape[1]
    positions = np.flatnonzero(_non_singleton_mask(is_group_start))
    while len(positions):
        starts, sizes = _group_starts_and_sizes(is_group_start[positions])
        members = rows.take(order[positions], axis=0)
        differs = members != members[starts].repeat(sizes, axis=0)
        first_mismatch = differs.argmax(axis=1)
        row_indices = np.arange(len(positions))
        skips = np.minimum.reduceat(
            np.where(differs[row_indices, first_mismatch], first_mismatch, width),
            starts,
        ).repeat(sizes)
        is_internal = skips < width
        positions = positions[is_internal]
        _split_groups(
            order,
            is_group_start,
            positions,
            members[row_indices[is_internal], skips[is_internal]],
        )
        positions = positions[_non_singleton_mask(is_group_start[positions])]
