"""Detect periodic runs (tandem repeats), common in generated text and broken scrapes, using seed-and-extend.

When a text is aligned with itself, a run of period q appears as consecutive matches on the diagonal at lag q. Every
qualifying run overlaps itself by a minimum number of words, 16 by default, so it contains a repeated k-gram of that
length. All k-grams in a document are indexed, and each occurrence is paired with the next. Each pair is a seed that is
extended word by word along its diagonal. Tracking the furthest covered position per lag skips seeds that fall inside
an already extended match.

Pairing only consecutive occurrences keeps the number of pairs linear, even for a single repeated word. It finds every
period up to k, because a k-gram that contains a full period cannot recur at a smaller lag. Longer periods guarantee
longer overlaps, so they are seeded by repeatedly doubling k; only k-grams that repeat at one length are indexed at the
next. Runs of every period are found, and no shuffle is needed.
"""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from episurv.llm.arrays import (
    to_byte_buffer,
    from_byte_buffer,
    chunk_slices,
    mix64,
    lengths_to_offsets,
    release_memory,
    run_start_mask,
    iter_text_windows,
)

RUN_FIELDS = ["start", "length", "period"]
RESULT_TYPE = "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"
# Number of k-grams hashed or paired per block. Both steps need several times the memory of the hashes themselves.
BLOCK_GRAMS = 1 << 18


def find_runs(text: Column, min_words: int = 24, min_repeats: int = 3) -> Column:
    """Return a struct of the text's ``runs``, sorted by ``start`` and ``period``, and its ``collapsed`` text.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a maximal span of words whose
    smallest period is ``period`` and whose ``length`` is at least ``min_words`` and at least ``min_repeats`` periods.
    Runs may overlap and nest. The collapsed text drops the words after each run's first period and joins the
    remaining words with single spaces.

    Null, empty or blank text has no runs and collapses to an empty string. Very long texts are split and collapsed in
    windows. A period can be up to a third of the text, so the full index is held in memory, at about 25 bytes per word.
    Rows are processed independently, so duplicate rows do not affect each other.
    """
    if min_repeats < 3:
        raise ValueError("a run must repeat at least three times")

    @F.arrow_udf(RESULT_TYPE)
    def find_runs_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                runs_of_batch(texts[rows], min_words, min_repeats)
                for rows in chunk_slices(texts)
            )
        release_memory()

    return find_runs_udf(text)


def runs_of_batch(
    texts: pa.Array, min_words: int = 24, min_repeats: int = 3
) -> pa.Array:
    """Compute the ``find_runs`` result for one Arrow array of texts."""
    codes, offsets = _encode_words(texts)
    candidate_runs = _extend_seeds(
        codes,
        offsets,
        _find_seeds(codes, offsets, _min_overlap(min_words, min_repeats)),
    )
    valid_runs = [
        run for run in candidate_runs if run[1] >= max(min_words, min_repeats * run[2])
    ]

    keep_mask = np.ones(len(codes), bool)
    for start, length, period in valid_runs:
        keep_mask[start + period : start + length] = False

    starts, lengths, periods = (
        np.array(sorted(valid_runs, key=lambda run: run[::2]), np.int64)
        .reshape(-1, 3)
        .T
    )
    run_offsets = np.searchsorted(starts, offsets)
    starts -= offsets[:-1].repeat(np.diff(run_offsets))
    runs = pa.StructArray.from_arrays([starts, lengths, periods], RUN_FIELDS)
    columns = [
        pa.ListArray.from_arrays(run_offsets, runs),
        _join_retained_words(texts, keep_mask),
    ]
    return pa.StructArray.from_arrays(columns, ["runs", "collapsed"])


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the words in all texts, and each text's offset into it."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.binary_length(token_lists.flatten()).to_numpy() > 0
    return (
        token_lists.flatten().filter(is_word),
        lengths_to_offsets(is_word)[
            lengths_to_offsets(token_lists.value_lengths().to_numpy())
        ],
    )


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the words in all texts, returning a flat array of codes and each text's offset into it."""
    word_counts = np.zeros(len(texts), np.int64)
    encoded_windows = [pa.array([], pa.string()).dictionary_encode()]
    for rows, window_texts in iter_text_windows(texts):
        words, offsets = _split_into_words(window_texts)
        word_counts[rows] += np.diff(offsets)
        encoded_windows.append(words.dictionary_encode())
    codes = pa.chunked_array(encoded_windows).combine_chunks().indices.to_numpy()
    encoded_windows.clear()
    release_memory()
    return codes, lengths_to_offsets(word_counts)


def _join_retained_words(texts: pa.Array, kept: np.ndarray) -> pa.Array:
    """Filter each text's words by the ``kept`` mask and join them with single spaces."""
    output = np.empty(len(to_byte_buffer(texts)[0]), np.uint8)
    byte_lengths = np.zeros(len(texts), np.int64)
    write_pos = 0
    for rows, window_texts in iter_text_windows(texts):
        words, offsets = _split_into_words(window_texts)
        window_mask = kept[: len(words)]
        kept = kept[len(words) :]
        retained_words = pa.LargeListArray.from_arrays(
            lengths_to_offsets(window_mask)[offsets], words.filter(window_mask)
        )
        data, byte_offsets = to_byte_buffer(pc.binary_join(retained_words, " "))
        if byte_lengths[rows.start] and byte_offsets[1]:
            data = np.insert(data, 0, ord(" "))
            byte_lengths[rows.start] += 1
        output[write_pos : write_pos + len(data)] = data
        byte_lengths[rows] += np.diff(byte_offsets)
        write_pos += len(data)
    return (
        from_byte_buffer(output[:write_pos], lengths_to_offsets(byte_lengths))
        .view(pa.large_string())
        .cast(pa.string())
    )


def _min_overlap(min_words: int, min_repeats: int) -> int:
    """Return the minimum number of words by which a qualifying run overlaps itself when shifted by its period."""
    return min(
        max(min_words, min_repeats * period) - period
        for period in range(1, max(min_words, 1) + 1)
    )


def _find_seeds(
    codes: np.ndarray, offsets: np.ndarray, min_overlap: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the positions and lags of recurring k-grams, ordered by seed length and then position.

    Each seed length covers its own range of lags. Lengths are powers of two, so a k-gram's hash can be computed from
    the hashes of its halves. A hash match only identifies a candidate diagonal; extension compares the actual words.
    """
    length = 1 << min_overlap.bit_length() - 1
    covered_lag = 0
    max_period = np.diff(offsets).max(initial=0) // 3
    positions, hashes = _find_repeat_candidates(
        None, _kgram_hashes(codes, offsets, length)
    )
    while len(positions) and covered_lag < max_period:
        yield from _find_recurring_kgrams(positions, hashes, covered_lag, length)
        positions, hashes = _find_repeat_candidates(
            *_double_kgrams(positions, hashes, length)
        )
        length, covered_lag = 2 * length, length


def _block_slices(count: int, least: int = 0) -> Iterator[slice]:
    block_size = max(BLOCK_GRAMS, least)
    return (
        slice(start, min(start + block_size, count))
        for start in range(0, count, block_size)
    )


def _kgram_hashes(codes: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """Hash each k-gram, salted with its document index."""
    hashes = np.empty(max(len(codes) - length + 1, 0), np.uint64)
    for block in _block_slices(len(hashes)):
        start, end = block.start, block.stop + length - 1
        doc_indices = np.arange(len(offsets) - 1, dtype=np.uint64).repeat(
            np.diff(offsets.clip(start, end))
        )
        block_hashes = mix64(doc_indices << 32 | codes[start:end].view(np.uint32))
        for half_length in 1 << np.arange(length.bit_length() - 1):
            block_hashes = (
                mix64(block_hashes[:-half_length]) + block_hashes[half_length:]
            )
        hashes[block] = block_hashes
    return hashes


def _find_repeat_candidates(
    places: np.ndarray | None, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of all repeated k-grams, plus a few false positives. Most texts have very few.

    If ``places`` is None, ``hashes`` has one entry per position. The input arrays are modified in place.
    """
    high_bits = hashes.view(np.uint32)[1::2]
    shift = max(31 - len(hashes).bit_length(), 0)
    is_duplicate_prefix = _duplicate_prefix_mask(high_bits, shift)
    is_candidate = np.empty(len(hashes), bool)
    for block in _block_slices(len(hashes)):
        is_candidate[block] = is_duplicate_prefix[high_bits[block] >> shift]
    places = np.arange(len(hashes), dtype=np.int32) if places is None else places
    return _compact_in_place(places, is_candidate), _compact_in_place(
        hashes, is_candidate
    )


def _duplicate_prefix_mask(values: np.ndarray, shift: int) -> np.ndarray:
    """Return a mask, indexed by ``value >> shift``, that flags the prefixes of duplicated 32-bit values."""
    sorted_values = np.sort(values)
    mask = np.zeros(1 << 32 - shift, bool)
    for block in _block_slices(len(values)):
        block_values = sorted_values[block.start : block.stop + 1]
        mask[block_values[~run_start_mask(block_values)] >> shift] = True
    return mask


def _compact_in_place(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Compute ``values[mask]`` in place, reusing the buffer of ``values``."""
    write_pos = 0
    for block in _block_slices(len(values)):
        selected = values[block][mask[block]]
        values[write_pos : write_pos + len(selected)] = selected
        write_pos += len(selected)
    return values[:write_pos]


def _find_recurring_kgrams(
    places: np.ndarray, hashes: np.ndarray, covered_lag: int, max_lag: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of positions and lags for k-grams whose next occurrence has ``covered_lag < lag <= max_lag``."""
    for block in _block_slices(len(places), least=max_lag):
        window_positions, window_hashes = (
            column[block.start : block.stop + max_lag] for column in (places, hashes)
        )
        if not run_start_mask(np.sort(window_hashes)).all():
            lags = _lags_to_next(window_positions, window_hashes)[
                : block.stop - block.start
            ]
            in_range = (lags > covered_lag) & (lags <= max_lag)
            yield places[block][in_range], lags[in_range]


def _lags_to_next(places: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the lag from each k-gram to its next occurrence, or 0 if there is none."""
    order = np.argsort(hashes, kind="stable")
    lags = np.zeros(len(places), np.int32)
    for block in _block_slices(len(order) - 1):
        current_idx = order[:-1][block]
        next_idx = order[1:][block]
        lags[current_idx] = (places[next_idx] - places[current_idx]) * (
            hashes[current_idx] == hashes[next_idx]
        )
    return lags


def _double_kgrams(
    places: np.ndarray, hashes: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of double-length k-grams with both halves in the input, which is overwritten."""
    has_both_halves = np.empty(len(places), bool)
    for block in _block_slices(len(places)):
        second_half_idx = np.searchsorted(places[:-1], places[block] + length)
        has_both_halves[block] = places[second_half_idx] == places[block] + length
        hashes[block] = mix64(hashes[block]) + hashes[second_half_idx]
    return _compact_in_place(places, has_both_halves), _compact_in_place(
        hashes, has_both_halves
    )


def _extend_seeds(
    codes: np.ndarray,
    offsets: np.ndarray,
    seeds: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[tuple[int, int, int]]:
    """Extend each seed to its maximal periodic span and yield the start, length and lag once per span.

    Seeds with the same lag must arrive in position order. The lag is the span's smallest period, because with a smaller
    period the seed would have recurred earlier.
    """
    furthest_covered: dict[int, int] = {}
    for position, lag in chain.from_iterable(
        zip(*map(memoryview, block), strict=True) for block in seeds
    ):
        if position >= furthest_covered.get(lag, 0):
            next_doc_idx = np.searchsorted(offsets, position, side="right")
            doc_start, doc_end = offsets[next_doc_idx - 1 : next_doc_idx + 1].tolist()
            if position + lag < doc_end:
                forward_len = _matching(
                    codes[position : doc_end - lag], codes[position + lag : doc_end]
                )
                backward_len = _matching(
                    codes[doc_start:position][::-1],
                    codes[doc_start + lag : position + lag][::-1],
                )
                furthest_covered[lag] = position + forward_len + 1
                yield position - backward_len, backward_len + forward_len + lag, lag


def _matching(left: np.ndarray, right: np.ndarray) -> int:
    """Return the common prefix length of two equal-length arrays, comparing exponentially growing blocks."""
    start, block_size = 0, 64
    while start < len(left):
        if (
            mismatches := left[start : start + block_size]
            != right[start : start + block_size]
        ).any():
            return start + int(mismatches.argmax())
        start = start + block_size
        block_size = 4 * block_size
    return len(left)
