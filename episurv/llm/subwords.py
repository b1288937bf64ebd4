"""Featurize texts as bags of hashed words and character n-grams, hashing each distinct word once per window.

Texts are processed in windows, words in chunks of characters and vectors in blocks of columns, so memory usage does
not grow with text length or model width.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from episurv.llm.arrays import (
    to_byte_buffer,
    expand_ranges,
    mix64,
    lengths_to_offsets,
    segment_sum,
)

CHARACTERS_PER_PASS = 1 << 17
COLUMNS_PER_PASS = 32


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. The words of text ``i`` are ``distinct[codes[offsets[i] : offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class SubwordFeaturizer:
    """Hashes a text's non-empty words, and the n-grams of the given ``orders`` of each space-padded word.

    ``words_of`` tokenizes a text column window by window, yielding the rows each window overlaps and its words.
    """

    words_of: Callable[[pa.Array], Iterator[tuple[slice, TokenizedTexts]]]
    orders: Sequence[int]
    bucket_bits: int

    def average(self, texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
        """Return each text's mean feature vector, or zeros if it has no features. ``vectors`` has a row per bucket."""
        sums = np.zeros((len(texts), vectors.shape[1]))
        feature_counts = np.zeros(len(texts), np.int64)
        for rows, (distinct, codes, offsets) in self.words_of(texts):
            for first_column in range(0, vectors.shape[1], COLUMNS_PER_PASS):
                counts, totals = self._sum_by_word(
                    distinct, vectors.T[first_column : first_column + COLUMNS_PER_PASS]
                )
                for column, word_totals in enumerate(totals, first_column):
                    sums[rows, column] += segment_sum(word_totals.take(codes), offsets)
            feature_counts[rows] += segment_sum(counts.take(codes), offsets)
        return sums / np.maximum(feature_counts, 1)[:, None]

    def sparse_rows(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the distinct buckets of each text in a training sample, and their relative frequencies."""
        examples, features = [], []
        for rows, (distinct, codes, offsets) in self.words_of(texts):
            lengths = np.zeros(len(distinct), np.int64)
            buckets = [np.empty(0, np.int32)]
            for word_slice, bounds, chunk_buckets in self._hash(distinct):
                lengths[word_slice] += np.diff(bounds)
                buckets.append(chunk_buckets)
            starts = lengths_to_offsets(lengths)
            buckets = np.concatenate(buckets)
            for row, (start, stop) in enumerate(pairwise(offsets), rows.start):
                row_buckets = buckets[
                    expand_ranges(starts[codes[start:stop]], lengths[codes[start:stop]])
                ]
                features = (
                    np.append(features, row_buckets)
                    if row < len(examples)
                    else row_buckets
                )
                unique_buckets, counts = np.unique(features, return_counts=True)
                examples[row:] = [
                    (
                        unique_buckets,
                        (counts / max(len(features), 1)).astype(np.float32),
                    )
                ]
        return examples

    def _sum_by_word(
        self, words: pa.Array, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        counts = np.zeros(len(words), np.int64)
        totals = np.zeros((len(columns), len(words)))
        for word_slice, bounds, buckets in self._hash(words):
            counts[word_slice] += np.diff(bounds)
            totals[:, word_slice] += [
                segment_sum(column.take(buckets), bounds) for column in columns
            ]
        return counts, totals

    def _hash(self, words: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """For each chunk of characters, yield the slice of words it overlaps, their bucket offsets and the buckets."""
        padded = pc.binary_join_element_wise(
            "", words, "", pc.if_else(pc.equal(words, ""), "", " ")
        )
        offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
        max_order = max(self.orders)
        joined = str(to_byte_buffer(padded)[0], "utf-8")
        shift = np.uint64(64 - self.bucket_bits)
        word_hashes = np.zeros(len(words), np.uint64)
        for start in range(0, offsets[-1], CHARACTERS_PER_PASS):
            size = min(CHARACTERS_PER_PASS, offsets[-1] - start)
            word_slice = slice(
                np.searchsorted(offsets, start, side="right") - 1,
                np.searchsorted(offsets, start + size),
            )
            ends = offsets[1:][word_slice] - start
            bounds = np.append(0, np.minimum(ends, size))
            remaining = ends.repeat(np.diff(bounds)) - np.arange(size)
            chunk = joined[start : start + size + max_order].ljust(size + max_order)
            characters = np.frombuffer(chunk.encode("utf-32-le"), "<u4").astype(
                np.uint64
            )

            # One row per character: the n-grams starting there, plus the whole word at its last character.
            buckets = np.zeros((size, len(self.orders) + 1), np.int32)
            hashes = np.zeros(size, np.uint64)
            valid_masks = [
                *(remaining >= order for order in self.orders),
                remaining == 1,
            ]
            for order in range(1, max_order + 1):
                hashes = mix64(hashes + characters[order - 1 : order - 1 + size])
                if order in self.orders:
                    buckets[:, self.orders.index(order)] = hashes >> shift
            word_hashes[word_slice] += segment_sum(
                mix64(mix64(characters[:size]) + remaining.astype(np.uint64)), bounds
            )
            buckets[:, -1] = (mix64(word_hashes[word_slice]) >> shift).repeat(
                np.diff(bounds)
            )
            yield word_slice, lengths_to_offsets(sum(valid_masks, np.uint8(0)))[
                bounds
            ], buckets[np.column_stack(valid_masks)]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace. Null texts are treated as empty."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = word_lists.flatten().dictionary_encode()
    distinct = encoded.dictionary.cast(pa.string())
    codes = encoded.indices.to_numpy()
    is_word = codes != distinct.index("").as_py()
    return TokenizedTexts(
        distinct,
        codes[is_word],
        lengths_to_offsets(is_word)[
            lengths_to_offsets(word_lists.value_lengths().to_numpy())
        ],
    )
