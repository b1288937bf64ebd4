"""Byte-level BPE pre-tokenization, vectorized over byte arrays instead of using a regular expression.

A piece (pre-token) is a special token, an English contraction, or a run of letters, digits or other symbols with an
optional leading space. A whitespace run is also a piece, excluding its last character if a word follows.
"""

import re
from collections.abc import Callable, Collection, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import pre_tokenizers

from episurv.llm.arrays import to_byte_buffer, from_byte_buffer

UNKNOWN, LETTER, DIGIT, SIGN, WHITE = range(5)
SPACE, APOSTROPHE = b" '"
CONTRACTIONS = (b"s", b"t", b"m", b"d", b"re", b"ve", b"ll")
# Maximum lookahead in bytes needed to determine a piece boundary, unless a special token is longer.
LOOKAHEAD = 8


def is_plain_byte_level_bpe(config: dict) -> bool:
    """Whether a parsed ``tokenizers`` file is a plain byte-level BPE, whose tokens spell out these pieces."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and model.get("type") == "BPE"
        and model["vocab"].keys() >= set(pre_tokenizers.ByteLevel.alphabet())
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
        and len({token["normalized"] for token in config["added_tokens"]}) < 2
    )


class ByteLevelPreTokenizer:
    """Splits valid UTF-8 like the ``ByteLevel`` pre-tokenizer, after isolating the ``special_tokens``."""

    def __init__(self, special_tokens: Collection[bytes] = ()) -> None:
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if special_tokens
            else None
        )
        self._margin = LOOKAHEAD + max(map(len, special_tokens), default=0)
        self._kinds = np.full(0x110000, UNKNOWN, np.uint8)
        self._kinds_of(np.arange(128))

    def encode_by_piece(
        self,
        texts: pa.Array,
        encode_fn: Callable[[pa.Array], pa.Array],
        id_type: np.dtype,
        window_bytes: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and text offsets, calling ``encode_fn`` on each window's distinct pieces."""
        data, offsets = to_byte_buffer(texts)
        ids = bytearray()
        id_offsets = np.zeros(len(offsets), np.int64)
        for boundaries in self.cuts(data, offsets, window_bytes):
            pieces = from_byte_buffer(data, boundaries).dictionary_encode()
            id_lists = encode_fn(pieces.dictionary).take(pieces.indices)
            id_offsets += id_lists.offsets.to_numpy()[
                np.searchsorted(boundaries[:-1], offsets)
            ]
            ids += id_lists.flatten().to_numpy().data
        return np.frombuffer(ids, id_type), id_offsets

    def cuts(
        self, data: np.ndarray, offsets: np.ndarray, window_bytes: int
    ) -> Iterator[np.ndarray]:
        """Yield the piece boundaries of concatenated texts, one window at a time. Each ends where the next starts.

        A window may end in the middle of a text. Its size is about ``window_bytes``, unless a single piece is longer.
        """
        start, size = 0, window_bytes
        while start < len(data):
            stop = start + size if start + size + size // 4 < len(data) else len(data)
            text_starts = (
                offsets[slice(*np.searchsorted(offsets, [start, stop]))] - start
            )
            boundaries = start + self._cut_window(data[start:stop], text_starts)
            boundaries = (
                boundaries
                if stop == len(data)
                else boundaries[: np.searchsorted(boundaries, stop - self._margin)]
            )
            if len(boundaries) > 1:
                yield boundaries
            start, size = (
                (boundaries[-1], window_bytes)
                if len(boundaries) > 1
                else (start, 2 * size)
            )

    def _cut_window(self, data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        text_bounds = [0, *text_starts.tolist(), len(data)]
        special_spans = []
        if self._special and self._special.search(data):
            special_spans = [
                match.span()
                for span in pairwise(text_bounds)
                for match in self._special.finditer(data, *span)
            ]
        is_hard_boundary = np.zeros(len(data) + LOOKAHEAD, bool)
        is_hard_boundary[np.concatenate([text_bounds, *special_spans])] = True
        padded = np.append(data, np.zeros(LOOKAHEAD, np.uint8))
        char_classes, multibyte_spaces = self._byte_kinds(padded)
        is_whitespace = char_classes == WHITE

        is_boundary = is_hard_boundary.copy()
        is_boundary[1:] |= (char_classes[1:] != char_classes[:-1]) & (
            padded[:-1] != SPACE
        )
        before_word = is_whitespace[:-1] & ~is_whitespace[1:] & ~is_hard_boundary[1:]
        first_bytes, last_bytes = multibyte_spaces
        before_word[first_bytes], before_word[last_bytes] = (
            before_word[last_bytes],
            False,
        )
        is_boundary[:-1] |= before_word

        apostrophes = np.flatnonzero(is_boundary & (padded == APOSTROPHE))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[
                    (padded[matches + offset] == letter)
                    & ~is_hard_boundary[matches + offset]
                ]
            is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        for start, end in special_spans:
            is_boundary[start + 1 : end] = False
        return np.flatnonzero(is_boundary[: len(data) + 1])

    def _byte_kinds(self, padded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each byte's character class, and the first and last byte index of each non-ASCII whitespace."""
        char_classes = self._kinds[padded]
        lead_idx = np.flatnonzero(padded >= 0xC0)
        n_trailing = 1 + (padded[lead_idx] >= 0xE0) + (padded[lead_idx] >= 0xF0)
        code_points = padded[lead_idx] & (0x3F >> n_trailing)
        for offset in (1, 2, 3):
            code_points = np.where(
                offset <= n_trailing,
                code_points << 6 | padded[lead_idx + offset] & 0x3F,
                code_points,
            )
        multibyte_classes = self._kinds_of(code_points)
        for offset in (0, 1, 2, 3):
            char_classes[lead_idx + np.minimum(offset, n_trailing)] = multibyte_classes
        return (
            char_classes,
            np.stack([lead_idx, lead_idx + n_trailing])[:, multibyte_classes == WHITE],
        )

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Return the character class of each code point.

        Each Unicode release adds letters, so classes are determined by probing ``tokenizers`` and then cached.
        """
        pre_tokenize = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code_point in np.unique(code_points[self._kinds[code_points] == UNKNOWN]):
            is_same_class = [
                len(pre_tokenize(probe + chr(code_point))) == 1 for probe in "a1!"
            ]
            self._kinds[code_point] = np.select(
                is_same_class, [LETTER, DIGIT, SIGN], WHITE
            )
        return self._kinds[code_points]
