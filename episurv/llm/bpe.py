"""Byte-pair encoding (Sennrich et al., 2016) and decoding. Encoding uses an inverted index of pair occurrences.

Instead of merging word by word, each task concatenates the distinct words in a window of its partition into a linked
list of byte tokens, and indexes the positions of every adjacent pair that has a merge rule. It then applies the
matching rules in ascending rank order. Each rule is applied at all of its positions at once, and only the position
lists of the newly created pairs are updated. New pairs always have a higher rank, so no rule is processed twice.

Vocabularies are loaded from ``tokenizers`` files or ``tiktoken`` rank files, and token ids match those libraries.
No shuffle is required.
"""

import json
from base64 import b64decode
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from episurv.llm.arrays import (
    GOLDEN_RATIO_64,
    to_byte_buffer,
    lengths_to_offsets,
    release_memory,
    run_start_mask,
)
from episurv.llm.word_pieces import ByteLevelPreTokenizer, is_plain_byte_level_bpe

# Byte-level vocabularies map these bytes to the same code point, and all others to consecutive ones from U+0100.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Input bytes covered by one pair index. The index uses up to 50x as much memory when every word is distinct.
WINDOW_BYTES = 2 << 20
PAIRS_PER_BATCH = 1 << 18
# Sentinel for a missing rule, a word separator, or a token that was merged into its predecessor.
NO_TOKEN = -1


@dataclass(frozen=True)
class BytePairCodec:
    """Byte-level BPE encoder and decoder.

    ``spellings`` maps token ids to bytes, and ``byte_ids`` maps single bytes to token ids. ``rules`` holds the merge
    rules in rank order, one (left id, right id, merged id) row each.
    """

    spellings: pa.Array
    byte_ids: np.ndarray
    rules: np.ndarray
    special_ids: dict[bytes, int]

    @classmethod
    def from_file(cls, tokenizer_file: str) -> "BytePairCodec":
        """Load a byte-level BPE, ignoring its padding and truncation settings. Other tokenizer types are rejected."""
        config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        if not is_plain_byte_level_bpe(config):
            raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE")
        vocab = config["model"]["vocab"]
        merges = config["model"]["merges"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        rules = np.array(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
            np.int32,
        ).reshape(-1, 3)
        merge_rank = np.full(max(vocab.values()) + 1, NO_TOKEN)
        np.maximum.at(merge_rank, rules[:, 2], np.arange(len(rules)))
        if (merge_rank[rules[:, :2]].T >= np.arange(len(rules))).any() or len(
            np.unique(rules, axis=0)
        ) < len(rules):
            raise ValueError(
                f"{tokenizer_file} repeats a rule, or has one that ranks before a rule making its parts"
            )

        unprintable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
        char_to_byte = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
            chr(256 + i): byte for i, byte in enumerate(unprintable)
        }
        special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            i: bytes(map(char_to_byte.get, token))
            for token, i in vocab.items()
            if char_to_byte.keys() >= set(token)
        }
        byte_ids = np.array(
            [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
            np.int32,
        )
        return cls(
            _build_decode_table(id_to_bytes, special_ids), byte_ids, rules, special_ids
        )

    @classmethod
    def from_rank_file(
        cls, rank_file: str, special_tokens: Mapping[str, int] | None = None
    ) -> "BytePairCodec":
        """Load a vocabulary of Base64-encoded tokens and their ranks, which are also their ids.

        Rank files contain no merge rules. Each token's rule is derived by merging its bytes using all lower ranks,
        and the file is rejected if more than two parts remain. The format specifies neither ``special_tokens`` nor
        a pre-tokenizer, so the vocabulary must be compatible with the pre-tokenizer in ``word_pieces``.
        """
        fields = Path(rank_file).read_bytes().split()
        ranks = {
            b64decode(token): int(rank)
            for token, rank in zip(fields[::2], fields[1::2], strict=True)
        }
        id_to_bytes = {rank: token for token, rank in ranks.items()}
        special_ids = {
            content.encode(): token_id
            for content, token_id in (special_tokens or {}).items()
        }
        byte_ids = np.array(
            [ranks.get(bytes([byte]), NO_TOKEN) for byte in range(256)], np.int32
        )
        if NO_TOKEN in byte_ids or len({*id_to_bytes, *special_ids.values()}) < len(
            ranks
        ) + len(special_ids):
            raise ValueError(
                f"{rank_file} lacks a single byte, or two tokens share an id"
            )
        rules = [
            _derive_merge_rule(token, ranks)
            for _, token in sorted(id_to_bytes.items())
            if len(token) > 1
        ]
        return cls(
            _build_decode_table(id_to_bytes, special_ids),
            byte_ids,
            np.array(rules, np.int32).reshape(-1, 3),
            special_ids,
        )

    def encode(self, text: Column, special_tokens_as_text: bool = False) -> Column:
        """Encode text as an array of token ids without adding special tokens. Null or empty text gives an empty array.

        Special token strings in the text are encoded as those tokens unless ``special_tokens_as_text`` is set.
        Invalid UTF-8 is replaced with U+FFFD. Text of any length is processed in windows, except that a single word
        longer than a window is indexed whole.
        """

        @F.arrow_udf("array<int>")
        def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(BatchEncoder(self, special_tokens_as_text).encode, batches)
            release_memory()

        return encode_texts(F.make_valid_utf8(text))

    def decode(self, ids: Column) -> Column:
        """Decode an array of token ids to text, including special tokens. A null or empty array gives an empty string.

        Null and unknown ids are skipped. Invalid UTF-8, e.g. from ids truncated mid-character, is replaced with U+FFFD.
        """

        @F.arrow_udf("string")
        def decode_ids(id_lists: pa.Array) -> pa.Array:
            return self.decode_batch(id_lists)

        return decode_ids(ids)

    def round_trip(self, text: Column) -> Column:
        """Encode and decode text, returning a struct of the token ``ids`` and the ``decoded`` text.

        Equivalent to ``encode`` followed by ``decode``, but uses one Python worker per task instead of two.
        """

        @F.arrow_udf("struct<ids: array<int>, decoded: string>")
        def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in map(BatchEncoder(self).encode, batches):
                yield pa.StructArray.from_arrays(
                    [ids, self.decode_batch(ids)], ["ids", "decoded"]
                )
            release_memory()

        return encode_and_decode(F.make_valid_utf8(text))

    def decode_batch(self, id_lists: pa.Array) -> pa.Array:
        """Decode an Arrow batch of token id lists. This is the executor-side implementation of ``decode``."""
        ids = id_lists.flatten().fill_null(NO_TOKEN).to_numpy()
        unknown_id = len(self.spellings) - 1
        data, token_offsets = to_byte_buffer(
            self.spellings.take(
                np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
            )
        )
        text_offsets = token_offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        return pa.array(
            [
                str(data[start:stop], "utf-8", "replace")
                for start, stop in pairwise(text_offsets)
            ],
            pa.utf8(),
        )


def _build_decode_table(
    id_to_bytes: dict[int, bytes], special_ids: dict[bytes, int]
) -> pa.Array:
    """Build the lookup table from token id to bytes, with a trailing empty entry for unknown ids."""
    all_tokens = id_to_bytes | {
        token_id: content for content, token_id in special_ids.items()
    }
    return pa.array(
        [all_tokens.get(token_id, b"") for token_id in range(max(all_tokens) + 2)],
        pa.large_binary(),
    )


def _derive_merge_rule(token: bytes, ranks: dict[bytes, int]) -> tuple[int, int, int]:
    parts = [bytes([byte]) for byte in token]
    token_rank = ranks[token]
    while len(parts) > 2:
        rank, pos = min(
            (ranks.get(left + right, token_rank), i)
            for i, (left, right) in enumerate(pairwise(parts))
        )
        if rank >= token_rank:
            raise ValueError(f"no merge of tokens of lower rank makes {token!r}")
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return ranks[parts[0]], ranks[parts[1]], token_rank


class BatchEncoder:
    """Executor-side implementation of ``BytePairCodec.encode``."""

    def __init__(
        self, codec: BytePairCodec, special_tokens_as_text: bool = False
    ) -> None:
        self._codec = codec
        self._ranks = _RankTable(codec.rules)
        self._special_ids = {} if special_tokens_as_text else codec.special_ids
        self._cutter = ByteLevelPreTokenizer(self._special_ids)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        ids, offsets = self._cutter.encode_by_piece(
            texts, self._encode_words, np.int32, WINDOW_BYTES
        )
        return pa.ListArray.from_arrays(offsets, ids)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffer(words)
        tokens = np.insert(self._codec.byte_ids[data], offsets, NO_TOKEN)
        separators = offsets + np.arange(len(offsets))
        for content, token_id in self._special_ids.items():
            if (word_idx := words.index(content).as_py()) >= 0:
                tokens[separators[word_idx] + 1 : separators[word_idx + 1]] = [
                    token_id
                ] + [NO_TOKEN] * (len(content) - 1)
        _PairIndex(tokens, self._ranks).apply(self._codec.rules)
        token_positions = np.flatnonzero(tokens != NO_TOKEN)
        return pa.ListArray.from_arrays(
            np.searchsorted(token_positions, separators), tokens[token_positions]
        )


class _RankTable:
    """Hash table from token id pair to merge rank, with linear probing and vectorized lookups."""

    def __init__(self, rules: np.ndarray) -> None:
        self._shift = np.uint64(61 - len(rules).bit_length())
        keys = self._key(rules[:, 0], rules[:, 1])
        order = np.argsort(self._slot(keys))
        indices = np.arange(len(keys))
        slots = np.maximum.accumulate(self._slot(keys)[order] - indices) + indices
        self._keys = np.zeros((1 << 64 - int(self._shift)) + len(keys), np.int64)
        self._ranks = np.full(len(self._keys), NO_TOKEN, np.int32)
        self._keys[slots], self._ranks[slots] = keys[order], order

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or ``NO_TOKEN`` if it has no rule."""
        keys = self._key(left, right)
        slots = self._slot(keys)
        pending = np.flatnonzero(
            (self._keys[slots] != keys) & (self._ranks[slots] != NO_TOKEN)
        )
        while len(pending):
            slots[pending] = next_slots = slots[pending] + 1
            pending = pending[
                (self._keys[next_slots] != keys[pending])
                & (self._ranks[next_slots] != NO_TOKEN)
            ]
        return self._ranks[slots]

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left * np.int64(1 << 32) + right

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * GOLDEN_RATIO_64 >> self._shift).view(np.int64)


class _PairIndex:
    """Doubly linked list of ``tokens``, with an inverted index from merge rank to pair positions.

    ``tokens`` must begin and end with ``NO_TOKEN``. Deletion is lazy: positions invalidated by a merge stay in the
    index and are skipped when their rank is processed.
    """

    def __init__(self, tokens: np.ndarray, ranks: _RankTable) -> None:
        self._tokens, self._ranks = tokens, ranks
        self._before, self._after = (
            np.arange(step, len(tokens) + step, dtype=np.int32) for step in (-1, 1)
        )
        self._rank_at = np.full(len(tokens), NO_TOKEN, np.int32)
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        is_pair = (tokens[:-1] != NO_TOKEN) & (tokens[1:] != NO_TOKEN)
        for start in range(0, len(is_pair), PAIRS_PER_BATCH):
            self._enter(
                start + np.flatnonzero(is_pair[start : start + PAIRS_PER_BATCH])
            )

    def apply(self, rules: np.ndarray) -> None:
        """Merge the tokens in place until no merge rule applies."""
        while self._active:
            rank = heappop(self._active)
            positions = np.concatenate(self._positions.pop(rank), dtype=np.intp)
            if len(positions := positions[self._rank_at[positions] == rank]):
                left, right, merged_id = rules[rank].tolist()
                self._merge(
                    (
                        self._from_the_left(np.sort(positions))
                        if left == right
                        else positions
                    ),
                    merged_id,
                )

    def _from_the_left(self, places: np.ndarray) -> np.ndarray:
        """Resolve overlapping pairs in each run of equal tokens by keeping every other pair, starting from the left."""
        indices = np.arange(len(places))
        is_run_start = np.append(True, self._after[places[:-1]] != places[1:])
        return places[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

    def _merge(self, places: np.ndarray, merged_id: int) -> None:
        right_positions = self._after[places].astype(np.intp)
        next_positions = self._after[right_positions]
        (
            self._tokens[places],
            self._tokens[right_positions],
            self._rank_at[right_positions],
        ) = (merged_id, NO_TOKEN, NO_TOKEN)
        # Read before relinking: a predecessor that was also just merged is NO_TOKEN, so the new pair is indexed once.
        prev_positions = self._before[places]
        self._after[places], self._before[next_positions] = next_positions, places
        self._enter(np.concatenate([prev_positions, places]))

    def _enter(self, places: np.ndarray) -> None:
        """Add the pairs that start at the given positions to the index."""
        self._rank_at[places] = ranks = self._ranks.of(
            self._tokens[places], self._tokens[self._after[places]]
        )
        entries = np.sort((ranks * np.int64(1 << 32) + places)[ranks != NO_TOKEN])
        ranks = entries >> 32
        places = entries.astype(np.int32)
        starts = np.flatnonzero(run_start_mask(ranks))
        for rank, (start, stop) in zip(
            ranks[starts].tolist(),
            pairwise([*starts.tolist(), len(ranks)]),
            strict=True,
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heappush(self._active, rank)
            self._positions[rank].append(places[start:stop])
