"""Batch-encode texts with a ``tokenizers`` vocabulary, caching token ids so frequent words are encoded only once."""

import json
import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from episurv.llm.arrays import to_byte_buffer, from_byte_buffer, lengths_to_offsets
from episurv.llm.word_pieces import ByteLevelPreTokenizer, is_plain_byte_level_bpe

# The character that represents byte 0 in a byte-level vocabulary.
ZERO_BYTE = "\u0100"
WINDOW_BYTES = 1_500_000
# A cache entry takes about ENTRY_BYTES plus twice the word's size in bytes.
MEMO_BYTES, ENTRY_BYTES = 40 << 20, 130
# Uncached words are concatenated before encoding, because most of the tokenizer's cost is per string.
WORDS_PER_STRING = 128
STRINGS_PER_CALL = 32


class Vocabulary(NamedTuple):
    """A JSON-serialized tokenizer and the metadata that tasks need to use it.

    For a plain byte-level BPE in which byte 0 is not part of any merge, ``token_bytes`` holds the byte length of each
    token id, and the tokenizer leaves text splitting to the caller. Otherwise ``token_bytes`` is None.
    """

    tokenizer_json: str
    id_type: np.dtype
    special_tokens: list[bytes]
    token_bytes: np.ndarray | None

    @classmethod
    def from_file(cls, tokenizer_file: str) -> "Vocabulary":
        """Load any tokenizer file supported by ``tokenizers``."""
        tokenizer = Tokenizer.from_file(tokenizer_file)
        config = json.loads(tokenizer.to_str())
        vocab = tokenizer.get_vocab()
        id_type = np.min_scalar_type(max(vocab.values()))
        is_plain = is_plain_byte_level_bpe(config) and all(
            token["special"] for token in config["added_tokens"]
        )
        if not is_plain or [token for token in vocab if ZERO_BYTE in token] != [
            ZERO_BYTE
        ]:
            return cls(tokenizer.to_str(), id_type, [], None)
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        special_tokens = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        # The vocabulary represents each byte as one character.
        sizes = np.bincount(
            [*vocab.values()],
            [
                len(special_tokens.get(token_id, token))
                for token, token_id in vocab.items()
            ],
        )
        return cls(
            tokenizer.to_str(),
            id_type,
            [*special_tokens.values()],
            sizes.astype(np.int32),
        )


class TextEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without padding or truncation.

    A byte-level BPE never merges across the pre-token boundaries found by ``word_pieces``. Texts are split at those
    boundaries one window at a time, and the ids of each piece are cached, up to ``MEMO_BYTES``. Any other kind of
    tokenizer receives the texts unsplit.
    """

    def __init__(
        self, vocabulary: Vocabulary, special_tokens_as_text: bool = False
    ) -> None:
        # A task has a single core, so the tokenizer's thread pool would only waste time and memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = special_tokens_as_text
        self._id_type = vocabulary.id_type
        self._token_bytes = vocabulary.token_bytes
        self._cutter = ByteLevelPreTokenizer(
            [] if special_tokens_as_text else vocabulary.special_tokens
        )
        self._memo: dict[bytes, bytes] = {}
        self._memo_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets. Null texts produce no ids."""
        if self._token_bytes is None:
            return self._call_library(texts.fill_null(""))
        return self._cutter.encode_by_piece(
            texts, self._recall, self._id_type, WINDOW_BYTES
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the ids of distinct words, encoding only cache misses. A full cache neither adds nor evicts."""
        keys = words.to_numpy(zero_copy_only=False)
        cached_ids = pa.array([*map(self._memo.get, keys)], pa.large_binary())
        is_new = cached_ids.is_null().to_numpy(zero_copy_only=False)
        new_words = words.filter(is_new)
        new_ids = self._encode_words(new_words)
        cumulative_bytes = self._memo_bytes + lengths_to_offsets(
            ENTRY_BYTES + 2 * pc.binary_length(new_words).to_numpy()
        )
        num_to_cache = np.searchsorted(cumulative_bytes[1:], MEMO_BYTES)
        self._memo.update(
            zip(
                keys[is_new][:num_to_cache],
                new_ids[:num_to_cache].to_numpy(zero_copy_only=False),
                strict=True,
            )
        )
        self._memo_bytes = cumulative_bytes[num_to_cache]
        data, offsets = to_byte_buffer(
            pc.replace_with_mask(cached_ids, is_new, new_ids)
        )
        return pa.LargeListArray.from_arrays(
            offsets // self._id_type.itemsize, data.view(self._id_type)
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's packed ids. Words are joined with byte 0, then split again using token byte lengths."""
        data, offsets = to_byte_buffer(words)
        joined = np.insert(data, offsets[1:], 0)
        starts = offsets + np.arange(len(offsets))
        strings = from_byte_buffer(
            joined, np.append(starts[:-1:WORDS_PER_STRING], len(joined))
        )
        ids, _ = self._call_library(strings.view(pa.large_string()))
        id_starts = np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), starts)
        packed = np.delete(ids, id_starts[1:] - 1).view(np.uint8)
        return from_byte_buffer(
            packed, (id_starts - np.arange(len(starts))) * ids.itemsize
        )

    def _call_library(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        list_type = pa.large_list(pa.from_numpy_dtype(self._id_type))
        parts = [pa.array([], list_type)]
        for start in range(0, len(texts), STRINGS_PER_CALL):
            batch = texts[start : start + STRINGS_PER_CALL].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            parts.append(pa.array([encoding.ids for encoding in encodings], list_type))
        id_lists = pa.concat_arrays(parts)
        return id_lists.flatten().to_numpy(), id_lists.offsets.to_numpy()
