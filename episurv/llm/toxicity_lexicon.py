"""Tokenization and lexicon lookup for the toxicity grammar, and learning of new insults from labelled documents."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from episurv.llm.arrays import (
    GOLDEN_RATIO_64,
    chunk_slices,
    expand_ranges,
    lengths_to_offsets,
)
from episurv.llm.subwords import TokenizedTexts, split_words
from episurv.llm.toxicity_grammar import SEED_WORDS, Symbol

# Punctuation that the grammar treats as tokens.
PUNCTUATION_MARKS = '.!?;¶,:—"«»“”„'
# Lookup table by byte value: True if no token can span the byte.
IS_DELIMITER_BYTE = np.array(
    [n < 128 and not chr(n).isalnum() and chr(n) not in "'_" for n in range(256)]
)
# A lexicon entry is a whole word, or a prefix of this length followed by "*" to match inflected forms.
STEM_LENGTH = 5
# Minimum precision (probability that a document is toxic) and log-likelihood ratio for a candidate insult.
MIN_PRECISION = 0.6
MIN_EVIDENCE = 6.0
# Pseudo-count that shrinks an entry's weight towards zero when few toxic documents are attributed to it.
WEIGHT_SHRINKAGE = 0.5
ATTRIBUTION_ITERATIONS = 30
MIN_WEIGHT = 0.1

Lexicon = Mapping[str, tuple[Symbol, float]]
SEED_LEXICON: Lexicon = {
    word: (symbol, 1.0)
    for symbol, words in SEED_WORDS.items()
    for word in words.split()
}


def tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase words and ``PUNCTUATION_MARKS`` tokens. Newlines become pilcrows."""
    raw_tokens = split_words(pc.replace_substring(texts, "\n", " ¶ "))
    normalized = pc.replace_substring(pc.utf8_lower(raw_tokens.distinct), "’", "'")
    normalized = pc.replace_substring_regex(
        normalized, f"[{PUNCTUATION_MARKS}]", r" \0 "
    )
    subtokens = split_words(
        pc.replace_substring_regex(
            normalized, rf"[^\pL\pM\pN' {PUNCTUATION_MARKS}]+|\B'|'\B", " "
        )
    )
    counts = np.diff(subtokens.offsets)[raw_tokens.codes]
    codes = subtokens.codes[expand_ranges(subtokens.offsets[raw_tokens.codes], counts)]
    return TokenizedTexts(
        subtokens.distinct, codes, lengths_to_offsets(counts)[raw_tokens.offsets]
    )


def lookup_words(words: pa.Array, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """Return the symbol and weight of each word, falling back to its stem if there is no exact match."""
    entries = pa.array(lexicon, words.type)
    indices = pc.coalesce(
        pc.index_in(words, entries), pc.index_in(_stem_words(words), entries)
    ).fill_null(len(entries))
    symbols, weights = zip(*lexicon.values(), (Symbol.WORD, 1.0), strict=True)
    return (
        np.array(symbols, np.uint8)[indices.to_numpy()],
        np.array(weights)[indices.to_numpy()],
    )


def learn_insult_lexicon(
    texts: pa.Array, is_toxic: np.ndarray, class_weights: np.ndarray
) -> Lexicon:
    """Learn entries that predict toxicity, with weights up to 1. ``class_weights`` correct for balanced sampling.

    Entries strongly associated with toxic texts are candidates. On each iteration, every toxic text splits one unit
    of credit among its candidates in proportion to their weights, and the weights are updated from that credit. This
    down-weights words that only co-occur with real insults. A cluster of near-duplicates counts as one text.
    """
    vocab, text_ids, entry_ids, minhashes = _extract_text_entries(texts)
    _, cluster_ids, cluster_sizes = np.unique(
        minhashes, return_inverse=True, return_counts=True
    )
    text_weights = 1 / cluster_sizes[cluster_ids]
    n_toxic, n_clean = (
        np.bincount(entry_ids, (text_weights * mask)[text_ids], len(vocab))
        for mask in (is_toxic, ~is_toxic)
    )
    base_rate = text_weights[is_toxic].sum() / text_weights.sum()
    rate = (n_toxic + 1e-9) / (n_toxic + n_clean + 2e-9)
    log_likelihood_ratio = n_toxic * np.log(rate / base_rate) + n_clean * np.log(
        (1 - rate) / (1 - base_rate)
    )
    precision = n_toxic / (
        n_toxic + n_clean * class_weights[0] / class_weights[1] + 1e-9
    )
    is_candidate = (
        (rate > base_rate)
        & (log_likelihood_ratio >= MIN_EVIDENCE)
        & (precision >= MIN_PRECISION)
    )

    is_toxic_candidate = is_candidate[entry_ids] & is_toxic[text_ids]
    candidates, entry_ids = np.unique(
        entry_ids[is_toxic_candidate], return_inverse=True
    )
    text_ids, weights = text_ids[is_toxic_candidate], precision[candidates]
    for _ in range(ATTRIBUTION_ITERATIONS):
        shares = (
            weights[entry_ids] / np.bincount(text_ids, weights[entry_ids])[text_ids]
        )
        credit = np.bincount(entry_ids, text_weights[text_ids] * shares)
        weights = precision[candidates] * credit / (credit + WEIGHT_SHRINKAGE)
    learned = zip(vocab.take(candidates).to_pylist(), weights.tolist(), strict=True)
    return {
        entry: (Symbol.INSULT, weight)
        for entry, weight in learned
        if weight >= MIN_WEIGHT
    }


def _stem_words(words: pa.Array) -> pa.Array:
    return pc.utf8_replace_slice(words, STEM_LENGTH, np.iinfo(np.int32).max, "*")


def _extract_text_entries(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the entry vocabulary, the text and entry ids of each distinct pair, and a MinHash per text.

    Near-duplicate texts usually have the same MinHash.
    """
    vocab = pa.array([], pa.string())
    text_ids = []
    entry_ids = []
    minhashes = np.full(len(texts), np.iinfo(np.uint64).max)
    for chunk in chunk_slices(texts):
        words, codes, offsets = tokenize(texts[chunk])
        chunk_entries = pa.concat_arrays([words, _stem_words(words)])
        vocab = pa.concat_arrays([vocab, chunk_entries]).unique()
        word_ids, stem_ids = (
            pc.index_in(chunk_entries, vocab).to_numpy().astype(np.int64).reshape(2, -1)
        )
        text_idx = np.arange(chunk.start, chunk.stop).repeat(np.diff(offsets))
        has_stem = pc.utf8_length(words).to_numpy()[codes] >= STEM_LENGTH
        pairs = np.sort(
            np.append(
                text_idx << 32 | word_ids[codes],
                (text_idx << 32 | stem_ids[codes])[has_stem],
            )
        )
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        text_ids.append((pairs >> 32).astype(np.int32))
        entry_ids.append(pairs.astype(np.int32))

        # The MinHash is the minimum hash over a text's word trigrams.
        hashes = word_ids[codes].astype(np.uint64) + np.uint64(1)
        trigrams = (
            (hashes[:-2] * GOLDEN_RATIO_64 ^ hashes[1:-1]) * GOLDEN_RATIO_64
            ^ hashes[2:]
        ) * GOLDEN_RATIO_64
        is_same_text = text_idx[:-2] == text_idx[2:]
        np.minimum.at(minhashes, text_idx[2:][is_same_text], trigrams[is_same_text])
    return vocab, np.concatenate(text_ids), np.concatenate(entry_ids), minhashes
