"""Brute-force reference implementations that compute the operators' expected results."""

import math
import re
import string
from collections import Counter, defaultdict
from functools import reduce

import numpy as np
import regex
from xxhash import xxh64_intdigest

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def simhash(text: str | None) -> int:
    """Return the unsigned SimHash fingerprint of the text's three-word shingles."""
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def find_connected_components(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    """Map each id to the smallest id in its component, using all-pairs Hamming distance on unsigned fingerprints."""
    ids = np.array(list(fingerprints))
    bits = np.array(list(fingerprints.values()), np.uint64)
    components = {}
    for root in sorted(fingerprints):
        stack = [] if root in components else [root]
        while stack:
            neighbours = ids[
                np.bitwise_count(bits ^ np.uint64(fingerprints[stack.pop()]))
                <= max_distance
            ].tolist()
            stack += [
                neighbour for neighbour in neighbours if neighbour not in components
            ]
            components |= dict.fromkeys(neighbours, root)
    return components


def remove_repeated_substrings(
    rows: list[tuple[int, str | None]], length: int = 50
) -> list[tuple[int, int, list, bytes]]:
    """Return (id, size in bytes, removed spans, remaining bytes) for each row, ordered by id."""
    first_seen, results = {}, []
    for doc_id, data in sorted(
        (doc_id, (text or "").encode()) for doc_id, text in rows
    ):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if first_seen.setdefault(data[start : start + length], doc_id) < doc_id:
                removal_mask[start : start + length] = b"\1" * length
        remaining = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        results.append(
            (
                doc_id,
                len(data),
                [run.span() for run in re.finditer(b"\1+", removal_mask)],
                remaining,
            )
        )
    return results


def contained_items(
    docs: list[tuple], items: list[tuple], threshold: float = 0.8
) -> set[tuple]:
    """Return (doc id, item id, containment, item length) where five-word shingle containment meets the threshold."""

    def tokenize(text: str | None) -> list[str]:
        return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())

    def build_shingles(words: list[str], width: int) -> set[tuple]:
        return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} - {
            ()
        }

    item_shingles = defaultdict(set)
    doc_shingles = defaultdict(set)
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        item_shingles[item_id] |= build_shingles(words, min(len(words), 5))
    widths = {
        len(shingle) for shingles in item_shingles.values() for shingle in shingles
    }
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in docs):
        doc_shingles[doc_id].update(*[build_shingles(words, width) for width in widths])
    lengths = {
        i: len(shingles) + max(map(len, shingles)) - 1
        for i, shingles in item_shingles.items()
        if shingles
    }
    scored_pairs = {
        (
            d,
            i,
            len(item_shingles[i] & doc_shingles[d]) / len(item_shingles[i]),
            lengths[i],
        )
        for d in doc_shingles
        for i in lengths
    }
    return {pair for pair in scored_pairs if pair[2] >= threshold}


def periodic_runs(
    text: str | None, min_words: int = 24, min_repeats: int = 3
) -> tuple[list[tuple], str]:
    """Try every period and return each run's (start, length, period), plus the text with repeats removed."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    vocabulary, periods = {}, {}
    word_ids = np.array(
        [vocabulary.setdefault(word, len(vocabulary)) for word in words]
    )
    for period in range(1, len(words) // min_repeats + 1):
        match_mask = (word_ids[period:] == word_ids[:-period]).tobytes()
        for match in re.finditer(
            b"\1{%d,}" % (max(min_words, min_repeats * period) - period), match_mask
        ):
            periods.setdefault((match.start(), len(match[0]) + period), period)
    runs = sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return runs, " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )


def rank_top_documents(
    docs: list[tuple], items: list[tuple], k: int = 20
) -> list[tuple]:
    """Score every document with BM25 and return (item id, rank, doc id, score) for each item's top ``k``."""

    def count_terms(text: str | None) -> Counter:
        return Counter(
            re.findall(
                r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
                (text or "").translate(ASCII_LOWER),
            )
        )

    doc_terms = [
        (doc_id, term_freqs)
        for doc_id, text in docs
        if (term_freqs := count_terms(text))
    ]
    num_docs = len(doc_terms)
    total_length = sum(term_freqs.total() for _, term_freqs in doc_terms)
    doc_freqs = Counter(term for _, term_freqs in doc_terms for term in term_freqs)
    idf = {
        term: math.floor(1000 * math.log((2 * num_docs + 2) / (2 * df + 1)))
        for term, df in doc_freqs.items()
    }

    def score(query: Counter, term_freqs: Counter) -> int:
        length_norm = 100 - 25 + 25 * term_freqs.total() * num_docs // total_length
        impacts = {
            term: 10**9
            * term_freqs[term]
            // (1000 * term_freqs[term] + 12 * length_norm)
            for term in query.keys() & term_freqs
        }
        return sum(query[term] * idf[term] * impact for term, impact in impacts.items())

    results = []
    for item_id, query in sorted(
        (item_id, count_terms(text)) for item_id, text in items
    ):
        ranking = sorted(
            (-score(query, term_freqs), doc_id) for doc_id, term_freqs in doc_terms
        )[:k]
        results += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(ranking, 1)
            if neg_score < 0
        ]
    return results


def mean_vector(
    words: list[str], ngram_sizes: tuple[int, ...], vectors: np.ndarray
) -> np.ndarray:
    """Average the rows of ``vectors`` that the words and their character n-grams hash to."""

    def mix_hash(value: int) -> int:
        product = value * 0x9E3779B97F4A7C15 % 2**64
        return (product ^ product >> 32) * 0x9E3779B97F4A7C15 % 2**64

    hashes = []
    for code_points in ([*map(ord, f" {word} ")] for word in words if word):
        hashes.append(
            mix_hash(
                sum(
                    mix_hash(mix_hash(code_point) + len(code_points) - pos)
                    for pos, code_point in enumerate(code_points)
                )
            )
        )
        ngrams = [
            code_points[start : start + size]
            for size in ngram_sizes
            for start in range(len(code_points) - size + 1)
        ]
        hashes += [
            reduce(lambda acc, code_point: mix_hash(acc + code_point), ngram, 0)
            for ngram in ngrams
        ]
    return vectors[[value * len(vectors) >> 64 for value in hashes]].sum(
        axis=0, dtype=float
    ) / max(len(hashes), 1)
