"""Score texts for toxicity by matching their clauses against a weighted finite-state grammar.

``toxicity_grammar`` weights each clause, so "you idiot" scores higher than an isolated insult, while "you are no
idiot" or "he called me an idiot" score far lower. Labelled documents extend the lexicon with insults in any language
(``toxicity_lexicon``) and calibrate the mapping from a text's summed clause weights to a probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episurv.llm.arrays import (
    expand_ranges,
    lengths_to_offsets,
    release_memory,
    segment_sum,
    iter_text_windows,
)
from episurv.llm.sampling import SampleLimit, draw_balanced_sample
from episurv.llm.toxicity_grammar import NEGATION_SCOPE, Symbol, build_clause_grammar
from episurv.llm.toxicity_lexicon import (
    IS_DELIMITER_BYTE,
    SEED_LEXICON,
    Lexicon,
    learn_insult_lexicon,
    lookup_words,
    tokenize,
)
from episurv.llm.transducers import PathScorer

DEFAULT_SAMPLE_BOUND = SampleLimit(rows=10_000, bytes=32 << 20)
CLAUSES_PER_PASS = 4096
# Untrained calibration coefficients: intercept, log1p of the summed clause weights, and log1p of that per 100 tokens.
PRIOR_COEFFICIENTS = (-3.0, 2.5, 0.25)
PRIOR_STRENGTH = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """The grammar's lexicon and the logistic calibration coefficients for its clause weights."""

    lexicon: Lexicon
    coefficients: tuple[float, ...] = PRIOR_COEFFICIENTS

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic. Null and empty texts score the same as texts with no match.

        Texts of any length are processed in windows, retaining only the few symbols relevant to the grammar.
        """
        grammar = build_clause_grammar()

        @F.arrow_udf("double")
        def score_toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield pa.array(
                    _sigmoid(
                        _extract_features(texts, self.lexicon, grammar)
                        @ self.coefficients
                    )
                )
            release_memory()

        return score_toxicity(F.make_valid_utf8(text))


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, sample_limit: SampleLimit = DEFAULT_SAMPLE_BOUND
) -> ToxicityModel:
    """Train on a sample, capped by ``sample_limit``, of the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Falls back to the untrained English seed model unless both classes are present.
    """
    sample = draw_balanced_sample(
        docs, labels.filter(F.col("toxic").isin(0, 1)), "toxic", sample_limit
    )
    if len(sample.classes) < 2:
        return ToxicityModel(SEED_LEXICON)
    lexicon = {
        **learn_insult_lexicon(sample.texts, sample.labels == 1, sample.class_weights),
        **SEED_LEXICON,
    }
    features = _extract_features(sample.texts, lexicon, build_clause_grammar())
    return ToxicityModel(
        lexicon,
        _fit_calibration(features, sample.labels, sample.class_weights[sample.labels]),
    )


def clause_weights(
    texts: pa.Array, lexicon: Lexicon, grammar: PathScorer
) -> tuple[np.ndarray, np.ndarray]:
    """Return the summed clause weight and the token count of each text.

    A clause with no word that could match has zero weight and is skipped. A clause that starts inside a quotation
    is scored as if it began with a quotation mark.
    """
    symbols, weights, offsets, token_counts = _encode_symbols(texts, lexicon)
    boundaries = np.union1d(
        np.flatnonzero((symbols == Symbol.BREAK) | (symbols == Symbol.NEW_LINE)),
        offsets,
    )
    clauses = np.unique(
        np.searchsorted(
            boundaries, np.flatnonzero(grammar.can_mark[symbols]), side="right"
        )
        - 1
    )
    starts = boundaries[clauses]
    lengths = boundaries[clauses + 1] - boundaries[clauses]
    scores = np.zeros(len(clauses))
    symbols[starts[_quoted_mask(starts, symbols, offsets)]] = Symbol.QUOTE
    for batch_start in range(0, len(clauses), CLAUSES_PER_PASS):
        batch_slice = slice(batch_start, batch_start + CLAUSES_PER_PASS)
        scores[batch_slice] = grammar.weigh(
            symbols, weights, starts[batch_slice], lengths[batch_slice]
        )
    return segment_sum(scores, np.searchsorted(starts, offsets)), token_counts


def _encode_symbols(
    texts: pa.Array, lexicon: Lexicon
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated symbols of all texts, their weights, and the per-text offsets and token counts.

    Plain words outside the scope of every cue cannot change the grammar's state, so they are dropped.
    """
    symbols = [np.empty(0, np.uint8)]
    weights = [np.empty(0, np.float32)]
    symbol_counts, token_counts = np.zeros((2, len(texts)), np.int64)
    for rows, window_texts in iter_text_windows(texts, IS_DELIMITER_BYTE):
        words, codes, offsets = tokenize(window_texts)
        word_symbols, word_weights = lookup_words(words, lexicon)
        cues = np.append(np.flatnonzero(word_symbols[codes] != Symbol.WORD), offsets)
        in_scope = np.zeros(len(codes) + NEGATION_SCOPE + 1, bool)
        in_scope[expand_ranges(cues, np.full(len(cues), NEGATION_SCOPE + 1))] = True
        in_scope_codes = codes[in_scope[: len(codes)]]
        symbols.append(word_symbols[in_scope_codes])
        weights.append(word_weights.astype(np.float32)[in_scope_codes])
        symbol_counts[rows] += np.diff(lengths_to_offsets(in_scope)[offsets])
        token_counts[rows] += np.diff(offsets)
    return (
        np.concatenate(symbols),
        np.concatenate(weights),
        lengths_to_offsets(symbol_counts),
        token_counts,
    )


def _quoted_mask(
    positions: np.ndarray, symbols: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return a mask of the positions inside a quotation that opens and closes on one line, ignoring unpaired quotes."""
    quotes = np.flatnonzero(symbols == Symbol.QUOTE)
    line_bounds = np.union1d(np.flatnonzero(symbols == Symbol.NEW_LINE), offsets)
    line = np.searchsorted(line_bounds, positions, side="right")
    count_at_start, count_at_position, count_at_end = np.searchsorted(
        quotes, [line_bounds[line - 1], positions, line_bounds[line]]
    )
    return ((count_at_position - count_at_start) % 2 == 1) & (
        count_at_position < count_at_end
    )


def _extract_features(
    texts: pa.Array, lexicon: Lexicon, grammar: PathScorer
) -> np.ndarray:
    total_weight, token_counts = clause_weights(texts, lexicon, grammar)
    return np.column_stack(
        [
            np.ones(len(texts)),
            np.log1p(total_weight),
            np.log1p(100 * total_weight / np.maximum(token_counts, 100)),
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_calibration(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, ...]:
    """Fit a weighted logistic regression, L2-regularized towards the prior, using Newton's method with step halving."""
    prior = np.array(PRIOR_COEFFICIENTS)

    def loss(params: np.ndarray) -> float:
        log_loss = weights @ np.logaddexp(0, (1 - 2 * labels) * (features @ params))
        return log_loss + PRIOR_STRENGTH / 2 * np.sum((params - prior) ** 2)

    coefficients = prior
    while True:
        probs = _sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (probs - labels)) + PRIOR_STRENGTH * (
            coefficients - prior
        )
        hessian = (
            features.T * weights * probs * (1 - probs)
        ) @ features + PRIOR_STRENGTH * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        while loss(coefficients - step) > loss(coefficients):
            step /= 2
        if np.abs(step).max() < 1e-6:
            return tuple(coefficients.tolist())
        coefficients = coefficients - step
