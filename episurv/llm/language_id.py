"""Language identification with error-correcting output codes.

Each language has a binary codeword (Dietterich and Bakiri, 1995). Each bit has a logistic classifier over hashed
character n-grams that separates the languages with a 1 in that bit from those with a 0. Codewords are far apart in
Hamming distance, so a few bit errors are tolerated. Loss-weighted decoding (Escalera et al., 2010) picks the nearest
codeword: the distance is the sum of the classifiers' losses against it, each weighted by its accuracy on that language.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episurv.llm.arrays import release_memory, iter_text_windows
from episurv.llm.sampling import SampleLimit, draw_balanced_sample
from episurv.llm.subwords import SubwordFeaturizer, TokenizedTexts, split_words

UNDETERMINED = "und"
NGRAM_ORDERS = (1, 2, 3)
BUCKET_BITS = 17
SAMPLE_LIMIT = SampleLimit(rows=6_000, bytes=24 << 20)
TRAINING_STEPS = 12_000
LEARNING_RATE = 1.0
# Codewords are rows of a Hadamard matrix of at least this order.
MIN_HADAMARD_ORDER = 16


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with a +1/-1 codeword and decoding weights per language, and bit weights per hash bucket."""

    languages: list[str]
    codewords: np.ndarray
    decoding_weights: np.ndarray
    ngram_weights: np.ndarray

    def identify(self, text: Column, min_score_gap: float = 0.1) -> Column:
        """Return a struct of ``lang_pred``, its ``score`` from 0 to 1, and whether the prediction is ``ambiguous``.

        A prediction is ambiguous if the top two scores differ by less than ``min_score_gap``. Texts that are null or
        have no letters are ``und``, with score 0, and ambiguous; an untrained model returns this for every text.
        Ties go to the first language in code point order. Texts are processed in windows, so any length is supported.
        """

        @F.arrow_udf("struct<lang_pred: string, score: double, ambiguous: boolean>")
        def identify_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from (self.identify_batch(texts, min_score_gap) for texts in batches)
            release_memory()

        return identify_language(F.make_valid_utf8(text))

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert the bit classifiers' margins, one row per text, into per-language scores that sum to 1."""
        weights = self.decoding_weights
        is_positive = self.codewords > 0
        distances = (
            np.logaddexp(0, -margins) @ (weights * is_positive).T
            + np.logaddexp(0, margins) @ (weights * ~is_positive).T
        )
        # Codewords differ in about half their bits, so doubling a difference in distance puts it on the logit scale.
        odds = np.exp(2 * (distances.min(axis=1, keepdims=True) - distances))
        return odds / odds.sum(axis=1, keepdims=True)

    def identify_batch(self, texts: pa.Array, min_score_gap: float = 0.1) -> pa.Array:
        """Predict the language of each text in one Arrow batch; see ``identify``."""
        scores = np.zeros((len(texts), len(self.languages) + 2))
        if self.languages:
            has_letter = (
                pc.match_substring_regex(texts, r"\pL")
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            scores[has_letter, 1:-1] = self.decode(
                FEATURES.average(texts, self.ngram_weights)
            )[has_letter]
        second_score, top_score = np.sort(scores)[:, -2:].T
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            scores.argmax(axis=1)
        )
        columns = [
            predictions,
            pa.array(top_score),
            pa.array(top_score - second_score < min_score_gap),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "ambiguous"])


def train_language_model(
    docs: DataFrame, sample_limit: SampleLimit = SAMPLE_LIMIT
) -> LanguageModel:
    """Train on a sample, capped by ``sample_limit``, of the rows that have a ``doc_id``, a ``text`` and a ``lang``."""
    sample = draw_balanced_sample(docs, docs, "lang", sample_limit)
    codewords = build_codebook(len(sample.classes))
    examples = FEATURES.sparse_rows(sample.texts)
    targets = codewords[sample.labels]
    weights = _fit_bit_classifiers(examples, targets)
    margins = np.reshape(
        [feature_values @ weights[buckets] for buckets, feature_values in examples],
        targets.shape,
    )
    correct_counts = np.ones(codewords.shape)
    np.add.at(correct_counts, sample.labels, margins * targets > 0)
    decoding_weights = correct_counts / correct_counts.sum(axis=1, keepdims=True)
    return LanguageModel(
        sample.classes, codewords, decoding_weights, np.asfortranarray(weights)
    )


def filter_identified_languages(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.1
) -> DataFrame:
    """Return the rows of ``docs``, with all their columns, whose language is neither undetermined nor ambiguous.

    An untrained model has no basis for rejecting a text, so it drops only texts that are null or have no letters.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\pL"))
    return docs.filter(~model.identify(F.col("text"), min_score_gap)["ambiguous"])


def build_codebook(num_languages: int) -> np.ndarray:
    """Build one +1/-1 codeword per language. Any two codewords differ in at least half of their positions.

    Codewords are the Hadamard matrix rows whose indices have the fewest set bits, with constant and duplicate columns
    removed. For a small number of languages, the remaining columns cover every binary split.
    """
    order = max(MIN_HADAMARD_ORDER, 1 << (num_languages - 1).bit_length())
    rows = np.argsort(np.bitwise_count(np.arange(order)), kind="stable")[:num_languages]
    columns = np.arange(1, 1 << int(rows.max(initial=1)).bit_length())
    return 1.0 - 2.0 * (np.bitwise_count(rows[:, None] & columns) % 2)


def _normalized_words(texts: pa.Array) -> Iterator[tuple[slice, TokenizedTexts]]:
    """Tokenize texts into lowercase words, stripping everything except letters and marks."""
    for rows, chunks in iter_text_windows(texts):
        words = split_words(chunks)
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(words.distinct), r"[^\pL\pM]+", ""
        ).dictionary_encode()
        yield rows, words._replace(
            distinct=normalized.dictionary,
            codes=normalized.indices.to_numpy()[words.codes],
        )


FEATURES = SubwordFeaturizer(_normalized_words, NGRAM_ORDERS, BUCKET_BITS)


def _fit_bit_classifiers(
    examples: list[tuple[np.ndarray, np.ndarray]], targets: np.ndarray
) -> np.ndarray:
    """Fit all bit classifiers in one pass with AdaGrad, which gives rare n-grams as much influence as frequent ones."""
    weights = np.zeros((1 << BUCKET_BITS, targets.shape[1]), np.float32)
    grad_sq_sums = np.full(weights.shape, 1e-8, np.float32)
    order = np.random.default_rng(0).permutation(len(examples))
    for row in np.resize(order, max(TRAINING_STEPS, len(order))) if examples else order:
        (buckets, feature_values), target = examples[row], targets[row].astype(
            np.float32
        )
        bucket_weights = weights.take(buckets, axis=0)
        gradient = np.outer(
            feature_values,
            -target
            * np.exp(-np.logaddexp(0, target * (feature_values @ bucket_weights))),
        )
        grad_sq_sums[buckets] = bucket_sq_sums = (
            grad_sq_sums.take(buckets, axis=0) + gradient * gradient
        )
        weights[buckets] = bucket_weights - LEARNING_RATE * gradient / np.sqrt(
            bucket_sq_sums
        )
    return weights
