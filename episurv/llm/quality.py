"""A fastText-style quality classifier on supervised subword embeddings (Joulin et al., 2017; Bojanowski et al., 2017).

Words and their character n-grams are hashed into an embedding table. A document is represented by the mean of its
embeddings, which a softmax layer maps to class probabilities. The embeddings and the output layer are trained jointly
with stochastic gradient descent. Case and punctuation are preserved because they are strong quality signals. Mean
pooling ignores word order, so a word that repeats the previous word is replaced with ``REPEAT_MARKER``.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episurv.llm.arrays import release_memory, run_start_mask, iter_text_windows
from episurv.llm.sampling import SampleLimit, draw_balanced_sample
from episurv.llm.subwords import SubwordFeaturizer, TokenizedTexts, split_words

NGRAM_ORDERS = (2, 3, 4)
BUCKET_BITS = 18
DIMENSIONS = 8
SAMPLE_LIMIT = SampleLimit(rows=6_000, bytes=24 << 20)
TRAINING_STEPS = 30_000
LEARNING_RATE = 1.0
# Contains a space, so it cannot collide with a real token.
REPEAT_MARKER = "〃 〃"


@dataclass(frozen=True)
class QualityModel:
    """A binary classifier with one embedding per hash bucket and a softmax layer over the mean embedding."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the predicted probability of label 1.

        Text that is null or has no words maps to the zero vector, so its score depends only on the bias. Text is
        processed in windows, so any length is supported.
        """
        # The output layer is linear, so applying it before mean pooling gives the same logits from a smaller table.
        bucket_logits = np.asfortranarray(self.embeddings @ self.output)
        bias = self.bias

        @F.arrow_udf("double")
        def score_quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from (
                pa.array(_softmax(FEATURES.average(texts, bucket_logits) + bias)[:, 1])
                for texts in batches
            )
            release_memory()

        return score_quality(F.make_valid_utf8(text))


def train_quality_model(
    docs: DataFrame, labels: DataFrame, sample_limit: SampleLimit = SAMPLE_LIMIT
) -> QualityModel:
    """Train on a sample, capped by ``sample_limit``, of the documents whose ``quality`` in ``labels`` is 0 or 1.

    The sample is class-balanced, and the bias is adjusted after training to restore the true class priors. If there
    is no labelled text, the model scores every document 0.5.
    """
    sample = draw_balanced_sample(
        docs, labels.filter(F.col("quality").isin(0, 1)), "quality", sample_limit
    )
    examples = FEATURES.sparse_rows(sample.texts)
    targets = np.array(sample.classes, int)[sample.labels]
    rng = np.random.default_rng(0)
    embeddings = np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32)
    output = rng.standard_normal((DIMENSIONS, 2), np.float32)
    bias = np.zeros(2, np.float32)
    num_steps = max(TRAINING_STEPS, len(examples)) if examples else 0
    for step, example_index in enumerate(
        np.resize(rng.permutation(len(examples)), num_steps)
    ):
        buckets, weights = examples[example_index]
        vectors = embeddings.take(buckets, axis=0)
        doc_vector = weights @ vectors
        gradient = _softmax(doc_vector @ output + bias)
        gradient[targets[example_index]] -= 1
        gradient *= LEARNING_RATE * (1 - step / num_steps)
        embeddings[buckets] = vectors - np.outer(weights, output @ gradient)
        output -= np.outer(doc_vector, gradient)
        bias -= gradient / DIMENSIONS
    bias[sample.classes] += np.log(sample.class_weights)
    return QualityModel(embeddings, output, bias)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _words_with_repeat_markers(
    texts: pa.Array,
) -> Iterator[tuple[slice, TokenizedTexts]]:
    last_seen = None
    for row_slice, window in iter_text_windows(texts):
        vocab, token_ids, offsets = split_words(window)
        is_run_start = run_start_mask(token_ids)
        is_run_start[offsets[offsets < len(token_ids)]] = True
        if offsets[1] > 0:
            is_run_start[0] = last_seen != (row_slice.start, vocab[token_ids[0]])
        if offsets[-2] < len(token_ids):
            last_seen = (row_slice.stop - 1, vocab[token_ids[-1]])
        vocab_with_marker = pa.concat_arrays(
            [vocab, pa.array([REPEAT_MARKER], vocab.type)]
        )
        yield row_slice, TokenizedTexts(
            vocab_with_marker, np.where(is_run_start, token_ids, len(vocab)), offsets
        )


FEATURES = SubwordFeaturizer(_words_with_repeat_markers, NGRAM_ORDERS, BUCKET_BITS)
