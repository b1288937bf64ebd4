"""Test subword hashing against a pure-Python reference and the quality classifier on held-out texts. Low-quality texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from episurv.llm import arrays, subwords
from episurv.llm.quality import (
    REPEAT_MARKER,
    FEATURES,
    QualityModel,
    train_quality_model,
)
from episurv.llm.subwords import SubwordFeaturizer, split_words
from tests.helpers import tuples
from tests.llm import brute_force
from tests.llm.corpus import documents, generate_prose

TEXT_CORRUPTIONS = [
    lambda words: " ".join(word.upper() + "!!" for word in words),
    lambda words: " >> ".join(words),
    lambda words: " ".join(word for word in words[:6] for _ in range(12)),
]


def test_features_include_every_word_and_character_ngram():
    texts = ["né né  b", None, "", " 日本語\tab\n", "ab ba"]
    featurizer = SubwordFeaturizer(
        lambda batch: [(slice(0, len(batch)), split_words(batch))], (2, 3), 20
    )
    text_array = pa.array(texts)
    vectors = np.random.default_rng(0).random((1 << 20, 2))
    rows = featurizer.sparse_rows(text_array)
    means = featurizer.average(text_array, vectors)
    for text, (buckets, frequencies), mean in zip(texts, rows, means, strict=True):
        words = (text or "").split()
        ngrams = [
            f" {word} "[i : i + n]
            for word in words
            for n in (2, 3)
            for i in range(len(word) + 3 - n)
        ]
        _, counts = np.unique(
            [f"word:{word}" for word in words] + ngrams, return_counts=True
        )
        assert sorted(frequencies) == pytest.approx(sorted(counts / counts.sum()))
        assert mean == pytest.approx(frequencies @ vectors[buckets])


@pytest.mark.parametrize(("window_bytes", "characters"), [(1 << 20, 1 << 16), (23, 7)])
def test_scores_match_python_reference_across_chunk_sizes(
    spark, monkeypatch, window_bytes, characters
):
    monkeypatch.setattr(arrays, "CHUNK_BYTES", window_bytes)
    monkeypatch.setattr(subwords, "CHARACTERS_PER_PASS", characters)
    rng = random.Random(1)
    normal = np.random.default_rng(1).normal
    model = QualityModel(normal(size=(1 << 18, 3)), normal(size=(3, 2)), normal(size=2))
    texts = [
        None,
        "",
        "go",
        "go go",
        "go" + " " * 90 + "go",
        "日本語" * 40,
        generate_prose(rng, 50, "dd"),
    ]
    texts += [corrupt(generate_prose(rng, 20).split()) for corrupt in TEXT_CORRUPTIONS]
    scores = tuples(
        documents(spark, enumerate(texts))
        .coalesce(1)
        .select("doc_id", model.score(F.col("text")))
    )
    for text, (_, score), (buckets, frequencies) in zip(
        texts, scores, FEATURES.sparse_rows(pa.array(texts)), strict=True
    ):
        words = (text or "").split()
        tokens = [
            REPEAT_MARKER if word == prev_word else word
            for prev_word, word in zip([None, *words], words, strict=False)
        ]
        vector = brute_force.mean_vector(tokens, (2, 3, 4), model.embeddings)
        exp_logits = np.exp(vector @ model.output + model.bias)
        assert score == pytest.approx(exp_logits[1] / exp_logits.sum())
        assert frequencies @ model.embeddings[buckets] == pytest.approx(
            vector, abs=1e-6
        )


def test_classifies_held_out_and_edge_case_rows(spark):
    rng = random.Random(0)
    texts = [
        generate_prose(rng, rng.randint(15, 60), rng.choice(["aa", "dd"]))
        for _ in range(400)
    ]
    rows = [
        (n, text if n % 4 else TEXT_CORRUPTIONS[n % 3](text.split()))
        for n, text in enumerate(texts)
    ]
    corrupted_tail_text = (
        generate_prose(rng, 3000)
        + " "
        + TEXT_CORRUPTIONS[0](generate_prose(rng, 60_000).split())
    )
    docs_df = documents(
        spark,
        [
            *rows,
            rows[4],
            (400, corrupted_tail_text),
            (None, texts[1]),
            (-1, None),
            (-2, ""),
            (-3, " "),
        ],
    )
    labels = [(n, int(n % 4 > 0)) for n in range(250)] + [
        (0, 0),
        (None, 1),
        (251, None),
        (-1, 0),
        (9999, 1),
    ]
    model = train_quality_model(
        docs_df, spark.createDataFrame(labels, "doc_id long, quality int")
    )

    null_id, blank_text, empty_text, null_text, *scores = tuples(
        docs_df.select("doc_id", model.score(F.col("text")))
    )
    assert [n for n, score in scores if score < 0.5] == sorted([4, *range(0, 401, 4)])
    assert null_id[1] == pytest.approx(scores[1][1])
    assert 0 <= blank_text[1] == empty_text[1] == null_text[1] <= 1


def test_training_handles_empty_or_single_class_labels(spark):
    docs_df = documents(spark, [(1, "some text")])
    labels_df = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert (
        docs_df.select(
            train_quality_model(docs_df, labels_df.limit(0)).score(F.col("text"))
        ).first()[0]
        == 0.5
    )
    assert (
        docs_df.select(
            train_quality_model(docs_df, labels_df).score(F.col("text"))
        ).first()[0]
        > 0.9
    )
