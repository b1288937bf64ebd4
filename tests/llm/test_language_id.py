"""Test the error-correcting codebook, its decoding, and held-out accuracy on synthetic languages."""

import random
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from episurv.llm import arrays, subwords
from episurv.llm.language_id import (
    LanguageModel,
    build_codebook,
    filter_identified_languages,
    train_language_model,
)
from episurv.llm.sampling import SampleLimit, draw_balanced_sample
from tests.helpers import tuples
from tests.llm import brute_force
from tests.llm.corpus import SYLLABLES, documents, generate_prose


def generate_labelled_texts(seed, texts_per_language):
    rng = random.Random(seed)
    return [
        (n, generate_prose(rng, rng.randint(6, 80), lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * texts_per_language)
    ]


def identify(spark, model, texts):
    predictions_df = documents(spark, enumerate(texts)).select(
        "doc_id", model.identify(F.col("text"))
    )
    return [prediction for _, prediction in tuples(predictions_df)]


def make_uniform_model(num_languages):
    codebook = build_codebook(num_languages)
    return LanguageModel(
        list(map(str, range(num_languages))),
        codebook,
        np.full(codebook.shape, 1 / codebook.shape[1]),
        None,
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = generate_labelled_texts(0, 30)
    edge_case_rows = [
        rows[0],
        (None, "no id", "aa"),
        (900, None, "aa"),
        (901, "no language", None),
        (902, "", "bb"),
    ]
    return train_language_model(documents(spark, rows + edge_case_rows, "lang string"))


@pytest.mark.parametrize("languages", [2, 3, 4, 5, 6, 9, 16, 17, 40, 176])
def test_codewords_differ_in_at_least_half_their_bits_and_no_bit_is_constant(languages):
    codebook = build_codebook(languages)
    assert (
        min((a != b).sum() for a, b in combinations(codebook, 2))
        >= codebook.shape[1] / 2
    )
    assert np.abs(codebook.sum(axis=0)).max() < languages


def test_decoding_corrects_bit_errors():
    decoder = make_uniform_model(5)
    for flipped_bits in combinations(range(15), 3):
        margins = decoder.codewords * np.where(
            np.isin(np.arange(15), flipped_bits), -3, 3
        )
        assert decoder.decode(margins).argmax(axis=1).tolist() == [0, 1, 2, 3, 4]


def test_midpoint_of_two_codewords_decodes_to_a_tie():
    decoder = make_uniform_model(4)
    assert decoder.decode(9 * decoder.codewords[1:3].mean(axis=0, keepdims=True))[
        0
    ] == pytest.approx([0, 0.5, 0.5, 0], abs=0.01)


@pytest.mark.parametrize(("window_bytes", "columns"), [(1 << 20, 32), (31, 4)])
def test_scores_match_brute_force_regardless_of_chunking(
    spark, model, monkeypatch, window_bytes, columns
):
    monkeypatch.setattr(arrays, "CHUNK_BYTES", window_bytes)
    monkeypatch.setattr(subwords, "COLUMNS_PER_PASS", columns)
    rng = random.Random(4)
    texts = [
        f"{generate_prose(rng, 4, lang_a).upper()} 42\n{generate_prose(rng, 4, lang_b)}"
        for lang_a, lang_b in combinations(SYLLABLES, 2)
    ]
    for text, prediction in zip(texts, identify(spark, model, texts), strict=True):
        words = [regex.sub(r"[^\pL\pM]", "", word.lower()) for word in text.split()]
        margins = brute_force.mean_vector(words, (1, 2, 3), model.ngram_weights)
        losses = (
            model.decoding_weights * np.log(1 + np.exp(-model.codewords * margins))
        ).sum(axis=1)
        second_score, top_score = np.sort(
            np.exp(-2 * losses) / np.exp(-2 * losses).sum()
        )[-2:]
        assert prediction == (
            model.languages[losses.argmin()],
            pytest.approx(top_score, abs=1e-5),
            top_score - second_score < 0.1,
        )


def test_tie_resolves_to_first_language_and_is_flagged_ambiguous(spark):
    zero_weight_model = replace(
        make_uniform_model(4),
        decoding_weights=np.eye(4, 7),
        ngram_weights=np.zeros((1 << 17, 7)),
    )
    assert identify(spark, zero_weight_model, ["any text"]) == [("0", 0.25, True)]


def test_identifies_held_out_texts(spark, model):
    held_out_rows = generate_labelled_texts(1, 20)
    predictions = identify(spark, model, [text for _, text, _ in held_out_rows])
    assert [prediction.lang_pred for prediction in predictions] == [
        lang for _, _, lang in held_out_rows
    ]
    assert all(
        0.5 < prediction.score <= 1 and not prediction.ambiguous
        for prediction in predictions
    )


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, model
):
    rng = random.Random(2)
    *no_letter_preds, long_text_pred, unseen_script_pred = identify(
        spark,
        model,
        [
            None,
            "",
            " \n",
            "12 + 7 = 19!",
            generate_prose(rng, 9000) + " " + generate_prose(rng, 90_000, "dd"),
            "言語識別",
        ],
    )
    assert no_letter_preds == [("und", 0, True)] * 4
    assert long_text_pred.lang_pred == "dd"
    assert unseen_script_pred.lang_pred in SYLLABLES and unseen_script_pred.score < 0.5


def test_filter_returns_identified_rows_unchanged(spark, model):
    text = generate_prose(random.Random(3), 30)
    docs_df = documents(
        spark, [(1, text), (1, text), (None, text), (2, "404"), (3, None)]
    )
    assert tuples(filter_identified_languages(docs_df, model)) == tuples(docs_df)[:3]


def test_handles_single_language_and_empty_training_sets(spark):
    docs_df = documents(spark, [(1, "kato mina", "aa")], "lang string")
    assert identify(spark, train_language_model(docs_df), ["any", "7"]) == [
        ("aa", 1, False),
        ("und", 0, True),
    ]
    untrained_model = train_language_model(docs_df.limit(0))
    assert identify(spark, untrained_model, ["any"]) == [("und", 0, True)]
    assert tuples(
        filter_identified_languages(
            documents(spark, enumerate(["any", "7", None])), untrained_model
        ),
        "text",
    ) == [("any",)]


def test_sample_respects_limits_balances_classes_and_is_independent_of_partitioning(
    spark,
):
    rows = [(n, f"{n:010}", "rare" if n % 10 == 0 else "common") for n in range(2000)]
    docs_df = documents(spark, rows, "lang string")
    sample = draw_balanced_sample(
        docs_df, docs_df, "lang", SampleLimit(rows=200, bytes=10_000)
    )
    assert len(sample.texts) == 200 and 80 < sample.labels.sum() < 120
    assert sample.priors == pytest.approx([0.9, 0.1])
    byte_limited_sample = draw_balanced_sample(
        docs_df.repartition(3),
        docs_df.repartition(5),
        "lang",
        SampleLimit(rows=200, bytes=505),
    )
    assert byte_limited_sample.texts == sample.texts[:50]
