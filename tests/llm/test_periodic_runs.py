"""Test periodic run detection against a brute-force reference that tries every period."""

import random
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from episurv.llm import arrays, periodic_runs
from episurv.llm.jobs import collapse_and_audit_runs
from episurv.llm.periodic_runs import find_runs, runs_of_batch
from tests.helpers import tuples
from tests.llm import brute_force
from tests.llm.corpus import documents, generate_prose


def detect_runs(texts, *limits):
    rows = runs_of_batch(pa.array(texts, pa.string()), *limits).to_pylist()
    return [
        ([tuple(run.values()) for run in row["runs"]], row["collapsed"]) for row in rows
    ]


def generate_nested_repeats(rng, depth):
    """Generate words from a tiny vocabulary, with nested repeats that may end mid-period."""
    if depth == 0:
        return rng.choices("abc", k=rng.randint(1, 4))
    unit = [
        word
        for _ in range(rng.randint(1, 2))
        for word in generate_nested_repeats(rng, rng.randrange(depth))
    ]
    return (unit * 9)[: round(len(unit) * rng.uniform(1, 5))] + rng.choices(
        "abc", k=rng.randint(0, 1)
    )


@pytest.mark.parametrize("limits", [(24, 3), (1, 3), (7, 4), (50, 3)])
def test_detects_all_nested_and_overlapping_runs(limits):
    rng = random.Random(sum(limits))
    texts = [" ".join(generate_nested_repeats(rng, 5)) for _ in range(300)]
    expected = [brute_force.periodic_runs(text, *limits) for text in texts]
    assert detect_runs(texts, *limits) == expected
    assert max(period for runs, _ in expected for _, _, period in runs) > 128


@pytest.mark.parametrize(("window_bytes", "block_grams"), [(1, 1), (7, 5), (90, 64)])
def test_results_are_independent_of_window_and_block_sizes(
    monkeypatch, window_bytes, block_grams
):
    monkeypatch.setattr(arrays, "CHUNK_BYTES", window_bytes)
    monkeypatch.setattr(periodic_runs, "BLOCK_GRAMS", block_grams)
    rng = random.Random(window_bytes)
    spaced_texts = [
        "".join(
            word + rng.choice([" ", "\n \t"])
            for word in generate_nested_repeats(rng, 4)
        )
        for _ in range(25)
    ]
    texts = [
        None,
        *spaced_texts[:9],
        "",
        " " * 20,
        "é x " * 15 + " end",
        None,
        *spaced_texts[9:],
        "",
    ]
    assert detect_runs(texts) == list(map(brute_force.periodic_runs, texts))
    assert detect_runs([]) == []


def test_detects_long_period_when_seeds_recur_at_shorter_distances():
    unit = "a " * 20 + "b " + "a " * 21 + "b "
    fibonacci = ["b ", "a "]
    for _ in range(15):
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts = [
        unit * 3,
        fibonacci[-1],
        " ".join(str(n.bit_count() % 2) for n in range(4096)),
    ]
    assert detect_runs(texts) == list(map(brute_force.periodic_runs, texts))
    assert detect_runs(texts)[0] == ([(0, 129, 43)], unit.strip())


def test_detects_runs_at_thresholds_but_not_below():
    for period in (1, 7, 8, 9, 16, 17, 32, 33, 100):
        length = max(24, 3 * period)
        words = [str(n % period) for n in range(length)]
        texts = [
            " ".join(["first", *run_words, "last"]) for run_words in (words, words[:-1])
        ]
        assert [runs for runs, _ in detect_runs(texts)] == [[(1, length, period)], []]


def test_single_word_run_is_extended_only_once(monkeypatch):
    calls = []
    original_matching = periodic_runs._matching
    monkeypatch.setattr(
        periodic_runs,
        "_matching",
        lambda *args: calls.append(1) or original_matching(*args),
    )
    assert detect_runs(["go " * 200_000]) == [([(0, 200_000, 1)], "go")]
    assert len(calls) == 2


def test_find_runs_handles_edge_cases_and_long_texts(spark):
    long_text = generate_prose(random.Random(0), 150_000) + " end"
    short_texts = [
        None,
        "",
        " \n",
        "a " * 12,
        "a " * 12,
        "a " * 12,
        "\ta\x0b\r\x0c" * 24,
        "a\xa0b A\x1cb " * 12,
        "a A " * 11,
    ]
    texts = [*short_texts, " ".join([long_text] * 4)]
    docs_df = documents(spark, zip([None, *range(9)], texts, strict=True)).coalesce(1)
    actual = [
        tuple(result)
        for _, result in tuples(docs_df.select("doc_id", find_runs(F.col("text"))))
    ]
    assert actual == [
        *map(brute_force.periodic_runs, short_texts),
        ([(0, 600_004, 150_001)], long_text),
    ]
    assert docs_df.limit(0).select(find_runs(F.col("text"))).collect() == []
    with pytest.raises(ValueError, match="three times"):
        find_runs(F.col("text"), min_repeats=2)


def test_audit_reports_most_repeated_run_and_breaks_ties_by_position(spark):
    def sha256_hex(text):
        return sha256(text.encode()).hexdigest()

    text = "a b c " * 9 + "d e " * 25 + "f " * 25
    assert tuples(
        collapse_and_audit_runs(documents(spark, [(1, text), (1, text), (2, None)]))
    ) == [
        *[
            (
                1,
                3,
                27,
                50,
                2,
                25_000,
                sha256_hex("0,27,3\n27,50,2\n77,25,1\n"),
                sha256_hex("a b c d e f"),
            )
        ]
        * 2,
        (2, 0, None, None, None, None, sha256_hex(""), sha256_hex("")),
    ]
