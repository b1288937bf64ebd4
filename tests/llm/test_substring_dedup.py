"""Test suffix sorting against Python's built-in sort, and passage removal against a brute-force table of all windows."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from episurv.llm import fragments, substring_dedup
from episurv.llm.arrays import lengths_to_offsets
from episurv.llm.substring_dedup import remove_repeated_passages
from episurv.llm.suffix_sort import deep_shallow_sort, build_suffix_rows
from episurv.session import session_conf
from tests.helpers import tuples
from tests.llm import brute_force
from tests.llm.corpus import documents, generate_prose

REPETITIVE_TEXT_STRATEGY = st.lists(
    st.sampled_from(["a", "b", "\0", "é", "a" * 17, "ab" * 9, "abc" * 7]), max_size=25
).map("".join)
HYPOTHESIS_SETTINGS = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


@HYPOTHESIS_SETTINGS
@given(REPETITIVE_TEXT_STRATEGY, st.integers(1, 70))
def test_deep_shallow_sort_orders_suffixes(text, depth):
    data = text.encode()
    suffixes = [data[start : start + depth] for start in range(len(data))]
    lengths = np.array(list(map(len, suffixes)), int)
    order, group_starts = deep_shallow_sort(
        build_suffix_rows(
            np.frombuffer(data, np.uint8), np.arange(len(data)), lengths, depth
        )
    )
    assert [suffixes[start] for start in order] == sorted(suffixes)
    assert [suffixes[start] for start in order[group_starts]] == sorted(set(suffixes))


@HYPOTHESIS_SETTINGS
@given(
    st.lists(REPETITIVE_TEXT_STRATEGY, max_size=6),
    st.sampled_from([3, 4, 11, 24, 50, 153]),
)
def test_fragments_preserve_all_repeated_spans(texts, length):
    encoded = [text.encode() for text in texts]
    data = np.frombuffer(b"".join(encoded), np.uint8)
    offsets = lengths_to_offsets(list(map(len, encoded)))
    spans = fragments.find_repeated_spans(
        fragments.extract_fragments(np.arange(len(texts)), data, offsets, length),
        length,
    )
    expected = brute_force.remove_repeated_substrings(list(enumerate(texts)), length)
    assert spans.tolist() == [
        (doc_id, *span) for doc_id, _, removed, _ in expected for span in removed
    ]


def test_dictionary_compression_shrinks_short_blocks_losslessly():
    rng = random.Random(3)
    text = generate_prose(rng, 3000).encode() + bytes(range(256))
    text_fragments = fragments.extract_fragments(
        np.array([7]), np.frombuffer(text, np.uint8), np.array([0, len(text)]), 50
    )

    def measure_packed_size(dictionary):
        codec = fragments.BlockCodec(50, dictionary)
        blocks = list(
            codec.pack(text_fragments, np.arange(len(text_fragments.rows) + 1))
        )
        assert all(map(np.array_equal, codec.unpack(blocks), text_fragments))
        return sum(map(len, blocks))

    trained_dictionary = fragments.train_compression_dictionary(
        [generate_prose(rng, 150).encode() for _ in range(300)]
    )
    assert measure_packed_size(trained_dictionary) < 0.85 * measure_packed_size(b"")
    assert (
        fragments.train_compression_dictionary([])
        == fragments.train_compression_dictionary([b"", b"a"])
        == b""
    )


@pytest.mark.parametrize(
    "bucket_bytes", [4 << 20, 500], ids=["one bucket", "crowded buckets"]
)
def test_passage_removal_matches_brute_force(spark, monkeypatch, bucket_bytes):
    monkeypatch.setattr(substring_dedup, "PROBE_STEP", 2)
    monkeypatch.setattr(substring_dedup, "CHUNK_BYTES", bucket_bytes)
    rng = random.Random(0)
    footer = generate_prose(rng, 30, "dd")
    texts = [generate_prose(rng, 20_000), None, "", "x" * 500, "x" * 50, "x" * 49]
    for _ in range(400):
        source = rng.choice(texts) or ""
        start = rng.randint(0, len(source))
        copied_passage = rng.choice(
            [footer, source[start : start + rng.choice([49, 50, 51, 300])]]
        )
        texts.append(
            generate_prose(rng, rng.randint(0, 20), "cc")
            + copied_passage
            + generate_prose(rng, rng.randint(0, 20), "bb")
        )
    rows = list(zip(rng.sample(range(-500, 1 << 40), len(texts)), texts, strict=True))
    rows += rows[-5:]
    with session_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        actual = tuples(
            remove_repeated_passages(
                documents(spark, [*rows, (None, footer)]), bucket_bytes=bucket_bytes
            )
        )
    assert actual == [
        (None, len(footer.encode()), [], footer.encode()),
        *brute_force.remove_repeated_substrings(rows),
    ]


def test_ignores_matches_spanning_document_boundaries_and_repeats_within_a_document(
    spark,
):
    rows = [(1, "abc"), (2, "def"), (3, "abcdef abcdef"), (4, "-bcde-cdef ")]
    actual = tuples(
        remove_repeated_passages(documents(spark, rows).coalesce(1), length=4),
        "doc_id",
        "kept",
    )
    assert actual == [(1, b"abc"), (2, b"def"), (3, b"abcdef abcdef"), (4, b"--")]


def test_handles_empty_input_and_rejects_invalid_length(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="length"):
        remove_repeated_passages(documents(spark, []), length=154)
