"""Test that token files contain exactly the reference tokenizer's output, in order."""

import base64
import random
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from episurv.llm import token_encoding
from episurv.llm.token_encoding import TextEncoder, Vocabulary
from episurv.llm.token_files import open_shard, read_token_shards, write_token_shards
from episurv.session import session_conf
from tests.helpers import tuples
from tests.llm.corpus import documents, generate_prose, get_tokenizer_path

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x00\x1c\x85\xa0 　'.7é日",
    "  ",
    " a",
    "'s",
    "word",
    " Слово",
    "🙂",
    "<|endoftext|>",
]


@cache
def encoders(name, special_tokens_as_text):
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    reference_tokenizer.encode_special_tokens = special_tokens_as_text
    return reference_tokenizer, TextEncoder(
        Vocabulary.from_file(get_tokenizer_path(name)), special_tokens_as_text
    )


def assert_encoding_matches_reference(
    texts, name="byte_bpe_50k.json", special_tokens_as_text=False
):
    reference_tokenizer, encoder = encoders(name, special_tokens_as_text)
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == expected


@pytest.mark.parametrize(
    ("name", "as_text"),
    [
        ("byte_bpe_50k.json", False),
        ("byte_bpe_50k.json", True),
        ("word_bpe_49k.json", False),
    ],
)
@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.none()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
        max_size=8,
    )
)
def test_per_word_encoding_matches_reference(name, as_text, texts):
    assert_encoding_matches_reference(texts, name, as_text)


def test_encoding_matches_reference_after_full_cache_is_reset(monkeypatch):
    monkeypatch.setattr(token_encoding, "MEMO_BYTES", 100)
    for seed in range(3):
        assert_encoding_matches_reference([generate_prose(random.Random(seed), 200)])


def test_windowed_encoding_matches_reference(monkeypatch):
    monkeypatch.setattr(token_encoding, "WINDOW_BYTES", 500)
    rng = random.Random(0)
    edge_case_texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.choice([0, 3, 9, 900])))
        for _ in range(300)
    ]
    assert_encoding_matches_reference(
        [*edge_case_texts, base64.b64encode(rng.randbytes(9000)).decode(), "a" * 3000]
    )


@pytest.mark.parametrize(("end_id", "dtype"), [(2, "<u2"), (70_000, "<u4")])
def test_token_shards_round_trip_in_doc_id_order(spark, tmp_path, end_id, dtype):
    rng = random.Random(0)
    rows = [
        (n * 7919 % 300 - 50, generate_prose(rng, rng.randint(1, 40), "cc"))
        for n in range(300)
    ]
    rows += [
        (1 << 40, generate_prose(rng, 50_000)),
        (400, None),
        (401, ""),
        (402, "b"),
        (402, "a"),
        (402, "a"),
    ]
    output_dir = str(tmp_path / "token files")
    with session_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        manifest_df = write_token_shards(
            documents(spark, [*rows, (None, "no id")]),
            output_dir,
            get_tokenizer_path(),
            end_id,
            1000,
        )
    # Simulate an orphaned file left by a task that failed mid-write.
    Path(output_dir, "shard-000000-0000-abandoned.tokens").write_bytes(b"\1")

    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = []
    start = 0
    for doc_id, text in sorted((doc_id, text or "") for doc_id, text in rows):
        ids = np.array(
            [*reference_tokenizer.encode(text, add_special_tokens=False).ids, end_id],
            "<u4",
        )
        expected.append((doc_id, start, len(ids), ids.tobytes()))
        start += len(ids)
    assert tuples(read_token_shards(spark, output_dir)) == expected

    shards = [
        open_shard(output_dir, name, shard_dtype)
        for _, name, shard_dtype in tuples(manifest_df, "base", "name", "dtype")
    ]
    assert len(shards) > 8 and all(
        isinstance(s.tokens, np.memmap) and s.tokens.dtype == dtype for s in shards
    )
    assert np.concatenate([s.tokens for s in shards]).astype(
        "<u4"
    ).tobytes() == b"".join(row[3] for row in expected)


def test_empty_input_writes_empty_dataset_that_cannot_be_overwritten(spark, tmp_path):
    write_token_shards(documents(spark, []), str(tmp_path), get_tokenizer_path(), 2)
    assert read_token_shards(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_shards(
            documents(spark, [(1, "a")]), str(tmp_path), get_tokenizer_path(), 2
        )
