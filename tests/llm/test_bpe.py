"""Test BPE encoding and decoding against ``tokenizers`` and ``tiktoken``. Malformed text and ids are synthetic."""

import base64
import json
import random
from functools import cache
from itertools import pairwise
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from episurv.llm import bpe
from episurv.llm.arrays import to_byte_buffer
from episurv.llm.bpe import BatchEncoder, BytePairCodec
from episurv.llm.word_pieces import ByteLevelPreTokenizer
from tests.helpers import tuples
from tests.llm.corpus import documents, generate_prose, get_tokenizer_path

TEXT_FRAGMENTS = [
    *"   \n\t\r\x00\x1c\x85\xa0 　''.!7٣é日́sSdae🙂",
    *(
        "'s",
        "'re",
        "'ll",
        "'v",
        "word",
        " Слово",
        "aaaa",
        "....",
        "0000",
        "<|endoftext|>",
        "<|endof",
        "text|>",
    ),
]
# Pre-tokenization regex that byte-level BPE tokenizers apply before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TEXTS_STRATEGY = st.lists(
    st.none()
    | st.text()
    | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60).map("".join),
    max_size=8,
)


@cache
def codec():
    return BytePairCodec.from_file(get_tokenizer_path())


@cache
def encoders(special_tokens_as_text=False):
    reference = Tokenizer.from_file(get_tokenizer_path())
    reference.encode_special_tokens = special_tokens_as_text
    return reference, BatchEncoder(codec(), special_tokens_as_text)


def encode_with_reference(texts, special_tokens_as_text=False):
    return [
        encoders(special_tokens_as_text)[0]
        .encode(text or "", add_special_tokens=False)
        .ids
        for text in texts
    ]


@pytest.mark.parametrize(
    ("as_text", "window_bytes"),
    [(False, 1 << 20), (True, 1 << 20), (False, 9), (False, 41)],
)
@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(texts=TEXTS_STRATEGY)
def test_encoding_matches_reference_and_round_trips(as_text, window_bytes, texts):
    with patch.object(bpe, "WINDOW_BYTES", window_bytes):
        ids = encoders(as_text)[1].encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == encode_with_reference(texts, as_text)
    assert codec().decode_batch(ids).to_pylist() == [text or "" for text in texts]


def test_edge_case_texts_in_one_batch_are_encoded_independently():
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 7))) for _ in range(20_000)
    ]
    with patch.object(bpe, "WINDOW_BYTES", 3001):
        assert encoders()[1].encode(
            pa.array(texts)
        ).to_pylist() == encode_with_reference(texts)


def test_pre_tokenization_matches_reference_across_unicode_scripts():
    characters = [
        chr(n) for n in [*range(0xD800), *range(0xE000, 0x20000, 3), 0x10FFFF]
    ]
    text = "".join(random.Random(1).sample(characters, len(characters)))
    (boundaries,) = ByteLevelPreTokenizer().cuts(
        *to_byte_buffer(pa.array([text])), 1 << 20
    )
    pieces = encoders()[0].pre_tokenizer.pre_tokenize_str(text)
    assert [stop - start for start, stop in pairwise(boundaries)] == [
        len(piece) for piece, _ in pieces
    ]


def test_full_vocabulary_and_repeated_characters_match_reference():
    texts = [encoders()[0].decode([n, n * 7919 % 50_256]) for n in range(50_256)]
    texts += [
        pattern * count
        for pattern in ("a", "-", " ", "ab", "0", "\n", "é")
        for count in range(1, 140)
    ]
    assert encoders()[1].encode(pa.array(texts)).to_pylist() == encode_with_reference(
        texts
    )


def test_decoding_arbitrary_ids_matches_reference():
    rng = random.Random(2)
    id_lists = [
        [rng.randrange(rng.choice([256, 256, 50_300])) for _ in range(9)] + [50_256]
        for _ in range(3000)
    ]
    expected = encoders()[0].decode_batch(id_lists, skip_special_tokens=False)
    assert codec().decode_batch(pa.array(id_lists)).to_pylist() == expected


def test_column_functions_handle_null_malformed_and_very_long_rows(spark):
    rng = random.Random(3)
    long_texts = [
        generate_prose(rng, 300_000, "cc"),
        base64.b64encode(rng.randbytes(90_000)).decode(),
        "ab" * 50_000,
    ]
    texts = [None, "", " ", "same", "same", *long_texts]
    docs_df = documents(spark, zip([None, *range(7)], texts, strict=True))
    ids = codec().encode(F.col("text"))
    actual = tuples(docs_df.select("doc_id", ids, codec().decode(ids)))
    assert [row[1:] for row in actual] == list(
        zip(encode_with_reference(texts), [text or "" for text in texts], strict=True)
    )
    assert tuples(docs_df.select("doc_id", codec().round_trip(F.col("text")))) == [
        (row[0], row[1:]) for row in actual
    ]
    assert docs_df.limit(0).select(ids).collect() == []

    malformed_df = spark.sql(
        "SELECT string(X'61FF') AS text, array(-1, 64, null, 99999) AS ids, null::array<int> AS absent"
    )
    decoded_df = malformed_df.select(
        *map(codec().decode, [ids, F.col("ids"), F.col("absent")])
    )
    assert tuples(decoded_df) == [("a�", "a", "")]


def test_merge_rules_recovered_from_rank_file_match_tokenizer_file():
    recovered = BytePairCodec.from_rank_file(
        get_tokenizer_path("byte_bpe_50k.tiktoken"), {"<|endoftext|>": 50_256}
    )
    assert recovered.rules.tolist() == codec().rules.tolist()
    assert (recovered.spellings, recovered.byte_ids.tolist()) == (
        codec().spellings,
        codec().byte_ids.tolist(),
    )


def test_multilingual_rank_file_matches_tiktoken(spark):
    path = get_tokenizer_path("byte_bpe_multi_50k.tiktoken")
    special_tokens = {"<|endoftext|>": 50_300}
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(str.split, Path(path).read_text().splitlines())
    }
    reference = tiktoken.Encoding(
        "plain",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
    rng = random.Random(4)
    texts = [
        reference.decode(rng.sample(range(start, start + 16), 16))
        for start in range(0, len(ranks), 16)
    ]
    texts += [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 30))) for _ in range(2000)
    ] + [None]
    round_trip_col = BytePairCodec.from_rank_file(path, special_tokens).round_trip(
        F.col("text")
    )
    actual = [
        row[1]
        for row in tuples(
            documents(spark, enumerate(texts)).select("doc_id", round_trip_col)
        )
    ]
    assert actual == [
        (reference.encode(text or "", allowed_special="all"), text or "")
        for text in texts
    ]


@pytest.mark.parametrize(
    ("first_byte", "longer", "special", "finding"),
    [
        (1, b"ab", {}, "lacks a single byte"),
        (0, b"ab", {"<s>": 256}, "share an id"),
        (0, b"abc", {}, "no merge"),
    ],
)
def test_rejects_rank_files_that_are_not_byte_level_bpe(
    tmp_path, first_byte, longer, special, finding
):
    tokens = [*(bytes([byte]) for byte in range(first_byte, 256)), longer]
    (tmp_path / "ranks").write_bytes(
        b"".join(b"%b %d\n" % (base64.b64encode(t), n) for n, t in enumerate(tokens))
    )
    with pytest.raises(ValueError, match=finding):
        BytePairCodec.from_rank_file(f"{tmp_path}/ranks", special)


def test_rejects_unsupported_vocabularies(tmp_path):
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        BytePairCodec.from_file(get_tokenizer_path("word_bpe_49k.json"))
    config = json.loads(Path(get_tokenizer_path()).read_text(encoding="utf-8"))
    config["model"]["merges"].reverse()
    (tmp_path / "reversed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="ranks before"):
        BytePairCodec.from_file(f"{tmp_path}/reversed.json")
