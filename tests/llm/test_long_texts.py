"""Test that worker memory stays bounded on a single very long text. Each measurement runs in its own process."""

import base64
import random
import re
import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from episurv.llm import arrays, bpe, language_id, periodic_runs, quality, toxicity
from episurv.llm.token_encoding import TextEncoder, Vocabulary
from episurv.llm.toxicity_grammar import build_clause_grammar
from episurv.llm.toxicity_lexicon import SEED_LEXICON
from tests.llm.corpus import generate_prose, get_tokenizer_path

PROC_STATUS_PATH = Path("/proc/self/status")
OPERATORS = ("toxicity", "quality", "language", "tokens", "bpe", "runs")
CASES = [(name, kind) for name in OPERATORS for kind in ("prose", "base64")]
CASES.append(("many languages", "batch"))


def make_language_scorer(num_languages):
    codebook = language_id.build_codebook(num_languages)
    weights = np.ones(
        (1 << language_id.BUCKET_BITS, codebook.shape[1]), np.float32, order="F"
    )
    return language_id.LanguageModel(
        [*map(str, range(num_languages))], codebook, np.abs(codebook), weights
    ).identify_batch


def read_memory_mb(field):
    return int(re.search(rf"{field}:\s*(\d+)", PROC_STATUS_PATH.read_text())[1]) >> 10


def megabytes_added(name, file):
    operator_fn = {
        "toxicity": lambda: partial(
            toxicity.clause_weights,
            lexicon=SEED_LEXICON,
            grammar=build_clause_grammar(),
        ),
        "quality": lambda: partial(
            quality.FEATURES.average,
            vectors=np.ones((1 << quality.BUCKET_BITS, 2), order="F"),
        ),
        "language": lambda: make_language_scorer(4),
        "many languages": lambda: make_language_scorer(176),
        "tokens": lambda: TextEncoder(
            Vocabulary.from_file(get_tokenizer_path())
        ).encode,
        "bpe": lambda: bpe.BatchEncoder(
            bpe.BytePairCodec.from_file(get_tokenizer_path())
        ).encode,
        "runs": lambda: periodic_runs.runs_of_batch,
    }[name]()
    data = np.fromfile(file, np.uint8)
    text = arrays.from_byte_buffer(data, np.array([0, len(data)])).cast(pa.string())
    operator_fn(pa.array(["warm up"]))
    baseline_mb = read_memory_mb("VmRSS")
    operator_fn(text)
    return read_memory_mb("VmHWM") - baseline_mb


def in_new_process(name, file):
    script = f"from {__name__} import megabytes_added; print(megabytes_added({name!r}, {str(file)!r}))"
    return int(
        subprocess.check_output(
            [sys.executable, "-c", script], cwd=Path(__file__).parents[2]
        )
    )


@pytest.fixture(scope="module")
def measurements(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("long")
    rng = random.Random(0)
    batch = generate_prose(rng, 450_000, "bb").encode() + b" you idiot. "
    texts = {
        "batch": batch,
        "prose": 14 * batch,
        "base64": base64.b64encode(rng.randbytes(15 << 20)),
    }
    for kind, data in texts.items():
        (data_dir / kind).write_bytes(data)
    assert (data_dir / "prose").stat().st_size > 50e6
    with ThreadPoolExecutor(6) as pool:
        return {
            (name, kind): pool.submit(in_new_process, name, data_dir / kind)
            for name, kind in reversed(CASES)
        }


@pytest.mark.skipif(
    not PROC_STATUS_PATH.exists(), reason="peak memory is read from Linux"
)
@pytest.mark.parametrize(("name", "kind"), CASES)
def test_long_text_increases_peak_memory_by_under_200_mb(measurements, name, kind):
    assert measurements[name, kind].result() < 200


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.none() | st.text("ab é\n", max_size=30), max_size=8), st.integers(1, 20)
)
def test_windows_preserve_text_and_split_on_word_boundaries(texts, chunk_bytes):
    chunks_by_text = [[] for _ in texts]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(arrays, "CHUNK_BYTES", chunk_bytes)
        for row_slice, window in arrays.iter_text_windows(pa.array(texts, pa.string())):
            assert len(arrays.to_byte_buffer(window)[0]) <= chunk_bytes + len(
                re.split("[ \n]", window[-1].as_py())[-1].encode()
            )
            for chunks, chunk in zip(
                chunks_by_text[row_slice], window.to_pylist(), strict=True
            ):
                chunks.append(chunk)
    assert ["".join(chunks) for chunks in chunks_by_text] == [
        text or "" for text in texts
    ]
    assert all(
        chunks and all(chunk[0].isspace() for chunk in chunks[1:])
        for chunks in chunks_by_text
    )
