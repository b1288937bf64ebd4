"""End-to-end pipeline tests on a synthetic corpus that exercises every stage, and on an empty corpus."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from episurv.llm.token_files import read_manifest
from tests.helpers import tuples
from tests.llm.corpus import documents, generate_prose


def write_corpus(spark, folder, rows, items):
    documents(spark, rows, "lang string, source string").write.parquet(
        f"{folder}/documents.parquet"
    )
    spark.createDataFrame(items, "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    question = generate_prose(rng, 30)
    clean = [
        (n, generate_prose(rng, 100, lang), lang, "web")
        for n, lang in enumerate(["aa", "bb"] * 60)
    ]
    clean.append((200, generate_prose(rng, 3000), None, None))
    invalid = [
        (300, None, "aa", "web"),
        (301, "", "aa", "web"),
        (302, "404 -- 500", None, "web"),
    ]
    duplicates = [
        (400, clean[1][1].upper().replace("Ö", "ö"), "bb", "web"),
        (401, clean[120][1] + " ka", "aa", "web"),
    ]
    duplicates.append(clean[0])
    contaminated = [
        (
            500,
            f"{generate_prose(rng, 20_000)} {question} {generate_prose(rng, 50)}",
            "aa",
            "web",
        )
    ]
    input_dir = write_corpus(
        spark,
        tmp_path,
        clean + invalid + duplicates + contaminated,
        [(1, question), (2, None)],
    )
    output_dir = f"{tmp_path}/output"
    result_df = corpus_pipeline.run(spark, input_dir, output_dir)

    stage_dfs = [
        spark.read.parquet(f"{output_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == spark.read.parquet(f"{input_dir}/documents.parquet").dtypes
        for df in stage_dfs
    )
    *filtered, mixed = (
        Counter(tuples(df, "doc_id", "text", "lang", "source")) for df in stage_dfs
    )
    assert filtered == [
        Counter(clean + duplicates + contaminated),
        Counter(clean + contaminated),
        Counter(clean),
    ]
    assert set(mixed) < set(clean) and mixed[clean[120]] == 3
    assert sum(100 * count for row, count in mixed.items() if row[3] == "web") == 6000

    token_spans = tuples(result_df, "start", "n_tokens", "doc_id")
    assert [doc_id for _, _, doc_id in token_spans] == sorted(
        row[0] for row in mixed.elements()
    )
    assert sum(token_spans[-1][:2]) == sum(
        row.tokens for row in read_manifest(spark, f"{output_dir}/tokens").collect()
    )
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, input_dir, output_dir)


def test_interrupted_run_resumes_after_last_completed_stage(spark, tmp_path):
    input_dir = write_corpus(spark, tmp_path, [], [])
    output_dir = tmp_path / "output"
    stage_df = documents(
        spark,
        [(1, "ka ko", "aa", "web"), (2, "mi mu", "aa", "web")],
        "lang string, source string",
    )
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_df.coalesce(1).write.parquet(f"{output_dir}/{name}")
    # Simulate the partially written manifest of a run interrupted during its last stage.
    partial_manifest = output_dir / "tokens" / "manifest" / "part-0.parquet"
    partial_manifest.parent.mkdir(parents=True)
    partial_manifest.write_bytes(b"PAR1")

    result_rows = tuples(
        corpus_pipeline.run(spark, input_dir, str(output_dir), resume=True)
    )
    assert [row[0] for row in result_rows] == [1, 2] and partial_manifest.exists()
    assert (
        sum(
            row.documents
            for row in read_manifest(spark, f"{output_dir}/tokens.2").collect()
        )
        == 2
    )
    files_before = set(output_dir.rglob("*"))
    assert (
        tuples(corpus_pipeline.run(spark, input_dir, str(output_dir), resume=True))
        == result_rows
    )
    assert set(output_dir.rglob("*")) == files_before


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
