"""Corpus pipeline from raw documents to token files: language ID, near-dedup, decontamination, mixing and encoding.

Each stage consumes the previous stage's output. Outputs are written to Parquet and read back, so executor loss
recomputes at most part of one stage, and an interrupted run can continue with ``--resume``. Extra columns pass
through unchanged regardless of name, texts are never truncated, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <input folder> <output folder>
"""

import argparse
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from episurv.filesystem import exists
from episurv.llm import decontamination, jobs, language_id, mixing, simhash
from episurv.llm.tables import read_corpus_table, configure_small_batches
from episurv.session import build_session
from episurv.workspace import new_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language is undetermined or ambiguous, including null and empty texts.

    Documents without a ``lang`` label are excluded from training but are still classified.
    """
    configure_small_batches(spark)
    return language_id.filter_identified_languages(docs, jobs.fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, and deduplicate identical rows.

    Null texts and texts with no words form a single cluster. Rows with a null id are kept.
    """
    configure_small_batches(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Texts and items that are null or have no words never match, and items shorter than five words only trigger a
    warning. Rows with the same id, including a null id, are kept or dropped together.
    """
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target size. A document sampled twice produces two rows.

    A null source is treated as its own source, and a null text has size 0. Rows with the same id, including a null
    id, are sampled together.
    """
    _, plan = jobs.size_and_plan_mix(docs)
    return mixing.sample_mix(docs, plan)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, token_dir: str | None = None
) -> DataFrame:
    """Write the token files and return each document's location and checksum.

    Null texts are treated as empty, duplicate rows are each written, and rows with a null id are skipped.
    """
    configure_small_batches(spark)
    return jobs.write_and_audit_tokens(docs, token_dir)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_output", write_tokens),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each stage's table and the ``tokens`` directory are written under ``output_dir``, which must not already exist.
    It defaults to a new scratch path in the shared directory.

    With ``resume``, ``output_dir`` may contain an interrupted run over the same input, and completed stages are
    reused. Partial output is neither read nor deleted: the retry writes to numbered directories such as ``tokens.2``.
    """
    folder = output_dir or new_scratch_path(spark, "corpus")
    if exists(spark, folder) and not resume:
        raise FileExistsError(f"{folder} exists already")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        table_path, token_dir = _resolve_attempt_paths(spark, folder, stage_name)
        if not _is_stage_complete(spark, table_path):
            run_stage = (
                partial(stage, token_dir=token_dir) if stage is write_tokens else stage
            )
            run_stage(spark, docs, sf_dir).write.parquet(table_path)
        docs = spark.read.parquet(table_path)
    return docs


def _is_stage_complete(spark: SparkSession, table_path: str) -> bool:
    return exists(spark, f"{table_path}/_SUCCESS")


def _resolve_attempt_paths(
    spark: SparkSession, folder: str, stage_name: str
) -> tuple[str, str]:
    """Return the table and token paths of the stage's completed attempt, or of the next attempt if none completed."""
    for attempt in count(1):
        suffix = f".{attempt}" if attempt > 1 else ""
        table_path = f"{folder}/{stage_name}{suffix}"
        token_dir = f"{folder}/tokens{suffix}"
        if _is_stage_complete(spark, table_path) or not (
            exists(spark, table_path) or exists(spark, token_dir)
        ):
            return table_path, token_dir


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input_dir",
        help="the folder that holds documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output_dir", help="a new folder for the stages' tables and the token files"
    )
    parser.add_argument(
        "--resume", action="store_true", help="go on with the stopped run in output_dir"
    )
    arguments = parser.parse_args()
    written = run(
        build_session(), arguments.input_dir, arguments.output_dir, arguments.resume
    )
    written.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()
