"""Test the jobs on generated tables, checking held-out accuracy and comparing digests with brute-force results."""

import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from episurv.llm import __main__ as command_line
from episurv.llm import jobs
from episurv.llm.tables import read_corpus_table
from tests.helpers import get_data_dir, get_query_plan, tuples
from tests.llm import brute_force
from tests.llm.corpus import get_tokenizer_path


def table(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet")


def read_texts(folder, name="documents"):
    return list(table(folder, name).iloc[:, :2].itertuples(index=False, name=None))


def is_held_out(doc_ids, fold, num_folds):
    return [zlib.crc32(str(doc_id).encode()) % num_folds == fold for doc_id in doc_ids]


@pytest.mark.parametrize(
    ("job", "label"), [(jobs.score_toxicity, "toxic"), (jobs.score_quality, "quality")]
)
def test_classifiers_have_high_held_out_recall_for_both_classes(spark, job, label):
    data_dir = get_data_dir("sf0.1")
    predictions = job(spark, data_dir).toPandas()
    assert (
        len(predictions) == len(table(data_dir, "documents"))
        and predictions.score.between(0, 1).all()
    )
    assert predictions.held_out.tolist() == is_held_out(predictions.doc_id, 0, 5)
    eval_set = predictions[predictions.held_out].merge(table(data_dir, "labels"))
    assert (eval_set.predicted == eval_set[label]).groupby(
        eval_set[label]
    ).mean().min() >= 0.88


@pytest.mark.parametrize(
    ("job", "label"), [(jobs.score_toxicity, "toxic"), (jobs.score_quality, "quality")]
)
def test_held_out_labels_do_not_leak_into_training(
    spark, generated_dir, tmp_path, job, label
):
    labels = table(generated_dir, "labels")
    labels.loc[is_held_out(labels.doc_id, 0, 5), label] = 1 - labels[label]
    labels.to_parquet(tmp_path / "labels.parquet")
    table(generated_dir, "documents").assign(lang="xx", source="xx").to_parquet(
        tmp_path / "documents.parquet"
    )
    assert tuples(job(spark, str(tmp_path))) == tuples(job(spark, generated_dir))


def test_held_out_language_labels_do_not_leak_into_training(
    spark, generated_dir, tmp_path
):
    docs = table(generated_dir, "documents").assign(source="xx")
    docs.loc[is_held_out(docs.doc_id, 1, 3), "lang"] = "xx"
    docs.to_parquet(tmp_path / "documents.parquet")
    actual, expected = (
        tuples(jobs.identify_languages(spark, folder))
        for folder in (str(tmp_path), generated_dir)
    )
    assert actual == expected


def test_language_id_is_accurate_on_held_out_documents(spark, generated_dir):
    predictions = (
        jobs.identify_languages(spark, generated_dir)
        .toPandas()
        .merge(table(generated_dir, "documents"))
    )
    assert predictions.held_out.tolist() == is_held_out(predictions.doc_id, 1, 3)
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() >= 0.99


def test_nearest_neighbour_search_has_high_recall(spark):
    embeddings = table(get_data_dir("sf0.1"), "embeddings").sort_values("vec_id")
    vectors = np.stack(embeddings.embedding).astype(float)
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    expected = {
        (query, neighbour)
        for query in range(0, len(vectors), 20)
        for neighbour in np.argsort(-scores[query])[:20]
    }
    actual = set(
        tuples(jobs.find_neighbours(spark, get_data_dir("sf0.1")), "query_id", "vec_id")
    )
    assert len(actual) == len(expected) and len(actual & expected) >= 0.99 * len(
        expected
    )
    assert (
        set(
            tuples(
                jobs.find_neighbours(spark, get_data_dir("sf0.1"), exact=True),
                "query_id",
                "vec_id",
            )
        )
        == expected
    )


def test_chat_digests_match_input(spark, generated_dir):
    turns = defaultdict(list)
    assistant_text = defaultdict(str)
    for row in (
        table(generated_dir, "conversations")
        .sort_values(["conv_id", "turn"])
        .itertuples()
    ):
        turns[row.conv_id].append(f"{row.role}\n{row.text}\n")
        assistant_text[row.conv_id] += row.text * (row.role == "assistant")
    audit_df = jobs.format_and_audit_chats(
        read_corpus_table(spark, generated_dir, "conversations")
    )
    assert [row[:5] for row in tuples(audit_df)] == [
        (
            n,
            len(lines),
            sha256("".join(lines).encode()).hexdigest(),
            len(assistant_text[n]),
            sha256(assistant_text[n].encode()).hexdigest(),
        )
        for n, lines in turns.items()
    ]


def test_each_source_is_sampled_within_half_a_document_of_target(spark, generated_dir):
    mixture = jobs.mix_sources(spark, generated_dir).toPandas()
    sources = mixture.groupby("source").agg(
        {"target": "first", "taken": "sum", "size": "max"}
    )
    assert sources.target.sum() == pytest.approx(
        sum(len(text.encode().split()) for _, text in read_texts(generated_dir))
    )
    assert ((sources.taken - sources.target).abs() <= sources["size"] / 2).all()
    assert (mixture.taken <= 3 * mixture["size"]).all()


def test_near_duplicate_groups_match_brute_force(spark, generated_dir):
    fingerprints = {
        doc_id: brute_force.simhash(text) for doc_id, text in read_texts(generated_dir)
    }
    expected = sorted(
        (n, f"{fingerprints[n]:016x}", group)
        for n, group in brute_force.find_connected_components(fingerprints).items()
    )
    assert tuples(jobs.group_near_duplicates(spark, generated_dir)) == expected


def test_repeated_passage_removal_matches_brute_force(spark, generated_dir):
    assert tuples(jobs.remove_repeated_passages(spark, generated_dir)) == [
        (doc_id, size, size - len(remaining), len(spans), sha256(remaining).hexdigest())
        for doc_id, size, spans, remaining in brute_force.remove_repeated_substrings(
            read_texts(generated_dir)
        )
    ]


def test_benchmark_leaks_match_brute_force(spark, generated_dir):
    matches = brute_force.contained_items(
        read_texts(generated_dir), read_texts(generated_dir, "benchmark")
    )
    flagged_df = jobs.flag_benchmark_leaks(spark, generated_dir).where("contaminated")
    assert (
        tuples(flagged_df, "doc_id") == sorted({match[:1] for match in matches}) != []
    )
    match_counts = Counter(match[1::2] for match in matches)
    assert tuples(jobs.report_leaked_items(spark, generated_dir)) == sorted(
        (*item, n) for item, n in match_counts.items()
    )


def encode_with_reference(folder):
    reference = Tokenizer.from_file(get_tokenizer_path())
    return {
        doc_id: reference.encode(text, add_special_tokens=False).ids
        for doc_id, text in sorted(read_texts(folder))
    }


def test_token_file_offsets_and_checksums_match_reference(spark, generated_dir):
    expected, offset = [], 0
    for doc_id, ids in encode_with_reference(generated_dir).items():
        expected.append(
            (doc_id, offset, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4")))
        )
        offset += len(ids) + 1
    assert tuples(jobs.encode_documents(spark, generated_dir)) == expected


def test_round_trip_digests_match_reference_ids_and_input_text(spark, generated_dir):
    texts = dict(read_texts(generated_dir))
    audit_df = jobs.audit_round_trip(spark, generated_dir)
    assert (
        get_query_plan(audit_df).count("EvalPython")
        == get_query_plan(audit_df).count("encode_and_decode(")
        == 1
    )
    assert tuples(audit_df) == [
        (
            n,
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(texts[n].encode()).hexdigest(),
        )
        for n, ids in encode_with_reference(generated_dir).items()
    ]


def test_top_documents_per_benchmark_item_match_brute_force(spark, generated_dir):
    expected = brute_force.rank_top_documents(
        read_texts(generated_dir), read_texts(generated_dir, "benchmark")
    )
    assert tuples(jobs.search_documents(spark, generated_dir)) == expected != []


def test_periodic_runs_are_collapsed(spark, generated_dir):
    expected = [
        (doc_id, *brute_force.periodic_runs(text))
        for doc_id, text in sorted(read_texts(generated_dir))
    ]
    assert tuples(jobs.collapse_periodic_runs(spark, generated_dir)) == expected


def test_cli_saves_job_output(spark, generated_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(
        ["format_chats", "--input", generated_dir, "--save", f"{tmp_path}/chats"]
    )
    assert tuples(spark.read.parquet(f"{tmp_path}/chats"), "conv_id", "valid") == [
        (n, True) for n in range(100)
    ]
