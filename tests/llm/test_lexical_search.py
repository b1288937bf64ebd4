"""Test top-k search against a brute-force reference that scores every document. Queries are synthetic."""

import random

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from episurv.llm import arrays, lexical_search
from episurv.llm.__main__ import main
from episurv.llm.lexical_search import (
    EMPTY_RANKING,
    Shard,
    build_index,
    open_index,
    nra_top_k,
)
from episurv.session import session_conf
from tests.helpers import tuples
from tests.llm import brute_force
from tests.llm.corpus import make_benchmark_df, documents, generate_prose


@pytest.mark.parametrize(
    ("shard_bytes", "block_terms", "k"), [(8 << 20, 1 << 16, 20), (2000, 100, 5)]
)
def test_rankings_match_brute_force_across_shard_and_block_sizes(
    spark, monkeypatch, shard_bytes, block_terms, k
):
    monkeypatch.setattr(arrays, "CHUNK_BYTES", shard_bytes // 4)
    rng = random.Random(k)
    texts = [
        generate_prose(rng, rng.randint(1, 120), rng.choice(["aa", "cc"])).title()
        for _ in range(500)
    ]
    texts += [texts[0]] * 250 + [generate_prose(rng, 30_000) + " needle"]
    docs = list(zip(rng.sample(range(-1000, 1000), len(texts)), texts, strict=True))
    queries = [
        generate_prose(rng, rng.randint(1, 40), rng.choice(["aa", "cc"]))
        for _ in range(30)
    ]
    items = list(
        enumerate(
            [*queries, texts[0], "NEEDLE", "ka ka ka ko", generate_prose(rng, 2000)]
        )
    )
    with session_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = tuples(
            build_index(documents(spark, docs), shard_bytes).search(
                make_benchmark_df(spark, items), k, block_terms
            )
        )
    assert actual == brute_force.rank_top_documents(docs, items, k)


def generate_shard(rng, first_id, rare_doc_count):
    """Generate a 1,000-document shard with two terms in every document and one rare term."""
    doc_positions = [
        rng.permutation(1000)[:size] for size in (1000, 1000, rare_doc_count)
    ]
    impacts = [
        np.sort(rng.integers(100, 200, len(positions)))[::-1]
        for positions in doc_positions
    ]
    shard = Shard(
        first_id + np.arange(1000),
        np.concatenate(doc_positions),
        np.concatenate(impacts),
    )
    return (
        shard,
        np.array([0, 1000, 2000]),
        np.array([1000, 2000, 2000 + rare_doc_count]),
        np.array([1, 1, 50]),
    )


def test_nra_terminates_early_when_shard_cannot_improve_top_k():
    rng, top_k, scores, read_counts = np.random.default_rng(0), EMPTY_RANKING, [], []
    for shard_index in range(60):
        shard, starts, stops, weights = generate_shard(rng, 1000 * shard_index, 3)
        top_k, postings_read = nra_top_k(shard, starts, stops, weights, top_k, 5)
        scores += np.bincount(
            shard.places, weights.repeat(stops - starts) * shard.impacts
        ).tolist()
        read_counts.append(postings_read)
    expected = np.argsort(-np.array(scores), kind="stable")[:5]
    assert (top_k.doc_ids.tolist(), top_k.scores.tolist()) == (
        expected.tolist(),
        [scores[n] for n in expected],
    )
    assert np.median(read_counts) < 20 and sum(read_counts) < 0.4 * 60 * 2003


def test_search_handles_null_duplicate_and_unicode_rows(spark):
    docs = [
        (1, "Élan_vital, 42"),
        (1, "Élan_vital, 42"),
        (2, "élan\x00VITAL\x7f日本"),
        (3, None),
        (4, ""),
        (5, "?!"),
    ]
    docs += [(6, "other words"), (7, "more of them")]
    index = build_index(documents(spark, [*docs, (None, "vital")]))
    items = [(1, "élan"), (2, "vital vital 42"), (3, None), (4, "..."), (5, "absent")]
    edge_case_items = [items[0], (None, "vital"), (6, "日本"), (6, "words")]
    actual = tuples(index.search(make_benchmark_df(spark, items + edge_case_items)))
    assert actual == brute_force.rank_top_documents(docs, [*items, (6, "日本 words")])
    assert [row[::2] for row in actual] == [
        (1, 2),
        (2, 1),
        (2, 1),
        (2, 2),
        (6, 6),
        (6, 2),
    ]
    assert index.search(make_benchmark_df(spark, [])).collect() == []


def test_zero_weight_term_or_empty_vocabulary_returns_no_results(spark):
    items_df = make_benchmark_df(spark, [(1, "the")])
    for docs in ([(n, "the") for n in range(600)], [(1, "?")], []):
        assert build_index(documents(spark, docs)).search(items_df).collect() == []


def test_saved_index_is_searchable_without_source_documents(spark, tmp_path):
    rng = random.Random(1)
    docs = [(n, generate_prose(rng, rng.randint(1, 60))) for n in range(200)]
    items = [(n, generate_prose(rng, 5)) for n in range(4)]
    documents(spark, docs).write.parquet(f"{tmp_path}/corpus/documents.parquet")
    make_benchmark_df(spark, items).write.parquet(f"{tmp_path}/asked/benchmark.parquet")
    main(["index_documents", f"--input={tmp_path}/corpus", f"--index={tmp_path}/index"])
    main(
        [
            "search_documents",
            f"--input={tmp_path}/asked",
            f"--index={tmp_path}/index",
            f"--save={tmp_path}/found",
        ]
    )
    assert tuples(
        spark.read.parquet(f"{tmp_path}/found")
    ) == brute_force.rank_top_documents(docs, items)


def test_term_lookup_scans_small_fraction_of_saved_index(spark, tmp_path):
    docs_df = spark.range(200_000, numPartitions=1).selectExpr(
        "id AS doc_id", "string(id * 7919 % 200000) AS text"
    )
    build_index(docs_df).save(f"{tmp_path}/index")
    index = open_index(spark, f"{tmp_path}/index")
    terms_df = spark.range(12).selectExpr("string(8001 * id) AS term")
    posting_lists_df = index.lists_of(terms_df)
    assert len(posting_lists_df.toArrow()) == 12 + index.shards
    scan = posting_lists_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 200_000 / 20


def test_empty_index_round_trips_and_overwrite_or_partial_index_raises(spark, tmp_path):
    index = build_index(documents(spark, []))
    index.save(f"{tmp_path}/whole")
    assert (
        open_index(spark, f"{tmp_path}/whole")
        .search(make_benchmark_df(spark, [(1, "the")]))
        .collect()
        == []
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        index.save(f"{tmp_path}/whole")
    index.lists.write.parquet(f"{tmp_path}/half/lists")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        open_index(spark, f"{tmp_path}/half")


def test_index_splits_shards_at_max_document_count(spark):
    docs_df = spark.range(150_000, numPartitions=1).selectExpr(
        "id AS doc_id", "string(id % 50000) AS text"
    )
    index = build_index(docs_df)
    assert index.shards == -(-150_000 // lexical_search.MAX_SHARD_DOCUMENTS)
    assert tuples(index.search(make_benchmark_df(spark, [(1, "15535")])), "doc_id") == [
        (15_535,),
        (65_535,),
        (115_535,),
    ]
