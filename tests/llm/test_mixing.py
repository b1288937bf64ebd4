"""Test source mixing against reference implementations of sort-based sampling and iterative budget allocation."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from episurv.llm import mixing
from tests.helpers import tuples
from tests.llm.corpus import documents, has_python_step, with_conflicting_columns


def make_sizes_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, source string, size long")
    )


def make_weights_df(spark, rows):
    return spark.createDataFrame(list(rows), "source string, weight int")


def allocate_expected_budget(budget, weights, caps):
    shares = {
        source: budget * weight / sum(weights.values())
        for source, weight in weights.items()
    }
    capped = {
        source: caps[source] for source in weights if shares[source] > caps[source]
    }
    uncapped_weights = {
        source: weight for source, weight in weights.items() if source not in capped
    }
    return (
        capped
        | allocate_expected_budget(
            budget - sum(capped.values()), uncapped_weights, caps
        )
        if capped
        else shares
    )


def test_word_count_splits_on_ascii_whitespace_only(spark):
    docs_df = documents(
        spark,
        enumerate([None, "", " \t", "a\x0bb\rc  d\n", "a\xa0b　c", "word " * 200_000]),
    )
    assert [
        size for _, size in tuples(docs_df.select("doc_id", mixing.word_count("text")))
    ] == [0, 0, 0, 4, 1, 200_000]


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    sizes_df = make_sizes_df(
        spark, [(0, source, 0) for source in ["b", None, "É", "B", "b", ""]]
    )
    assert dict(tuples(mixing.assign_cyclic_weights(sizes_df, (1, 2, 3)))) == {
        "": 1,
        "B": 2,
        "b": 3,
        "É": 1,
        None: 2,
    }


def test_mixes_match_sort_based_accuracy_and_are_nested_across_budgets(spark):
    rng = random.Random(0)
    weights = {"hot": 1, "mid": 3, "tiny": 9, "small": 4, None: 2}
    budgets = (0.1, 1, 2, 5)
    sources = (
        ["hot"] * 30_000
        + ["mid"] * 8000
        + ["tiny"] * 3
        + ["small"] * 2500
        + [None] * 6000
    )
    sizes_df = make_sizes_df(
        spark, [(n, source, rng.randint(0, 99)) for n, source in enumerate(sources)]
    )
    assigned_df = mixing.assign_copies(
        sizes_df,
        mixing.plan_mix(sizes_df, make_weights_df(spark, weights.items()), budgets),
    )
    assert not has_python_step(assigned_df)
    sort_key = F.shiftrightunsigned(F.xxhash64(F.lit(0), "document.doc_id"), 1).alias(
        "order"
    )
    actual = assigned_df.select(
        "source", "budget", "target", "copies", "document.size", sort_key
    ).toPandas()

    totals = {
        source: actual[actual.source.isin([source]) & (actual.budget == 1)][
            "size"
        ].sum()
        for source in weights
    }
    for budget in budgets:
        targets = allocate_expected_budget(
            budget * sum(totals.values()),
            weights,
            {source: 3 * totals[source] for source in totals},
        )
        for source, target in targets.items():
            rows = actual[
                actual.source.isin([source]) & (actual.budget == budget)
            ].sort_values("order")
            assert len(rows) == sources.count(
                source
            ) and rows.target.unique() == pytest.approx([target])
            assert rows.copies.is_monotonic_decreasing and rows.copies.max() <= min(
                rows.copies.min() + 1, 3
            )
            min_error = min(
                abs(prefix_sum - target % totals[source])
                for prefix_sum in [0, *rows["size"].cumsum()]
            )
            assert abs(rows.copies @ rows["size"] - target) == pytest.approx(
                min_error, abs=1e-6
            )
    assert (
        actual.pivot(index="order", columns="budget", values="copies")
        .diff(axis=1)
        .fillna(0)
        >= 0
    ).all(axis=None)


def test_mix_handles_nulls_duplicates_and_unmatched_sources(spark):
    rows = [
        (1, "a", 5),
        (1, "a", 5),
        (None, "a", 10),
        (2, "a", None),
        (3, "unweighted", 20),
        (4, "empty", 0),
    ]
    sizes_df = make_sizes_df(spark, rows)
    plan_df = mixing.plan_mix(
        sizes_df,
        make_weights_df(
            spark, [("a", 1), ("a", 1), ("a", None), ("empty", 5), ("absent", 7)]
        ),
    )
    assert tuples(plan_df, "source", "source_size", "target") == [
        ("a", 20, 40),
        ("empty", 0, 0),
        ("unweighted", 20, 0),
    ]
    mix_df = mixing.sample_mix(sizes_df.repartition(3), plan_df)
    assert mix_df.dtypes == sizes_df.dtypes
    assert Counter(tuples(mix_df)) == Counter(
        2 * tuples(sizes_df.where("source = 'a'"))
    )


def test_empty_input_returns_empty_mix(spark):
    sizes_df = make_sizes_df(spark, [])
    assert (
        mixing.sample_mix(
            sizes_df,
            mixing.plan_mix(sizes_df, mixing.assign_cyclic_weights(sizes_df, (1,))),
        ).collect()
        == []
    )
