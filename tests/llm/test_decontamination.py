"""Test benchmark containment against a brute-force all-pairs comparison. The benchmark items are synthetic."""

import random
from functools import partial

import pytest

from episurv.llm import decontamination
from episurv.llm.decontamination import (
    drop_contaminated,
    find_contained_items,
    flag_contaminated,
)
from episurv.llm.screening import join_rare_keys
from episurv.operators.joins import broadcast_if_small
from episurv.session import session_conf
from tests.helpers import tuples
from tests.llm import brute_force
from tests.llm.corpus import (
    make_benchmark_df,
    documents,
    generate_prose,
    has_python_step,
)


@pytest.mark.parametrize(
    ("threshold", "broadcast_bytes"), [(0.8, 1 << 20), (0.5, 0), (1.0, 1 << 20)]
)
def test_finds_all_pairs_at_or_above_threshold(
    spark, monkeypatch, threshold, broadcast_bytes
):
    for join_fn in (broadcast_if_small, join_rare_keys):
        monkeypatch.setattr(
            decontamination,
            join_fn.__name__,
            partial(join_fn, max_bytes=broadcast_bytes),
        )
    rng = random.Random(0)
    prompt = "Which of the following is true of"
    texts = [
        generate_prose(rng, size, "bb")
        for size in [2, 4, 5, 6, 9, 14, 20, 21, 36, 37, 90, 400]
    ]
    items = list(
        enumerate(
            texts + [f"{prompt} {generate_prose(rng, 12, 'bb')}" for _ in range(20)]
        )
    )
    docs = [
        (0, f"{generate_prose(rng, 60_000)} {texts[5].upper()}"),
        (1, f"{prompt} {generate_prose(rng, 50)}"),
    ]
    for n in range(2, 400):
        words = rng.choice(items)[1].split()
        prefix = words[: round(len(words) * rng.uniform(0.6, 1.1))]
        docs.append(
            (
                n,
                " ".join(
                    [
                        generate_prose(rng, rng.randint(0, 80)),
                        *prefix,
                        generate_prose(rng, rng.randint(0, 80)),
                    ]
                ),
            )
        )

    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matches_df = find_contained_items(
            documents(spark, docs), make_benchmark_df(spark, items), threshold=threshold
        )
        assert not has_python_step(matches_df)
        expected = sorted(brute_force.contained_items(docs, items, threshold))
        assert (
            tuples(matches_df) == expected
            and expected[0] == (0, 5, 1, 14)
            and len(expected) > 80
        )


def test_handles_nulls_duplicates_case_and_punctuation(spark):
    question = "one two three four five six seven eight nine"
    items_df = make_benchmark_df(
        spark,
        [
            (1, question),
            (1, question),
            (None, "Élan vital"),
            (2, None),
            (3, ""),
            (4, "?!"),
        ],
    )
    leaked_text = "ONE, two -- three\nfour (five) six seven eight. ÉLAN VITAL"
    docs_df = documents(
        spark,
        [
            (1, leaked_text),
            (1, leaked_text),
            (2, None),
            (3, ""),
            (4, "?! élan"),
            (None, question[:-5]),
        ],
    )
    assert tuples(flag_contaminated(docs_df, items_df, min_item_words=1)) == [
        (None, True, 1, 0.8, 0),
        *[(1, True, 2, 1, 0)] * 2,
        *[(n, False, 0, 0, 0) for n in (2, 3, 4)],
    ]
    assert tuples(drop_contaminated(docs_df, items_df)) == tuples(docs_df)[3:]


def test_items_below_min_item_words_are_reported_but_drop_no_documents(spark, caplog):
    docs_df = documents(
        spark, [(1, "The end"), (2, "Of the five words, none is long"), (3, "None")]
    )
    items_df = make_benchmark_df(spark, [(7, "The"), (8, "five words none is long")])
    assert tuples(flag_contaminated(docs_df, items_df)) == [
        (1, False, 0, 0, 1),
        (2, True, 1, 1, 1),
        (3, False, 0, 0, 0),
    ]
    assert tuples(drop_contaminated(docs_df, items_df), "doc_id") == [(1,), (3,)]
    assert (
        "benchmark item 7 is in 2 documents, but is too short to remove any"
        in caplog.messages
    )
    assert tuples(drop_contaminated(docs_df, items_df, min_item_words=1), "doc_id") == [
        (3,)
    ]


def test_most_clean_document_hashes_are_filtered_before_join(spark, monkeypatch):
    probe_dfs, rng = [], random.Random(1)

    def capture_probe_and_join(df, *args, **kwargs):
        probe_dfs.append(df)
        return join_rare_keys(df, *args, **kwargs)

    monkeypatch.setattr(decontamination, "join_rare_keys", capture_probe_and_join)
    items_df = make_benchmark_df(
        spark, [(n, generate_prose(rng, rng.randint(5, 60), "bb")) for n in range(200)]
    )
    find_contained_items(
        documents(spark, [(n, generate_prose(rng, 500)) for n in range(100)]), items_df
    )
    assert probe_dfs[0].count() < 0.01 * 100 * 500


def test_handles_empty_input(spark):
    docs_df = documents(spark, [(1, "some text")])
    items_df = make_benchmark_df(spark, [(1, "some text")])
    assert tuples(drop_contaminated(docs_df, items_df.limit(0))) == tuples(docs_df)
    assert flag_contaminated(docs_df.limit(0), items_df).collect() == []
