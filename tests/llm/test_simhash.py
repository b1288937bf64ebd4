"""Test SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import random

import numpy as np
import pytest

from episurv.llm.components import connected_components
from episurv.llm.simhash import (
    drop_near_duplicates,
    assign_grid_cells,
    group_fingerprints,
    manhattan_distance,
    near_duplicate_groups,
)
from episurv.session import session_conf
from tests.helpers import tuples
from tests.llm import brute_force
from tests.llm.corpus import documents, generate_prose


def flip_random_bits(rng, bits, count, positions=range(64)):
    return bits ^ sum(1 << position for position in rng.sample(positions, count))


def test_manhattan_distance_of_segment_counts_is_lower_bound_on_hamming_distance():
    left, right = np.random.default_rng(0).integers(0, 1 << 64, (2, 500), np.uint64)
    counts = [
        np.unpackbits(side.view(np.uint8)).reshape(500, 32, 2).sum(axis=2, dtype=int)
        for side in (left, right)
    ]
    distances = manhattan_distance(left, right)
    assert distances.tolist() == np.abs(counts[0] - counts[1]).sum(axis=1).tolist()
    assert (distances <= np.bitwise_count(left ^ right)).all()


@pytest.mark.parametrize(("max_distance", "cell_rows"), [(3, 2048), (3, 150), (1, 10)])
def test_groups_match_all_pairs_search_across_cell_sizes(
    spark, max_distance, cell_rows
):
    rng = random.Random(max_distance)
    centre = rng.getrandbits(64)
    fingerprints = [0, 1 << 63, (1 << 64) - 1] + [
        flip_random_bits(rng, centre, rng.randint(0, 6)) for _ in range(800)
    ]
    for _ in range(150):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(rng.randint(0, 8)):
            fingerprints.append(
                flip_random_bits(
                    rng,
                    fingerprints[-1],
                    rng.choice([max_distance] * 3 + [max_distance + 1]),
                )
            )
    rng.shuffle(fingerprints)
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        list(enumerate(signed_fingerprints)), "doc_id long, fingerprint long"
    )
    with session_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        actual = dict(
            tuples(
                group_fingerprints(fingerprints_df, max_distance, cell_rows),
                "doc_id",
                "component_id",
            )
        )
    assert actual == brute_force.find_connected_components(
        dict(enumerate(fingerprints)), max_distance
    )


def test_fingerprints_at_same_grid_point_are_split_without_losing_edges(spark):
    bit_patterns = random.Random(0).sample(range(1 << 32), 20_000)
    fingerprints = [
        sum(1 << 2 * axis + (pattern >> axis & 1) for axis in range(32))
        for pattern in bit_patterns
    ]
    fingerprints += [
        bits ^ (3 << 2 * (n % 32)) ^ (n % 2 << n % 61)
        for n, bits in enumerate(fingerprints[:600])
    ]
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        list(enumerate(signed_fingerprints)), "doc_id long, fingerprint long"
    )
    assert (
        assign_grid_cells(fingerprints_df, 3, 2048)
        .groupBy("axes", "cell")
        .count()
        .filter("count > 2048")
        .isEmpty()
    )
    actual = dict(tuples(group_fingerprints(fingerprints_df), "doc_id", "component_id"))
    assert (
        actual == brute_force.find_connected_components(dict(enumerate(fingerprints)))
        and len(set(actual.values())) <= 20_000
    )


def test_long_chain_and_large_star_each_form_one_component(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *[(5000, n) for n in range(1000, 3000)],
        (7000, 7000),
        (1000, 5000),
    ]
    roots = dict(
        tuples(
            connected_components(spark.createDataFrame(edges, "node long, other long"))
        )
    )
    assert roots == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(1001, 3000), 5000], 1000
    )


def test_groups_and_drops_near_duplicates_including_edge_cases(spark):
    rng = random.Random(1)
    long_text = generate_prose(rng, 80_000)
    texts = [
        None,
        "",
        " \n",
        "One",
        "oNE\x0btwo",
        "one two",
        "Éa",
        "éa",
        "a b c d",
        "a\xa0b c d",
        "go " * 70_000,
    ]
    rows = list(
        enumerate([*texts, long_text, long_text + " more", generate_prose(rng, 500)])
    )
    docs_df = documents(spark, [*rows, rows[-1], (None, "nameless"), (None, "one")])
    fingerprints = {n: brute_force.simhash(text) for n, text in rows}
    groups = brute_force.find_connected_components(fingerprints)
    assert (groups[2], groups[5], groups[7], groups[12]) == (0, 4, 7, 11)

    actual = tuples(
        near_duplicate_groups(docs_df), "doc_id", "component_id", "fingerprint"
    )
    assert [row[:2] for row in actual[:2]] == [(None, None), (None, 3)]
    assert [(n, group, bits % (1 << 64)) for n, group, bits in actual[2:]] == [
        (n, groups[n], fingerprints[n]) for n in [*fingerprints, 13]
    ]
    expected_rows = [
        row for row in tuples(docs_df.distinct()) if groups.get(row[0]) == row[0]
    ]
    assert tuples(drop_near_duplicates(docs_df)) == expected_rows


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
