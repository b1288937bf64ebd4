"""Test Bloom-filtered joins against regular joins."""

import pytest
from pyspark.sql import functions as F

from episurv.llm.screening import (
    apply_bloom_filter,
    build_bloom_predicate,
    join_rare_keys,
)
from tests.helpers import tuples


@pytest.mark.parametrize("max_bytes", [0, 1 << 20], ids=["screened", "broadcast"])
def test_bloom_filtered_and_broadcast_joins_return_same_rows(spark, max_bytes):
    left_df = spark.createDataFrame(
        [("a", 1), ("a", 1), ("b", 2), ("", 3), (None, 4)], "key string, n int"
    )
    right_df = spark.createDataFrame(
        [("a", 5), ("a", 6), ("", 7), ("c", 8), (None, 9)], "key string, m int"
    )
    joined_df = join_rare_keys(left_df, right_df, "key", max_bytes=max_bytes)
    assert tuples(joined_df) == [
        ("", 3, 7),
        ("a", 1, 5),
        ("a", 1, 5),
        ("a", 1, 6),
        ("a", 1, 6),
    ]
    assert tuples(
        join_rare_keys(left_df, right_df, "key", semi=True, max_bytes=max_bytes)
    ) == [("", 3), ("a", 1), ("a", 1)]
    assert (
        join_rare_keys(left_df, right_df.limit(0), "key", max_bytes=max_bytes).collect()
        == []
    )


def test_large_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    num_keys = 2_000_000
    filtered_df = apply_bloom_filter(
        spark.range(2 * num_keys), spark.range(num_keys), "id"
    )
    true_positives, false_positives = filtered_df.agg(
        F.count_if(F.col("id") < num_keys), F.count_if(F.col("id") >= num_keys)
    ).first()
    assert true_positives == num_keys and false_positives < 0.005 * num_keys


@pytest.mark.parametrize("keys", [0, 1, 3000, 200_000])
def test_bloom_predicate_has_no_false_negatives_and_few_false_positives(spark, keys):
    hashes_df = spark.range(keys + 100_000).withColumn("hash", F.xxhash64("id"))
    filtered_df = hashes_df.filter(
        build_bloom_predicate(hashes_df.filter(F.col("id") < keys), "hash")
    )
    true_positives, false_positives = filtered_df.agg(
        F.count_if(F.col("id") < keys), F.count_if(F.col("id") >= keys)
    ).first()
    assert true_positives == keys and false_positives < 1000
