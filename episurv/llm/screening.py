"""Bloom filters that prune rows or hashes with no match in a much smaller table before any shuffle."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episurv.operators.joins import MAX_BROADCAST_BYTES, fits_broadcast

# A blocked Bloom filter has at most 2**FILTER_ADDRESS_BITS 64-bit words, and each key sets a few bits in one word.
FILTER_ADDRESS_BITS = 20
FILTER_BITS_PER_KEY = 3
# A filter inlined in an expression has at most 2**INLINE_ADDRESS_BITS words.
INLINE_ADDRESS_BITS = 16


def join_rare_keys(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    *,
    semi: bool = False,
    max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Inner-join or semi-join a large DataFrame to a materialized table when few of its rows are expected to match.

    ``table`` is broadcast if its size is at most ``max_bytes``. Otherwise, only the rows that pass its Bloom filter
    are shuffled, which gives the same result. The join key must have the same type on both sides.
    """
    how = "left_semi" if semi else "inner"
    if fits_broadcast(table, max_bytes):
        return rows.join(F.broadcast(table), key, how)
    return apply_bloom_filter(rows, table, key).join(table, key, how)


def apply_bloom_filter(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Return all rows whose key occurs in ``table``, plus some false positives, without shuffling ``rows``.

    The filter's addresses and words take at most 16 MB regardless of table size, so the false positive rate grows
    with the number of keys.
    """
    address, mask = _bloom_address_and_mask(F.xxhash64(key), FILTER_ADDRESS_BITS)
    bloom_filter = table.groupBy(address.alias("_address")).agg(
        F.bit_or(mask).alias("_word")
    )
    might_contain = (address == F.col("_address")) & (
        F.col("_word").bitwiseAND(mask) == mask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def build_bloom_predicate(table: DataFrame, hash_col: str) -> Column:
    """Build a Bloom filter predicate on ``hash_col`` from the 64-bit hashes in that column of a materialized table.

    There are no false negatives. The filter is inlined in the expression and capped at 512 KB, so beyond a million
    hashes most values pass as false positives.
    """
    address_bits = min(max(table.count().bit_length() - 1, 1), INLINE_ADDRESS_BITS)
    address, mask = _bloom_address_and_mask(F.col(hash_col), address_bits)
    words_by_address = dict(table.groupBy(address).agg(F.bit_or(mask)).collect())
    # Pass the words as one string literal so they reach the JVM in a single call; Spark constant-folds the array.
    words = F.split(
        F.lit(
            ",".join(str(words_by_address.get(i, 0)) for i in range(1 << address_bits))
        ),
        ",",
    ).cast("array<long>")
    return F.bitwise_not(words[address]).bitwiseAND(mask) == 0


def _bloom_address_and_mask(
    key_hash: Column, address_bits: int
) -> tuple[Column, Column]:
    """Derive the word address and bit mask from the low bits, which vary even among a text's smallest hashes."""
    bit_positions = [
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(FILTER_BITS_PER_KEY)
    ]
    bit_masks = [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    ]
    address = F.shiftright(key_hash, 6 * FILTER_BITS_PER_KEY).bitwiseAND(
        (1 << address_bits) - 1
    )
    return address, reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
