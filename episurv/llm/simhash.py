"""Near-duplicate document detection using SimHash and a range join on a segment-popcount embedding.

A 64-bit fingerprint is split into 32 two-bit segments, and the popcount of each segment is one coordinate of a
point. Flipping a bit changes one coordinate by one, so the Manhattan distance between two points is a lower bound on
the Hamming distance between their fingerprints. Points are packed into 64 bits, two per axis.

The range join buckets points into unit grids over subsets of the axes. Points within distance d differ on at most d
axes, so if the axes are partitioned into more than d groups, omitting some d groups puts them in the same cell. An
oversized cell is split the same way, but on the fingerprint bits that vary within it, since many fingerprints may map
to one point. Within a cell, points are scanned in order of coordinate sum, prefiltered by Manhattan distance and
verified by Hamming distance. There are no false negatives.

Fingerprints are deduplicated before the join, and each task emits a spanning forest rather than all matching pairs.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from episurv.llm.arrays import release_memory, run_start_mask
from episurv.llm.components import connected_components
from episurv.operators.joins import broadcast_if_small, join_lookup_table
from episurv.operators.partitioning import repartition_by_key
from episurv.workspace import materialize

HASH_SEED = 42
AXES = 32
# Mask selecting the low bit of every two-bit segment.
LOW_BITS = 0x5555555555555555
# Number of axis groups in each grid; the other max_distance groups are omitted.
GROUPS_PER_GRID = 3
# Splits text at word boundaries into chunks small enough that the per-bit counts fit in 16 bits.
CHUNK_PATTERN = re.compile(rb"(?s).{1,100000}\S*")
CELL_COLUMNS = ["axes", "cell"]


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Return the SimHash as a signed long, with each bit set if it is set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased, words are split on ASCII whitespace, and repeated shingles count each time. Text with
    fewer than ``shingle_words`` words forms a single shingle. Text that is null or has no words hashes to 0. Long text
    is processed in chunks.
    """

    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                [_simhash(value.as_py() or b"", shingle_words) for value in texts],
                pa.int64(),
            )
        release_memory()

    return simhash(text.cast("binary"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_cell_rows: int = 2048,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row; see ``group_fingerprints``.

    Null, empty and whitespace-only texts have fingerprint 0 and are grouped like any other text. An empty table
    produces an empty result.
    """
    fingerprints = docs.select(
        F.col("doc_id").cast("long"),
        fingerprint(F.col("text"), shingle_words).alias("fingerprint"),
    )
    return group_fingerprints(materialize(fingerprints), max_distance, max_cell_rows)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate ``docs``, keeping the rows with the smallest id in each near-duplicate group and all their columns.

    Rows that share an id are kept or dropped together, and rows with a null id are always kept. Rows with the same
    id and text are reduced to one.
    """

    def join_on_doc_id(ids: DataFrame, how: str) -> DataFrame:
        return docs.join(broadcast_if_small(ids), docs["doc_id"] == ids["doc_id"], how)

    by_doc_id = near_duplicate_groups(docs, shingle_words, max_distance).groupBy(
        "doc_id"
    )
    id_stats = by_doc_id.agg(
        (F.min("component_id") < F.col("doc_id")).alias("goes"),
        F.count("*").alias("rows"),
    )
    flagged_ids = materialize(
        id_stats.filter(F.col("goes") | (F.col("rows") > 1)).drop("rows")
    )
    deduplicated_df = join_on_doc_id(
        flagged_ids.filter(~F.col("goes")), "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return join_on_doc_id(flagged_ids, "left_anti").union(deduplicated_df)


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, max_cell_rows: int = 2048
) -> DataFrame:
    """Add a ``component_id`` to a materialized table of ``doc_id`` and ``fingerprint``: the smallest id in the row's
    connected component, where edges connect fingerprints within Hamming distance ``max_distance``.

    Cells with more than ``max_cell_rows`` fingerprints are split, which affects performance but never the result.
    Duplicate rows get the same component. A row with a null id adds no edges; it gets the component of an identical
    fingerprint, or null if there is none.
    """
    valid_df = fingerprints.filter(F.col("doc_id").isNotNull())
    nodes = materialize(
        valid_df.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    cells = repartition_by_key(
        assign_grid_cells(nodes, max_distance, max_cell_rows), *CELL_COLUMNS
    )
    sorted_cells = cells.sortWithinPartitions(*CELL_COLUMNS, F.bit_count("fingerprint"))
    edges = sorted_cells.mapInArrow(
        partial(_link_cells, max_distance=max_distance), "node long, other long"
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    nodes_with_root = nodes.join(roots, "fingerprint", "left").withColumn(
        "root", F.ifnull("root", "fingerprint")
    )
    component_ids = nodes_with_root.groupBy("root").agg(
        F.min("node").alias("component_id")
    )
    components = join_lookup_table(nodes_with_root, component_ids, "root").select(
        "fingerprint", "component_id"
    )
    return join_lookup_table(
        fingerprints.select("doc_id", "fingerprint"), components, "fingerprint"
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    bit_counts, shingle_count, words = np.zeros(64, np.int64), 0, []
    for chunk in CHUNK_PATTERN.finditer(text):
        words += chunk[0].lower().split()
        shifted_words = (islice(words, offset, None) for offset in range(shingle_words))
        hashes = np.fromiter(
            map(
                xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
            ),
            "<u8",
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        shingle_count, words = shingle_count + len(hashes), words[len(hashes) :]
    if words and not shingle_count:
        return _simhash(b" ".join(words), len(words))
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count).tobytes(), "little", signed=True
    )


def _initial_grid_masks(max_distance: int) -> list[int]:
    """Return one signed 64-bit mask per initial grid, selecting the segments of that grid's axes."""
    group_count = max_distance + GROUPS_PER_GRID
    group_masks = [
        sum(3 << 2 * axis for axis in range(group, AXES, group_count))
        for group in range(group_count)
    ]
    grid_masks = [sum(subset) for subset in combinations(group_masks, GROUPS_PER_GRID)]
    return np.array(grid_masks, np.uint64).view(np.int64).tolist()


def _project_onto_grids(
    fingerprints: DataFrame, grids: Column, coordinates: Column
) -> DataFrame:
    """Return one row per fingerprint and grid, with the grid mask as ``axes`` and masked coordinates as ``cell``."""
    exploded_df = fingerprints.select(
        "fingerprint", F.explode(grids.cast("array<long>")).alias("axes")
    )
    return exploded_df.withColumn("cell", coordinates.bitwiseAND(F.col("axes")))


def assign_grid_cells(
    fingerprints: DataFrame, max_distance: int, max_cell_rows: int
) -> DataFrame:
    """Assign each distinct ``fingerprint`` to grid cells so that any two within ``max_distance`` share at least one.

    A cell with more than ``max_cell_rows`` rows is split into finer grids, each adding a subset of the bits that vary
    within it. An oversized cell is left unsplit only if at most ``max_distance`` bits vary, so all its pairs match.
    """
    num_splits = max_distance + 1
    bits = F.col("fingerprint")
    low = bits.bitwiseAND(LOW_BITS)
    high = F.shiftrightunsigned(bits, 1).bitwiseAND(LOW_BITS)
    point = low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))
    cells = _project_onto_grids(
        fingerprints, F.lit(_initial_grid_masks(max_distance)), point
    )
    bit_masks = F.lit(
        (np.uint64(1) << np.arange(64, dtype=np.uint64)).view(np.int64).tolist()
    )
    varying_bits = F.filter(
        bit_masks, lambda mask: mask.bitwiseAND(F.col("differences")) != 0
    )

    def refine_grid(split_index: int) -> Column:
        added_bits = F.filter(
            "varying", lambda _, index: index % num_splits == split_index
        )
        return F.aggregate(
            added_bits, F.col("axes"), lambda acc, mask: acc.bitwiseOR(mask)
        )

    final_cells = []
    while True:
        diff_mask = F.bit_or(bits).bitwiseXOR(F.bit_and(bits)).alias("differences")
        cell_stats = cells.groupBy(CELL_COLUMNS).agg(
            F.count("*").alias("rows"), diff_mask
        )
        oversized = (
            cell_stats.filter(F.col("rows") > max_cell_rows)
            .withColumn("varying", varying_bits)
            .filter(F.size("varying") >= num_splits)
        )
        cells_to_split = materialize(
            oversized.select(
                *CELL_COLUMNS,
                F.array(*map(refine_grid, range(num_splits))).alias("grids"),
            )
        )
        if cells_to_split.isEmpty():
            return reduce(DataFrame.unionByName, [*final_cells, cells])
        cells_to_split = broadcast_if_small(cells_to_split)
        final_cells.append(cells.join(cells_to_split, CELL_COLUMNS, "left_anti"))
        cells = materialize(
            _project_onto_grids(
                cells.join(cells_to_split, CELL_COLUMNS), F.col("grids"), bits
            ).distinct()
        )


def _link_cells(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Range-join a partition's sorted cells, buffering each batch's last cell since it may continue in the next."""
    buffered_rows = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [
                buffered_rows,
                [batch[name].to_numpy() for name in (*CELL_COLUMNS, "fingerprint")],
            ]
        )
        last_cell_start = np.flatnonzero(
            run_start_mask(rows[0]) | run_start_mask(rows[1])
        ).max(initial=0)
        yield _spanning_links(*rows[:, :last_cell_start], max_distance)
        buffered_rows = rows[:, last_cell_start:]
    yield _spanning_links(*buffered_rows, max_distance)


def _spanning_links(
    axes: np.ndarray, cells: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Return spanning forest edges with the same connectivity as all matching pairs in complete, sorted cells."""
    bits = fingerprints.view(np.uint64)
    cell_ids = np.cumsum(run_start_mask(axes) | run_start_mask(cells))
    sort_keys = cell_ids * (65 + max_distance) + np.bitwise_count(bits)
    window_ends = np.searchsorted(sort_keys, sort_keys + max_distance, side="right")
    unique_fingerprints, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(unique_fingerprints))
    left, offset = np.arange(len(bits)), 1
    while len(left := left[left + offset < window_ends[left]]):
        candidates = left[
            manhattan_distance(bits[left], bits[left + offset]) <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(bits[candidates] ^ bits[candidates + offset])
            <= max_distance
        ]
        roots = _union_sets(roots, node_ids[matches], node_ids[matches + offset])
        offset += 1
    is_child = roots != np.arange(len(roots))
    return pa.record_batch(
        {
            "node": unique_fingerprints[is_child],
            "other": unique_fingerprints[roots[is_child]],
        }
    )


def manhattan_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Manhattan distance between the segment-popcount points of unsigned fingerprints."""

    def encode_unary_counts(bits: np.ndarray) -> np.ndarray:
        low = bits & np.uint64(LOW_BITS)
        high = (bits >> np.uint64(1)) & np.uint64(LOW_BITS)
        return low | high | (low & high) << np.uint64(1)

    return np.bitwise_count(encode_unary_counts(left) ^ encode_unary_counts(right))


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each node pair. On input and output, ``roots`` maps each node to the smallest in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots
