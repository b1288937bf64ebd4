"""Approximate nearest neighbours by inner product, with a permutation index (Chávez et al., 2008; Amato and
Savino, 2008).

Each vector is represented by a ranked list of its nearest pivots. An inverted index maps each pivot to the vectors
that list it, along with its rank in their lists. A query scans the posting lists of its own nearest pivots to compute
its Spearman footrule distance to every vector without reading the vectors themselves. The top candidates are then
reranked using the original vectors.

Vectors are partitioned by nearest pivot, and nearby pivots share a fixed-size shard. A pivot with too many vectors for
one shard is hash-partitioned across several. A query is routed only to the shards of its nearest pivots, and the
queries for a hot shard are split into blocks to limit skew.

The number of pivots to probe and of candidates to rerank depends on the data. Both are calibrated before a search by
running an exact search on a bounded sample of the queries. Clustered embeddings need only a few shards per query.
Unstructured embeddings need nearly all shards, as they would with any index, and the cost then grows with the number
of queries times the number of vectors.
"""

import io
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from episurv.llm.arrays import expand_ranges, lengths_to_offsets
from episurv.operators.joins import broadcast_if_small
from episurv.operators.partitioning import repartition_by_key
from episurv.operators.ranking import top_k
from episurv.workspace import materialize, temporary_table

# A shard's ids, vectors and inverted index are serialized as one NumPy archive, using the smallest lossless dtypes.
SHARD_SCHEMA = "shard long, arrays binary"
HITS_SCHEMA = "query_id long, vec_id array<long>, score array<double>"
CALIBRATION_SCHEMA = f"{HITS_SCHEMA}, probes array<long>, rerank array<long>"
MAX_MATMUL_ELEMENTS = 1 << 21
# Vectors sampled per shard to estimate the mean and standard deviation of a query's cosine similarities.
PROBE_ROWS = 128
# Number of nearest pivots used to represent a query.
QUERY_PIVOTS = 256
# Size limits for the two samples: rows used as pivots, and queries used to calibrate the search parameters.
LEAST_PIVOTS, MOST_PIVOTS = 2048, 16384
SAMPLED_QUERIES = 128
BLOCK_ROWS = 16384


class SearchParams(NamedTuple):
    """The number of nearest pivots to probe per query, and the number of candidates to rerank per shard."""

    probes: int
    rerank: int


@dataclass(frozen=True)
class PermutationIndex:
    """An index of unit-length ``pivots`` and a materialized table of ``shards``, each with its own inverted index.

    With all vectors sorted by nearest pivot, ``filed_from[p]`` is the start offset of the vectors of pivot ``p``,
    and each consecutive range of ``shard_rows`` vectors forms a shard.
    """

    pivots: np.ndarray
    filed_from: np.ndarray
    shard_rows: int
    shards: DataFrame

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        recall: float = 0.99,
        probes: int | None = None,
        rerank: int | None = None,
        block_rows: int = BLOCK_ROWS,
    ) -> DataFrame:
        """Return the approximate ``k`` nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        ``queries`` must have ``vec_id`` and ``embedding`` columns. The score is the exact inner product, with ties
        broken by the smaller id. A vector with the same id as the query is excluded. If omitted, ``probes`` and
        ``rerank`` are calibrated by ``effort_for`` to reach the target ``recall``. Queries are validated and
        deduplicated like indexed vectors; see ``build_index``.
        """
        calibrated = (
            self.effort_for(queries, k, recall) if None in (probes, rerank) else None
        )
        search_fn = partial(
            _search_shard,
            pivots=self.pivots,
            k=k,
            rerank=max(rerank or calibrated.rerank, k),
        )
        routed_queries = self.route(queries, probes or calibrated.probes, k)
        neighbours = self._nearest(
            routed_queries, search_fn, HITS_SCHEMA, k, block_rows
        )
        return neighbours.select(
            "query_id", F.col("position").alias("rank"), "vec_id", "score"
        )

    def search_exactly(self, queries: DataFrame, k: int = 20) -> DataFrame:
        """Run a brute-force ``search`` that scores every vector for every query."""
        return self.search(
            queries, k, probes=len(self.pivots) + 1, rerank=np.iinfo(np.int32).max
        )

    def recall(self, queries: DataFrame, k: int = 20, **search_options: float) -> float:
        """Return the recall@k of ``search`` against an exact search, or 1 if there are no true neighbours."""
        ground_truth = self.search_exactly(queries, k).select("query_id", "vec_id")
        joined = ground_truth.join(
            self.search(queries, k, **search_options), ["query_id", "vec_id"], "left"
        )
        hit_count, total_count = joined.agg(F.count("rank"), F.count("*")).first()
        return hit_count / total_count if total_count else 1.0

    def effort_for(
        self, queries: DataFrame, k: int = 20, recall: float = 0.99
    ) -> SearchParams:
        """Estimate the search parameters needed to reach ``recall``, using up to ``SAMPLED_QUERIES`` queries.

        The allowed miss rate is split evenly between ``probes`` and ``rerank``.
        """
        sample = (
            _deduplicate_valid_vectors(queries)
            .orderBy(F.xxhash64("vec_id", F.lit("query")))
            .limit(SAMPLED_QUERIES)
        )
        calibrate_fn = partial(_calibrate_shard, pivots=self.pivots, k=k)
        neighbours = self._nearest(
            self.route(sample, len(self.pivots), k),
            calibrate_fn,
            CALIBRATION_SCHEMA,
            k,
            BLOCK_ROWS,
        )
        percentiles = neighbours.agg(
            *[
                F.ceil(F.percentile(field, (1 + recall) / 2))
                for field in SearchParams._fields
            ]
        ).first()
        return SearchParams(*(value or 1 for value in percentiles))

    def route(self, queries: DataFrame, probes: int, k: int) -> DataFrame:
        """Return one row per query and ``shard`` of its ``probes`` nearest pivots.

        Additional pivots are probed as needed to cover more than ``k`` vectors.
        """
        pivots = self.pivots
        pivot_offsets = self.filed_from
        shard_rows = self.shard_rows

        def get_shard_ids(pivot_list: np.ndarray) -> np.ndarray:
            sizes = pivot_offsets[pivot_list + 1] - pivot_offsets[pivot_list]
            probed = pivot_list[
                (sizes > 0)
                & (
                    (np.arange(len(sizes)) < probes)
                    | (lengths_to_offsets(sizes)[:-1] <= k)
                )
            ]
            first_shard = pivot_offsets[probed] // shard_rows
            last_shard = (pivot_offsets[probed + 1] - 1) // shard_rows
            return np.unique(expand_ranges(first_shard, last_shard - first_shard + 1))

        @F.arrow_udf("array<long>")
        def route_queries(vectors: pa.Array) -> pa.Array:
            unit_queries = _normalize_vectors(_to_matrix(vectors, pivots.shape[1]))[0]
            pivot_lists = (
                nearest_pivots(query[None], pivots, max(probes, k + 1))[0]
                for query in unit_queries
            )
            return pa.array(map(get_shard_ids, pivot_lists), pa.list_(pa.int64()))

        return (
            _deduplicate_valid_vectors(queries)
            .withColumn("shard", F.explode_outer(route_queries("embedding")))
            .dropna(subset="shard")
        )

    def _nearest(
        self,
        routed_queries: DataFrame,
        shard_fn: Callable,
        schema: str,
        k: int,
        block_rows: int,
    ) -> DataFrame:
        """Apply ``shard_fn`` to each shard and block of its queries, and return the top ``k`` results per query."""
        routed_queries = materialize(routed_queries)
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        block_counts = routed_queries.groupBy("shard").agg(
            F.ceil(F.count("*") / block_rows).alias("blocks")
        )
        block_counts = broadcast_if_small(materialize(block_counts))
        num_blocks = F.col("blocks")
        salted_queries = routed_queries.join(block_counts, "shard").withColumn(
            "block", F.pmod(F.xxhash64("vec_id"), num_blocks)
        )
        shards = self.shards.join(block_counts, "shard").withColumn(
            "block", F.explode(F.sequence(num_blocks - 1, F.lit(0)))
        )
        grouped = [
            repartition_by_key(df.drop("blocks"), "shard", "block").groupBy(
                "shard", "block"
            )
            for df in (shards, salted_queries)
        ]

        def process_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
            return pa.Table.from_pylist(
                list(shard_fn(shard, block)) if len(shard) and len(block) else [],
                arrow_schema,
            )

        hits = grouped[0].cogroup(grouped[1]).applyInArrow(process_shard, schema)
        pairs = hits.select("query_id", F.inline(F.arrays_zip(*hits.columns[1:])))
        return top_k(pairs, ["query_id"], [F.desc("score"), "vec_id"], k)


def build_index(
    embeddings: DataFrame,
    pivot_count: int | None = None,
    pivots_per_vector: int = 64,
    shard_rows: int = 8192,
) -> PermutationIndex:
    """Index each ``vec_id`` and ``embedding`` by its ``pivots_per_vector`` nearest of ``pivot_count`` sampled pivots.

    By default, ``pivot_count`` scales with the square root of the row count, clamped between ``LEAST_PIVOTS`` and
    ``MOST_PIVOTS``. Shards are roughly equal in size, with up to ``shard_rows`` vectors each.

    Rows with a null id are dropped, as are vectors that are null, all zero, or contain a null or non-finite component.
    Shorter vectors are zero-padded. Duplicate ids are resolved by keeping the smallest vector. An empty table
    produces an index that returns no results.
    """
    valid_df = _filter_valid_vectors(embeddings)
    row_count, dimensions = valid_df.agg(
        F.count("*"), F.max(F.size("embedding"))
    ).first()
    pivot_count = pivot_count or min(
        max(4 * math.isqrt(row_count), LEAST_PIVOTS), MOST_PIVOTS
    )
    shard_rows = (
        math.ceil(row_count / math.ceil(row_count / shard_rows))
        if row_count
        else shard_rows
    )
    pivot_sample = (
        valid_df.orderBy(F.xxhash64("vec_id"), "embedding")
        .limit(pivot_count)
        .toArrow()["embedding"]
    )
    pivots = _order_by_proximity(
        np.unique(
            _normalize_vectors(
                _to_matrix(pivot_sample.combine_chunks(), dimensions or 1)
            )[0],
            axis=0,
        )
    )

    @F.arrow_udf("int")
    def assign_pivot(vectors: pa.Array) -> pa.Array:
        return pa.array(
            nearest_pivots(
                _normalize_vectors(_to_matrix(vectors, pivots.shape[1]))[0], pivots, 1
            )[:, 0]
        )

    @F.arrow_udf("long")
    def assign_shard(pivot: pa.Array, id_hash: pa.Array) -> pa.Array:
        return pa.array(
            (pivot_offsets[pivot] + id_hash.to_numpy() % np.diff(pivot_offsets)[pivot])
            // shard_rows
        )

    assigned_df = repartition_by_key(
        _deduplicate_valid_vectors(embeddings), "vec_id"
    ).withColumn("pivot", assign_pivot("embedding"))
    with temporary_table(embeddings.sparkSession, assigned_df) as staged_df:
        pivot_sizes = dict(staged_df.groupBy("pivot").count().collect())
        pivot_offsets = lengths_to_offsets(
            [pivot_sizes.get(pivot, 0) for pivot in range(len(pivots))]
        )
        by_shard = repartition_by_key(
            staged_df.withColumn("shard", assign_shard("pivot", F.hash("vec_id"))),
            "shard",
        ).groupBy("shard")
        shards = by_shard.applyInArrow(
            lambda shard: _build_shard(shard, pivots, pivots_per_vector), SHARD_SCHEMA
        )
        return PermutationIndex(pivots, pivot_offsets, shard_rows, materialize(shards))


def nearest_pivots(
    unit_vectors: np.ndarray, pivots: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of the ``count`` nearest pivots for each unit vector, nearest first."""
    count = min(count, len(pivots))
    batch_size = MAX_MATMUL_ELEMENTS // max(len(pivots), 1) + 1
    pivot_lists = np.empty((len(unit_vectors), count), np.int32)
    for start in range(0, len(unit_vectors) if count else 0, batch_size):
        distances = -unit_vectors[start : start + batch_size] @ pivots.T
        nearest = np.argpartition(distances, count - 1)[:, :count]
        order = np.argsort(np.take_along_axis(distances, nearest, axis=1))
        pivot_lists[start : start + batch_size] = np.take_along_axis(
            nearest, order, axis=1
        )
    return pivot_lists


@dataclass(frozen=True)
class InvertedFiles:
    """An inverted index from pivots to the vectors that list them.

    The posting list of pivot ``p`` is the slice ``offsets[p] : offsets[p + 1]`` of ``postings`` (row indices) and
    ``places`` (the pivot's rank in each row's pivot list).
    """

    offsets: np.ndarray
    postings: np.ndarray
    places: np.ndarray

    @classmethod
    def post(cls, pivot_lists: np.ndarray, pivot_count: int) -> "InvertedFiles":
        """Build the inverted index from the pivot lists of a shard's vectors."""
        postings, ranks = np.divmod(
            np.argsort(pivot_lists.ravel(), kind="stable"), pivot_lists.shape[1]
        )
        offsets = lengths_to_offsets(
            np.bincount(pivot_lists.ravel(), minlength=pivot_count)
        )
        row_dtype, rank_dtype = map(np.min_scalar_type, pivot_lists.shape)
        return cls(offsets, postings.astype(row_dtype), ranks.astype(rank_dtype))

    @cached_property
    def _by_pivot(self) -> list[list[bytes]]:
        """The postings and ranks of each pivot as bytes, which concatenate much faster than small arrays."""
        columns = (self.postings, self.places)
        return [
            [chunk.tobytes() for chunk in np.split(column, self.offsets[1:-1])]
            for column in columns
        ]

    def _read(self, pivots: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated postings and ranks of the given pivots."""
        postings, ranks = (
            b"".join([buffers[pivot] for pivot in pivots]) for buffers in self._by_pivot
        )
        return np.frombuffer(postings, self.postings.dtype), np.frombuffer(
            ranks, self.places.dtype
        )

    def footrule(self, query_pivots: np.ndarray, row_count: int) -> np.ndarray:
        """Return the Spearman footrule distance (sum of absolute pivot rank differences) from the query to each row.

        A pivot missing from a list is ranked just past the end of the longer list, so only shared pivots change
        the distance.
        """
        sizes = (len(query_pivots), len(self.postings) // row_count)
        missing_rank = max(sizes)
        disjoint_distance = sum(
            size * missing_rank - size * (size - 1) // 2 for size in sizes
        )
        lengths = self.offsets[query_pivots + 1] - self.offsets[query_pivots]
        postings, ranks = self._read(query_pivots.tolist())
        overlap_scores = np.zeros(
            row_count, np.min_scalar_type(missing_rank * min(sizes))
        )
        max_ranks = np.maximum(
            ranks,
            np.arange(len(query_pivots), dtype=overlap_scores.dtype).repeat(lengths),
        )
        np.add.at(overlap_scores, postings, missing_rank - max_ranks)
        return disjoint_distance - 2.0 * overlap_scores


def _deduplicate_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Deduplicate by ``vec_id``, keeping the smallest vector that passes ``_filter_valid_vectors``."""
    return (
        _filter_valid_vectors(vectors)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a finite, non-zero embedding.

    Single-precision embeddings stay that way through shuffles and are upcast only within a task.
    """
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    embedding = F.col("embedding").cast(
        "array<float>" if is_float32 else "array<double>"
    )
    typed_df = vectors.select(F.col("vec_id").cast("long"), embedding)
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    return typed_df.where(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _order_by_proximity(pivots: np.ndarray) -> np.ndarray:
    """Order pivots so that nearby ones tend to be adjacent, splitting recursively at a gap on the principal axis."""
    if len(pivots) < 4:
        return pivots
    centred = pivots - pivots.mean(axis=0)
    axis = centred[0]
    for _ in range(4):
        axis = _normalize_vectors((centred @ axis @ centred)[None])[0][0]
    order = np.argsort(centred @ axis)
    quarter = len(pivots) // 4
    split_index = (
        quarter
        + np.diff((centred @ axis)[order])[quarter - 1 : len(pivots) - quarter].argmax()
    )
    return np.vstack(
        [
            _order_by_proximity(pivots[order[:split_index]]),
            _order_by_proximity(pivots[order[split_index:]]),
        ]
    )


def _to_matrix(list_array: pa.Array, dimensions: int) -> np.ndarray:
    """Convert vectors to a matrix, zero-padding or truncating each to ``dimensions`` columns.

    Truncation is safe because extra components would only be multiplied by the zero padding of indexed vectors.
    """
    lengths = list_array.value_lengths().to_numpy()
    matrix = np.zeros((len(list_array), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        list_array.flatten().to_numpy()
    )
    return matrix[:, :dimensions]


def _sort_vectors_by_id(
    table: pa.Table, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids in ascending order and the matrix of their vectors."""
    sorted_table = table.sort_by("vec_id")
    return sorted_table["vec_id"].to_numpy(), _to_matrix(
        sorted_table["embedding"].combine_chunks(), dimensions
    )


def _normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized vectors and their original norms."""
    norms = np.linalg.norm(vectors, axis=1)
    return (vectors / np.where(norms > 0, norms, 1)[:, None]).astype(np.float32), norms


def _build_shard(
    table: pa.Table, pivots: np.ndarray, pivots_per_vector: int
) -> pa.Table:
    ids, vectors = _sort_vectors_by_id(table, pivots.shape[1])
    index = InvertedFiles.post(
        nearest_pivots(_normalize_vectors(vectors)[0], pivots, pivots_per_vector),
        len(pivots),
    )
    stored_vectors = vectors.astype(
        table["embedding"].type.value_type.to_pandas_dtype()
    )
    archive = io.BytesIO()
    np.savez(
        archive,
        ids=ids,
        vectors=stored_vectors,
        offsets=index.offsets,
        postings=index.postings,
        places=index.places,
    )
    return pa.table({"shard": table["shard"][:1], "arrays": [archive.getvalue()]})


class _Shard:
    """A shard deserialized for use within a task."""

    def __init__(self, row: pa.Table, pivots: np.ndarray) -> None:
        arrays = np.load(io.BytesIO(row["arrays"][0].as_py()))
        self.ids = arrays["ids"]
        self.vectors = arrays["vectors"].astype(np.float64)
        self.pivots = pivots
        self.files = InvertedFiles(
            arrays["offsets"], arrays["postings"], arrays["places"]
        )

    def promises(self, block: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each query's id, its vector and its ``_approximate_scores`` against all vectors in the shard."""
        unit_vectors, norms = _normalize_vectors(self.vectors)
        query_ids, queries = _sort_vectors_by_id(block, self.pivots.shape[1])
        unit_queries = _normalize_vectors(queries)[0]
        sample_cosines = (
            unit_queries @ unit_vectors[:: math.ceil(len(norms) / PROBE_ROWS)].T
        )
        pivot_lists = nearest_pivots(unit_queries, self.pivots, QUERY_PIVOTS)
        cosine_stats = zip(
            sample_cosines.mean(axis=1).tolist(),
            sample_cosines.std(axis=1).tolist(),
            strict=True,
        )
        for query_id, query, pivot_list, stats in zip(
            query_ids, queries, pivot_lists, cosine_stats, strict=True
        ):
            yield query_id, query, _approximate_scores(
                self.files.footrule(pivot_list, len(norms)), *stats, norms
            )

    def rerank(
        self, candidates: np.ndarray, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, dict]:
        """Score the candidates exactly and return the top ``k``, both as indices and as a ``HITS_SCHEMA`` row."""
        candidates = candidates[self.ids[candidates] != query_id]
        scores = np.einsum("ij,j->i", self.vectors.take(candidates, axis=0), query)
        best = _top_k_indices(scores, k)
        return candidates[best], {
            "query_id": query_id,
            "vec_id": self.ids[candidates[best]],
            "score": scores[best],
        }


def _search_shard(
    row: pa.Table, block: pa.Table, pivots: np.ndarray, k: int, rerank: int
) -> Iterator[dict]:
    shard = _Shard(row, pivots)
    for query_id, query, approx_scores in shard.promises(block):
        yield shard.rerank(
            _top_k_indices(approx_scores, rerank + 1), query_id, query, k
        )[1]


def _calibrate_shard(
    row: pa.Table, block: pa.Table, pivots: np.ndarray, k: int
) -> Iterator[dict]:
    """Yield the exact neighbours in a shard, each with the minimum ``probes`` and ``rerank`` needed to find it."""
    shard = _Shard(row, pivots)
    shard_pivots = np.unique(
        np.searchsorted(
            shard.files.offsets, np.flatnonzero(shard.files.places == 0), "right"
        )
        - 1
    )
    for query_id, query, approx_scores in shard.promises(block):
        indices, hits = shard.rerank(np.arange(len(approx_scores)), query_id, query, k)
        pivot_scores = pivots @ query
        ranks = np.argsort(np.argsort(-approx_scores, kind="stable"))
        probes = 1 + np.count_nonzero(pivot_scores > pivot_scores[shard_pivots].max())
        yield hits | {
            "probes": np.full(len(indices), probes),
            "rerank": 1 + ranks[indices],
        }


def _approximate_scores(
    footrule: np.ndarray, cosine_mean: float, cosine_std: float, norms: np.ndarray
) -> np.ndarray:
    """Estimate scores by rescaling footrule distances to the query's cosine distribution and multiplying by the norms.

    The footrule ignores vector magnitude. For vectors of equal norm, the scores preserve the footrule ranking.
    """
    similarity = footrule.mean() - footrule
    footrule_std = math.sqrt(similarity @ similarity / len(similarity))
    return (
        cosine_mean + max(cosine_std, 1e-3) / max(footrule_std, 1) * similarity
    ) * norms


def _top_k_indices(values: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the ``count`` largest values in ascending index order, breaking ties by lowest index."""
    if len(values) <= count:
        return np.arange(len(values))
    threshold = np.partition(values, -count)[-count]
    is_selected = values > threshold
    is_selected[
        np.flatnonzero(values == threshold)[: count - np.count_nonzero(is_selected)]
    ] = True
    return np.flatnonzero(is_selected)
