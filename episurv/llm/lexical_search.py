"""BM25 top-k text search using the no-random-access (NRA) algorithm (Fagin, Lotem and Naor, 2003).

Scores are integers, so they do not depend on summation order. Given N non-empty documents with L tokens in total, a
document of n tokens has the length norm m = 75 + (25 n N) div L. A term with term frequency tf in that document has
the impact (10**9 tf) div (1000 tf + 12 m), and a term with document frequency df has the IDF weight
floor(1000 ln((2 N + 2) / (2 df + 1))). A document's score is the sum of weight times impact over the query terms.

The inverted index is partitioned by document into fixed-size shards, which keeps posting lists short even for the most
frequent term and lets the index be built without a shuffle. Posting lists are sorted by descending impact and only
scanned sequentially from the start. The postings read so far give each document a lower score bound, and the next
unread impacts give an upper bound. The scan stops once every document that could still beat or tie the k-th score has
an exact score. Each task searches a group of shards in sequence for one block of queries and carries the running top k
between shards, so later shards terminate after a few reads.

A saved index has each file sorted by term, so a search for a few terms can skip the Parquet pages of all other terms.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from episurv.llm.arrays import (
    to_byte_buffer,
    from_byte_buffer,
    expand_ranges,
    lengths_to_offsets,
    release_memory,
    run_start_mask,
    iter_text_windows,
)
from episurv.llm.screening import join_rare_keys
from episurv.operators.joins import broadcast_if_small
from episurv.operators.partitioning import repartition_by_key
from episurv.operators.ranking import top_k
from episurv.workspace import materialize

# Terms are delimited by ASCII punctuation, control characters and spaces. Only A-Z are lowercased.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Byte-level equivalent of the rules above: maps each byte to its case-folded value, or to 0 if it is a delimiter.
CASE_FOLD_TABLE = np.array(
    [n if n > 127 else ord(chr(n).lower()) * chr(n).isalnum() for n in range(256)],
    np.uint8,
)
# BM25 parameters: k1 in tenths and b in percent.
TF_SATURATION = 12
LENGTH_NORMALIZATION = 25
IMPACT_BITS = 20
MAX_SHARD_DOCUMENTS = 1 << 16
SHARDS_PER_GROUP = 16
# ``documents`` holds 16-bit shard-local document indices and ``impacts`` holds 32-bit integers. Each shard also has a
# directory row, keyed by the empty term, whose ``documents`` maps those indices to 64-bit document ids.
POSTING_LIST_SCHEMA = "shard long, term string, documents binary, impacts binary"
DOC_DIRECTORY_TERM = ""
HITS_SCHEMA = "item_id long, doc_id long, score long"
# A page is the smallest unit a Parquet reader can skip.
LISTS_PER_PAGE = 512
# Maximum number of terms to push down as a scan filter. More would touch most pages anyway, so a join is used instead.
MAX_PUSHDOWN_TERMS = 64


class Ranking(NamedTuple):
    """Document ids and their exact scores, in descending score order."""

    doc_ids: np.ndarray
    scores: np.ndarray


class Shard(NamedTuple):
    """A shard's ``doc_ids`` and concatenated posting lists: ``places`` (indices into ``doc_ids``) and ``impacts``."""

    doc_ids: np.ndarray
    places: np.ndarray
    impacts: np.ndarray


EMPTY_RANKING = Ranking(np.empty(0, np.int64), np.empty(0, np.int64))


@dataclass(frozen=True)
class LexicalIndex:
    """Materialized impact-sorted posting ``lists``, with the counts of non-empty ``documents`` and of ``shards``."""

    lists: DataFrame
    documents: int
    shards: int

    def search(
        self, queries: DataFrame, k: int = 20, block_terms: int = 1 << 16
    ) -> DataFrame:
        """Return the top ``k`` documents for each query as ``item_id``, ``rank``, ``doc_id`` and ``score``.

        ``queries`` has ``item_id`` and ``text``. Results are exact. Only positive scores are returned, and ties are
        broken by ascending ``doc_id``. Terms are weighted by their frequency in the query, and a query that is null or
        has no terms returns no rows. Duplicate rows are counted once, different texts with the same id form one query,
        and rows with a null id are dropped. Queries are processed in blocks of about ``block_terms`` terms.
        """
        query_terms = materialize(_query_terms(queries))
        postings = materialize(self.lists_of(query_terms))
        weighted_terms = materialize(
            query_terms.join(self._weights(postings), "term").filter(
                F.col("weight") > 0
            )
        )

        num_blocks = max(math.ceil(weighted_terms.count() / block_terms), 1)
        parallelism = query_terms.sparkSession.sparkContext.defaultParallelism
        num_groups = max(
            math.ceil(self.shards / SHARDS_PER_GROUP),
            min(self.shards, 4 * parallelism),
            1,
        )
        terms = weighted_terms.withColumn(
            "block", F.pmod(F.xxhash64("item_id"), num_blocks)
        )
        lookup_keys = terms.select(
            "block", F.explode(F.array("term", F.lit(DOC_DIRECTORY_TERM))).alias("term")
        ).distinct()
        grouped_postings = postings.withColumn(
            "group", F.pmod(F.xxhash64("shard"), num_groups)
        )
        index_side = grouped_postings.join(
            broadcast_if_small(materialize(lookup_keys)), "term"
        )
        query_side = terms.withColumn(
            "group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_groups - 1)))
        )
        sides = [
            repartition_by_key(df, "group", "block").groupBy("group", "block")
            for df in (index_side, query_side)
        ]
        hits = (
            sides[0]
            .cogroup(sides[1])
            .applyInArrow(
                lambda lists, block: _search_shard_group(lists, block, k), HITS_SCHEMA
            )
        )
        top_hits = top_k(hits, ["item_id"], [F.desc("score"), "doc_id"], k)
        return top_hits.select(
            "item_id", F.col("position").alias("rank"), "doc_id", "score"
        )

    def lists_of(self, terms: DataFrame) -> DataFrame:
        """Return every shard's directory row and the posting lists for each ``term`` in a materialized DataFrame."""
        lookup_terms = (
            terms.select("term")
            .union(terms.sparkSession.range(1).select(F.lit(DOC_DIRECTORY_TERM)))
            .distinct()
        )
        if (
            len(term_rows := lookup_terms.take(MAX_PUSHDOWN_TERMS + 1))
            > MAX_PUSHDOWN_TERMS
        ):
            return join_rare_keys(self.lists, lookup_terms, "term", semi=True)
        # OR the equality predicates: with an IN filter, Parquet would read every page between the min and max values.
        return self.lists.filter(
            reduce(or_, [F.col("term") == row.term for row in term_rows])
        )

    def save(self, folder: str) -> None:
        """Write the index to a new folder for ``open_index``. The counts are written last as a completion marker."""
        sorted_postings = self.lists.sortWithinPartitions("term", "shard")
        sorted_postings.write.option(
            "parquet.page.row.count.limit", LISTS_PER_PAGE
        ).parquet(f"{folder}/lists")
        counts = [
            F.lit(self.documents).alias("documents"),
            F.lit(self.shards).alias("shards"),
        ]
        self.lists.sparkSession.range(1, numPartitions=1).select(counts).write.parquet(
            f"{folder}/counts"
        )

    def _weights(self, postings: DataFrame) -> DataFrame:
        doc_freq = F.sum(F.shiftright(F.octet_length("impacts"), 2))
        idf = F.floor(1000 * F.log(float(2 * self.documents + 2) / (2 * doc_freq + 1)))
        return postings.groupBy("term").agg(idf.alias("weight"))


def build_index(docs: DataFrame, shard_bytes: int = 8 << 20) -> LexicalIndex:
    """Build an inverted index from ``doc_id`` and ``text``, in shards of about ``shard_bytes`` of text.

    Rows with a null id, a null text or no terms are excluded from both results and corpus statistics. Rows with the
    same id are indexed as separate documents. Texts are tokenized in windows, so they can be of any length. Empty input
    produces an index that returns no results.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    ).dropna()
    batch_counts = texts.mapInArrow(_count_terms, "documents long, terms long")
    num_docs, num_tokens = (
        total or 0
        for total in batch_counts.agg(F.sum("documents"), F.sum("terms")).first()
    )
    invert = partial(
        _invert_partition, documents=num_docs, terms=num_tokens, shard_bytes=shard_bytes
    )
    postings = materialize(texts.mapInArrow(invert, POSTING_LIST_SCHEMA))
    return LexicalIndex(
        postings, num_docs, postings.filter(F.col("term") == DOC_DIRECTORY_TERM).count()
    )


def open_index(spark: SparkSession, folder: str) -> LexicalIndex:
    """Load an index written by ``LexicalIndex.save``. Fails if the write did not complete."""
    num_docs, num_shards = spark.read.parquet(f"{folder}/counts").first()
    return LexicalIndex(
        spark.read.schema(POSTING_LIST_SCHEMA).parquet(f"{folder}/lists"),
        num_docs,
        num_shards,
    )


def nra_top_k(
    shard: Shard,
    starts: np.ndarray,
    stops: np.ndarray,
    weights: np.ndarray,
    current_top: Ranking,
    k: int,
) -> tuple[Ranking, int]:
    """Run NRA over one query's weighted posting lists in a shard.

    Return the top ``k`` across the shard and ``current_top``, and the number of postings read. Each iteration advances
    the lists whose next posting contributes most to the score, reading progressively larger blocks.
    """
    lower_bounds = np.zeros(len(shard.doc_ids), np.int64)
    cursors = starts.copy()
    seen_docs, seen_lists = np.empty((2, 0), np.int64)
    while True:
        next_gains = np.where(
            cursors < stops, weights * shard.impacts[np.minimum(cursors, stops - 1)], 0
        )
        upper_bounds = lower_bounds + next_gains.sum()
        np.subtract.at(upper_bounds, seen_docs, next_gains[seen_lists])
        min_scores = np.append(
            current_top.scores,
            lower_bounds[
                lower_bounds
                > (current_top.scores[-1] if len(current_top.scores) == k else 0)
            ],
        )
        candidates = np.flatnonzero(
            upper_bounds
            >= (np.partition(min_scores, -k)[-k] if len(min_scores) >= k else 1)
        )
        if np.array_equal(lower_bounds[candidates], upper_bounds[candidates]):
            break
        should_advance = 8 * next_gains > next_gains.max()
        read_sizes = (
            np.minimum(stops - cursors, k + 8 * (cursors - starts)) * should_advance
        )
        postings = expand_ranges(cursors, read_sizes)
        list_ids = np.arange(len(read_sizes)).repeat(read_sizes)
        np.add.at(
            lower_bounds,
            shard.places[postings],
            weights[list_ids] * shard.impacts[postings],
        )
        seen_docs = np.append(seen_docs, shard.places[postings])
        seen_lists = np.append(seen_lists, list_ids)
        cursors += read_sizes
    doc_ids = np.append(current_top.doc_ids, shard.doc_ids[candidates])
    scores = np.append(current_top.scores, lower_bounds[candidates])
    order = np.lexsort([doc_ids, -scores])[:k]
    return Ranking(doc_ids[order], scores[order]), len(seen_docs)


def _tokenize(text: str) -> Column:
    return F.regexp_extract_all(
        F.translate(F.make_valid_utf8(text), ASCII_UPPERCASE, ASCII_UPPERCASE.lower()),
        F.lit(TERM_PATTERN),
        0,
    )


def _query_terms(queries: DataFrame) -> DataFrame:
    texts = queries.select(F.col("item_id").cast("long"), "text").dropna().distinct()
    terms = texts.select("item_id", F.explode(_tokenize("text")).alias("term"))
    return terms.groupBy("item_id", "term").agg(F.count("*").alias("repeats"))


def _iter_case_folded_windows(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each window's case-folded bytes (delimiters set to 0) and each token's start, end and row index."""
    for rows, window_texts in iter_text_windows(texts, CASE_FOLD_TABLE == 0):
        data, offsets = to_byte_buffer(window_texts)
        folded = np.insert(CASE_FOLD_TABLE[data], offsets, 0)
        starts, ends = 1 + np.flatnonzero(np.diff(folded > 0)).reshape(-1, 2).T
        token_counts = np.diff(
            np.searchsorted(starts, offsets + np.arange(len(offsets)))
        )
        yield folded, starts, ends, np.arange(rows.start, rows.stop).repeat(
            token_counts
        )


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_lengths = sum(
            np.bincount(rows, minlength=len(batch))
            for *_, rows in _iter_case_folded_windows(batch["text"])
        )
        yield pa.record_batch(
            {
                "documents": [np.count_nonzero(doc_lengths)],
                "terms": [np.sum(doc_lengths)],
            }
        )


def _invert_partition(
    batches: Iterable[pa.RecordBatch], documents: int, terms: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    for shard_id, rows in enumerate(
        _split_into_shards(batches, shard_bytes), TaskContext.get().partitionId() << 32
    ):
        packed_ids = [rows["doc_id"].to_numpy().astype("<i8").tobytes()]
        directory = {
            "term": pa.array([DOC_DIRECTORY_TERM]),
            "documents": pa.array(packed_ids),
            "impacts": pa.array([b""]),
        }
        for columns in (
            directory,
            _build_posting_lists(rows["text"], documents, terms),
        ):
            yield pa.record_batch(
                {"shard": np.full(len(columns["term"]), shard_id)} | columns
            )
    release_memory()


def _split_into_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into shards. Each row counts as a minimum size so that no shard exceeds ``MAX_SHARD_DOCUMENTS``."""
    pending, pending_bytes = [], 0
    for batch in batches:
        row_bytes = np.maximum(
            pc.binary_length(batch["text"]).to_numpy(),
            math.ceil(shard_bytes / MAX_SHARD_DOCUMENTS),
        )
        cumulative_bytes = np.cumsum(row_bytes, dtype=np.int64)
        first = 0
        while (
            last := np.searchsorted(cumulative_bytes, shard_bytes - pending_bytes)
        ) < len(batch):
            yield pa.concat_batches([*pending, batch[first : last + 1]])
            pending = []
            first = last + 1
            pending_bytes = -cumulative_bytes[last]
        pending = [*pending, batch[first:]]
        pending_bytes = pending_bytes + row_bytes.sum()
    if pending_bytes:
        yield pa.concat_batches(pending)


def _build_posting_lists(
    texts: pa.Array, documents: int, terms: int
) -> dict[str, pa.Array]:
    """Build a shard's posting list columns. Each posting is packed into one integer so a single sort orders them."""
    vocabulary, pair_keys, term_freqs = _term_frequencies(texts)
    term_ids, doc_indices = np.divmod(pair_keys, MAX_SHARD_DOCUMENTS)
    doc_lengths = np.bincount(doc_indices, term_freqs).astype(np.int64).tolist()
    norms = np.array(
        [
            100
            - LENGTH_NORMALIZATION
            + LENGTH_NORMALIZATION * length * documents // terms
            for length in doc_lengths
        ],
        np.int64,
    )
    impacts = (
        10**9 * term_freqs // (1000 * term_freqs + TF_SATURATION * norms[doc_indices])
    )
    max_impact = (1 << IMPACT_BITS) - 1
    postings = np.sort(
        (term_ids << IMPACT_BITS | max_impact - impacts) * MAX_SHARD_DOCUMENTS
        + doc_indices
    )
    offsets = lengths_to_offsets(np.bincount(term_ids))

    def to_binary_column(values: np.ndarray) -> pa.Array:
        return from_byte_buffer(values.view(np.uint8), offsets * values.itemsize).cast(
            pa.binary()
        )

    return {
        "term": vocabulary.cast(pa.string()),
        "documents": to_binary_column((postings % MAX_SHARD_DOCUMENTS).astype("<u2")),
        "impacts": to_binary_column(
            (max_impact - (postings // MAX_SHARD_DOCUMENTS & max_impact)).astype("<i4")
        ),
    }


def _term_frequencies(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, the distinct (term id, row) pairs packed into integer keys, and each pair's count."""
    vocabularies = [pa.array([], pa.large_binary())]
    pair_keys = [np.empty(0, int)]
    counts = [np.empty(0, int)]
    id_offset = 0
    for folded, starts, ends, rows in _iter_case_folded_windows(texts):
        encoded = from_byte_buffer(
            folded[folded > 0], lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        window_pairs = np.unique_counts(
            (encoded.indices.to_numpy() + np.int64(id_offset)) * MAX_SHARD_DOCUMENTS
            + rows
        )
        vocabularies.append(encoded.dictionary)
        pair_keys.append(window_pairs.values)
        counts.append(window_pairs.counts)
        id_offset += len(encoded.dictionary)
    merged = pa.concat_arrays(vocabularies).dictionary_encode()
    term_ids, rows = np.divmod(np.concatenate(pair_keys), MAX_SHARD_DOCUMENTS)
    unique_keys, inverse = np.unique_inverse(
        merged.indices.to_numpy()[term_ids] * np.int64(MAX_SHARD_DOCUMENTS) + rows
    )
    return (
        merged.dictionary,
        unique_keys,
        np.bincount(inverse, np.concatenate(counts)).astype(np.int64),
    )


def _search_shard_group(postings: pa.Table, query_block: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` documents in a shard group for each query in a block."""
    postings = postings.sort_by([("shard", "ascending"), ("term", "ascending")])
    query_block = query_block.sort_by("item_id")
    item_ids, query_starts = np.unique(
        query_block["item_id"].to_numpy(), return_index=True
    )
    weights = query_block["weight"].to_numpy() * query_block["repeats"].to_numpy()
    rankings = [EMPTY_RANKING] * len(item_ids)
    for directory_row, shard_end in pairwise(
        [*np.flatnonzero(run_start_mask(postings["shard"].to_numpy())), len(postings)]
    ):
        shard_postings = postings[directory_row + 1 : shard_end]
        doc_indices, _ = to_byte_buffer(shard_postings["documents"].combine_chunks())
        impacts, byte_offsets = to_byte_buffer(
            shard_postings["impacts"].combine_chunks()
        )
        doc_ids = np.frombuffer(postings["documents"][directory_row].as_py(), "<i8")
        shard = Shard(
            doc_ids, doc_indices.view("<u2").astype(np.intp), impacts.view("<i4")
        )
        offsets = byte_offsets // 4
        list_ids = (
            pc.index_in(query_block["term"], shard_postings["term"].combine_chunks())
            .fill_null(-1)
            .to_numpy()
        )
        for query_idx, (query_start, query_end) in enumerate(
            pairwise([*query_starts, len(query_block)])
        ):
            matched_rows = query_start + np.flatnonzero(
                list_ids[query_start:query_end] >= 0
            )
            starts = offsets[list_ids[matched_rows]]
            stops = offsets[list_ids[matched_rows] + 1]
            rankings[query_idx], _ = nra_top_k(
                shard, starts, stops, weights[matched_rows], rankings[query_idx], k
            )
    doc_ids, scores = map(np.concatenate, zip(EMPTY_RANKING, *rankings, strict=True))
    hit_counts = np.array([len(ranking.scores) for ranking in rankings], int)
    return pa.table(
        {"item_id": item_ids.repeat(hit_counts), "doc_id": doc_ids, "score": scores}
    )
