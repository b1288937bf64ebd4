"""Remove substrings that already occur in an earlier document, using a bucketed suffix array.

Every suffix of every document is truncated to the match length and hash-partitioned into a bucket by its anchor
(see ``fragments``), so equal suffixes are co-located. A task sorts each of its buckets with deep-shallow sort (see
``suffix_sort``) and finds duplicates by comparing adjacent entries. Hashes are used only for partitioning: every
match is verified byte by byte.

Buckets stay small for any corpus: the bucket count scales with the corpus size, each input chunk is deduplicated
before the shuffle, and the suffixes of a hot anchor (one that occurs in very many contexts, such as at the boundary
of a common footer) are partitioned individually to avoid skew.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episurv.llm import fragments as frag
from episurv.llm.arrays import (
    CHUNK_BYTES,
    GOLDEN_RATIO_64,
    to_byte_buffer,
    chunk_slices,
    lengths_to_offsets,
    run_start_mask,
)
from episurv.llm.suffix_sort import MAX_LENGTH
from episurv.operators.partitioning import SHUFFLE_PARTITIONS
from episurv.session import session_conf
from episurv.workspace import materialize

# Sized to exceed the packed fragments of a typical bucket.
BLOCK_BYTES_PER_TEXT_BYTE = 5
# One in PROBE_STEP documents is sampled to detect hot anchors and to train a compression dictionary on a bounded
# number of excerpts. Both affect only how suffixes are shuffled, never the result.
PROBE_STEP = 64
MAX_HOT_ANCHORS = 1 << 20
DICTIONARY_SAMPLE_COUNT = 4096
DICTIONARY_SAMPLE_BYTES = 1024
# The suffix shuffle files are no longer needed once the spans are materialized.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
BLOCK_SCHEMA = "bucket long, block binary, is_settled boolean"
RESULT_SCHEMA = (
    "doc_id long, n_bytes long, spans array<struct<start: int, stop: int>>, kept binary"
)


def remove_repeated_passages(
    docs: DataFrame, length: int = 50, bucket_bytes: int = 4 << 20
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that also occurs in a document with a smaller id.

    Returns, per row, ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start`` inclusive, ``stop`` exclusive)
    and the ``kept`` bytes. Texts are processed as UTF-8 bytes, so a span boundary may split a character. Matches
    never cross document boundaries and are evaluated against the original input. ``bucket_bytes`` is the amount of
    text per bucket and does not affect the result.

    Null texts are treated as empty. Rows with the same id count as one document: they are not deduplicated against
    each other and have the same spans removed. Rows with a null id are excluded from matching and returned intact.
    An empty input produces an empty result.
    """
    if length < 3 or frag.max_fragment_length(length) > MAX_LENGTH:
        raise ValueError("length must be between 3 and 153 bytes")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    spans = _find_spans(texts.dropna(), length, bucket_bytes)
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.flatten(F.collect_list("bounds")).alias("bounds")
    )
    return texts.join(spans_by_doc, "doc_id", "left").mapInArrow(
        _remove_spans, RESULT_SCHEMA
    )


def _find_spans(texts: DataFrame, length: int, bucket_bytes: int) -> DataFrame:
    """Return the spans to remove as ``doc_id`` and ``bounds`` (interleaved starts and stops). Spans may overlap."""
    buckets = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // bucket_bytes + 1
    sample_df = materialize(texts.filter(F.xxhash64("doc_id") % PROBE_STEP == 0))
    hot_anchors = _find_hot_anchors(sample_df, length, bucket_bytes // length)
    dictionary = _build_compression_dictionary(sample_df)
    partition_fn = partial(
        _partition_suffixes,
        length=length,
        buckets=buckets,
        crowded=hot_anchors,
        dictionary=dictionary,
    )
    blocks = texts.mapInArrow(partition_fn, BLOCK_SCHEMA)
    num_partitions = int(texts.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    bucketed_df = blocks.repartitionById(
        num_partitions, (F.col("bucket") % num_partitions).cast("int")
    ).sortWithinPartitions("bucket")
    max_buffer_bytes = BLOCK_BYTES_PER_TEXT_BYTE * bucket_bytes
    find_duplicates = partial(
        _find_duplicates_by_bucket,
        length=length,
        held_bytes=max_buffer_bytes,
        dictionary=dictionary,
    )
    spans = bucketed_df.mapInArrow(find_duplicates, "doc_id long, bounds array<int>")
    with session_conf(texts.sparkSession, SHUFFLE_CLEANUP_CONF):
        return materialize(spans)


def _build_compression_dictionary(sample_df: DataFrame) -> bytes:
    """Train the compression dictionary. This happens once per run, so task retries produce identical blocks."""
    excerpts = sample_df.select(
        F.substring("text", 1, DICTIONARY_SAMPLE_BYTES).alias("excerpt")
    ).distinct()
    training_df = excerpts.orderBy(F.xxhash64("excerpt")).limit(DICTIONARY_SAMPLE_COUNT)
    return frag.train_compression_dictionary(
        training_df.toArrow()["excerpt"].to_pylist()
    )


def _find_hot_anchors(sample_df: DataFrame, length: int, limit: int) -> np.ndarray:
    """Return the hashes of anchors estimated to have more than ``limit`` fragments, most frequent first."""

    def count_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fragments, _ in _chunk_fragments(batches, length):
            anchors, counts = np.unique(
                frag.anchor_hashes(fragments, length), return_counts=True
            )
            yield pa.record_batch(
                {"anchor": anchors.view(np.int64), "fragments": counts * PROBE_STEP}
            )

    counts = sample_df.mapInArrow(count_anchors, "anchor long, fragments long")
    totals = (
        counts.groupBy("anchor")
        .agg(F.sum("fragments").alias("fragments"))
        .filter(F.col("fragments") > limit)
    )
    return (
        totals.orderBy(F.desc("fragments"))
        .limit(MAX_HOT_ANCHORS)
        .toArrow()["anchor"]
        .to_numpy()
        .view(np.uint64)
    )


def _chunk_fragments(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[tuple[frag.Fragments, np.ndarray]]:
    """Yield the deduplicated fragments of each chunk of suffixes, and the spans of the dropped duplicates."""
    for batch in batches:
        data, offsets = to_byte_buffer(batch["text"])
        for chunk_start in range(0, len(data), CHUNK_BYTES):
            chunk = data[chunk_start : chunk_start + CHUNK_BYTES + length - 1]
            fragments = frag.extract_fragments(
                batch["doc_id"].to_numpy(), chunk, offsets - chunk_start, length
            )
            yield frag.deduplicate_fragments(fragments, length)


def _partition_suffixes(
    batches: Iterable[pa.RecordBatch],
    length: int,
    buckets: int,
    crowded: np.ndarray,
    dictionary: bytes,
) -> Iterator[pa.RecordBatch]:
    """Pack each chunk into one block per bucket. Spans already known to be duplicates go to an arbitrary bucket."""
    codec = frag.BlockCodec(length, dictionary)

    def make_block_batch(
        bucket_ids: np.ndarray, payloads: Iterable[bytes], is_settled: bool
    ) -> pa.RecordBatch:
        flags = np.full(len(bucket_ids), is_settled)
        return pa.record_batch(
            {
                "bucket": bucket_ids,
                "block": pa.array(payloads, pa.binary()),
                "is_settled": flags,
            }
        )

    def pack_by_bucket(
        fragments: frag.Fragments, indices: np.ndarray, hashes: np.ndarray
    ) -> pa.RecordBatch:
        # Anchors are selected for their small hash values, so remix the hash before assigning a bucket.
        bucket_ids = (hashes[indices] * GOLDEN_RATIO_64 >> np.uint64(24)).astype(
            np.int64
        ) % buckets
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable"
        )
        bucket_starts = np.flatnonzero(run_start_mask(bucket_ids[order]))
        packed = codec.pack(
            fragments.take(indices[order]), np.append(bucket_starts, len(order))
        )
        return make_block_batch(bucket_ids[order[bucket_starts]], packed, False)

    def pack_spans(spans: np.ndarray) -> pa.RecordBatch:
        return make_block_batch(
            spans["doc_id"][:1] % buckets, [spans.tobytes()] if len(spans) else [], True
        )

    for fragments, duplicate_spans in _chunk_fragments(batches, length):
        anchors = frag.anchor_hashes(fragments, length)
        is_hot = np.isin(anchors, crowded)
        yield pack_spans(duplicate_spans)
        yield pack_by_bucket(fragments, np.flatnonzero(~is_hot), anchors)
        for window_batch in frag.iter_window_fragments(
            fragments.take(np.flatnonzero(is_hot)), length
        ):
            windows, duplicate_spans = frag.deduplicate_fragments(window_batch, length)
            yield pack_spans(duplicate_spans)
            yield pack_by_bucket(
                windows,
                np.arange(len(windows.rows)),
                frag.hash_substrings(windows, 0, length),
            )


def _find_duplicates_by_bucket(
    batches: Iterable[pa.RecordBatch], length: int, held_bytes: int, dictionary: bytes
) -> Iterator[pa.RecordBatch]:
    """Sort one bucket at a time and yield its duplicate spans, grouped by document."""
    codec = frag.BlockCodec(length, dictionary)
    buckets = groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("bucket")
    )
    for spans in chain.from_iterable(
        _find_duplicate_spans(rows, codec, length, held_bytes) for _, rows in buckets
    ):
        doc_starts = np.flatnonzero(run_start_mask(spans["doc_id"]))
        bounds = np.column_stack([spans["start"], spans["stop"]]).ravel()
        bounds_by_doc = pa.ListArray.from_arrays(
            2 * np.append(doc_starts, len(spans)), bounds
        )
        yield pa.record_batch(
            {"doc_id": spans["doc_id"][doc_starts], "bounds": bounds_by_doc}
        )


def _find_duplicate_spans(
    rows: Iterable[dict], codec: frag.BlockCodec, length: int, held_bytes: int
) -> Iterator[np.ndarray]:
    """Yield the duplicate spans of one bucket.

    Every chunk may contain the same passage, so the buffer is deduplicated whenever it grows by over ``held_bytes``.
    """
    blocks, pending_bytes = [], 0
    for row in rows:
        if row["is_settled"]:
            yield np.frombuffer(row["block"], frag.SPAN_DTYPE)
            continue
        blocks.append(row["block"])
        pending_bytes += len(row["block"])
        if pending_bytes > held_bytes:
            deduplicated, duplicate_spans = frag.deduplicate_fragments(
                codec.unpack(blocks), length
            )
            blocks = list(
                codec.pack(deduplicated, np.array([0, len(deduplicated.rows)]))
            )
            pending_bytes = 0
            yield duplicate_spans
    if blocks:
        yield frag.find_repeated_spans(codec.unpack(blocks), length)


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each row's spans and remove them from its text."""
    for input_batch in batches:
        for rows in chunk_slices(input_batch["text"]):
            batch = input_batch[rows]
            data, offsets = to_byte_buffer(batch["text"])
            sizes = np.diff(offsets)
            row_ids = np.repeat(
                np.arange(len(batch)),
                batch["bounds"].value_lengths().fill_null(0).to_numpy() // 2,
            )
            bounds = np.minimum(
                batch["bounds"].flatten().to_numpy().reshape(-1, 2),
                sizes[row_ids, None],
            )
            spans = np.rec.fromarrays([row_ids, *bounds.T], dtype=frag.SPAN_DTYPE)
            spans = frag.merge_spans(spans[spans["start"] < spans["stop"]])
            row_ids, starts, stops = (
                np.ascontiguousarray(spans[name]) for name in frag.SPAN_DTYPE.names
            )

            edges = np.column_stack(
                [offsets[row_ids] + starts, offsets[row_ids] + stops]
            ).ravel()
            keep_mask = np.repeat(
                np.arange(len(edges) + 1) % 2 == 0,
                np.diff(edges, prepend=0, append=len(data)),
            )
            kept_sizes = sizes - np.bincount(
                row_ids, stops - starts, len(batch)
            ).astype(np.int64)
            buffers = [
                None,
                pa.py_buffer(lengths_to_offsets(kept_sizes).astype(np.int32)),
                pa.py_buffer(data[keep_mask]),
            ]
            span_lists = pa.ListArray.from_arrays(
                lengths_to_offsets(np.bincount(row_ids, minlength=len(batch))),
                pa.StructArray.from_arrays([starts, stops], ["start", "stop"]),
            )
            kept_bytes = pa.Array.from_buffers(pa.binary(), len(batch), buffers)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": sizes,
                    "spans": span_lists,
                    "kept": kept_bytes,
                }
            )
