"""Store token ids as flat binary files that a trainer can memory-map.

A dataset is a folder of shards and a Parquet ``manifest``. A shard is three headerless little-endian arrays:

``<name>.tokens``
    The concatenated token ids of its documents, as unsigned 16-bit integers, or 32-bit if the vocabulary requires.
``<name>.offsets``
    Unsigned 64-bit offsets into that array: the start of each document, followed by the end of the last one.
``<name>.doc_ids``
    The signed 64-bit id of each document.

The manifest lists the shards in order, each with its ``base``: the prefix sum of the tokens in all earlier
shards. Every task attempt writes uniquely named files and the manifest is written last, from the successful
attempts, so orphaned files from a lost executor are never read.
"""

import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from episurv.filesystem import exists, qualify_path
from episurv.llm.arrays import chunk_slices, release_memory, run_start_mask
from episurv.llm.token_encoding import TextEncoder, Vocabulary
from episurv.operators.partitioning import SHUFFLE_PARTITIONS, repartition_by_key

SHARD_SCHEMA = (
    "task int, part int, name string, dtype string, documents long, tokens long"
)
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
TOKENS_PER_BATCH = 1 << 20


class Shard(NamedTuple):
    """Tokenized documents. The token ids of ``doc_ids[i]`` are ``tokens[offsets[i] : offsets[i + 1]]``."""

    doc_ids: np.ndarray
    offsets: np.ndarray
    tokens: np.ndarray


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = 1 << 27,
    special_tokens_as_text: bool = False,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, write shards in ascending ``doc_id`` order and return the manifest.

    ``folder`` must be accessible to all executors and must not already contain a dataset. ``tokenizer_file`` is read
    only on the driver. A shard is closed once it reaches ``shard_tokens`` tokens. With ``special_tokens_as_text``,
    special token strings in a text are encoded as ordinary text.

    Null texts are treated as empty and produce only ``end_id``. Rows with the same id are all written, ordered by
    text. Rows with a null id cannot be ordered and are dropped. An empty input produces an empty dataset.
    A byte-level BPE processes texts of any length in windows, so a task needs little memory beyond the text and its
    token ids; only a single word longer than a window is passed to the tokenizer unsplit.
    """
    spark = docs.sparkSession
    if exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds a dataset")
    vocabulary = Vocabulary.from_file(tokenizer_file)
    write_partition = partial(
        _write_shards,
        folder=qualify_path(spark, folder),
        new_encoder=partial(TextEncoder, vocabulary, special_tokens_as_text),
        end_id=end_id,
        dtype=(
            "<u2" if max(end_id, np.iinfo(vocabulary.id_type).max) < 1 << 16 else "<u4"
        ),
        shard_tokens=shard_tokens,
    )
    texts = docs.select(F.col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    partitioned_df = texts.repartitionByRange(
        int(spark.conf.get(SHUFFLE_PARTITIONS)), "doc_id"
    )
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "text").withColumn(
        "text", F.make_valid_utf8("text")
    )
    shards = sorted_df.mapInArrow(write_partition, SHARD_SCHEMA)
    # An unpartitioned window is safe here: there is only one row per shard.
    base = F.sum("tokens").over(Window.orderBy("task", "part")) - F.col("tokens")
    shards.select(
        "name", "dtype", "documents", "tokens", base.alias("base")
    ).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard: ``name``, ``dtype``, ``documents``, ``tokens`` and ``base``."""
    return spark.read.parquet(f"{folder}/manifest")


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored document: ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, regardless of their width on disk.
    """
    read_partition = partial(_read_shards, folder=qualify_path(spark, folder))
    return repartition_by_key(read_manifest(spark, folder), "base").mapInArrow(
        read_partition, DOCUMENT_SCHEMA
    )


def open_shard(folder: str, name: str, dtype: str) -> Shard:
    """Memory-map a local shard. Shards in remote storage cannot be mapped and are read into memory instead."""
    file_system, root = _resolve_filesystem(folder)

    def load_array(suffix: str, element_dtype: str) -> np.ndarray:
        path = f"{root}/{name}.{suffix}"
        if isinstance(file_system, fs.LocalFileSystem):
            return np.memmap(path, element_dtype, mode="r")
        with file_system.open_input_file(path) as file:
            return np.frombuffer(file.read_buffer(), element_dtype)

    return Shard(
        load_array("doc_ids", "<i8"),
        load_array("offsets", "<u8"),
        load_array("tokens", dtype),
    )


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:") or "://" not in folder:
        return fs.LocalFileSystem(), folder.removeprefix("file:")
    return fs.FileSystem.from_uri(folder)


def _write_shards(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    new_encoder: partial,
    end_id: int,
    dtype: str,
    shard_tokens: int,
) -> Iterator[pa.RecordBatch]:
    """Write one partition's documents and yield a manifest row for each shard."""
    partition_id = TaskContext.get().partitionId()
    chunks = _encode_chunks(batches, new_encoder, end_id)
    for part, first_chunk in enumerate(chunks):
        name = f"shard-{partition_id:06d}-{part:04d}-{uuid.uuid4().hex[:12]}"
        num_docs, num_tokens = _write_shard(
            chain([first_chunk], chunks), folder, name, dtype, shard_tokens
        )
        sort_keys = {
            "task": pa.array([partition_id], pa.int32()),
            "part": pa.array([part], pa.int32()),
        }
        yield pa.record_batch(
            sort_keys
            | {
                "name": [name],
                "dtype": [dtype],
                "documents": [num_docs],
                "tokens": [num_tokens],
            }
        )
    release_memory()


def _encode_chunks(
    batches: Iterable[pa.RecordBatch], new_encoder: partial, end_id: int
) -> Iterator[Shard]:
    encoder = None
    for batch in batches:
        encoder = encoder or new_encoder()
        for rows in chunk_slices(batch["text"]):
            ids, offsets = encoder.encode(batch["text"][rows])
            terminated_ids = np.insert(
                ids.astype(np.promote_types(ids.dtype, np.min_scalar_type(end_id))),
                offsets[1:],
                end_id,
            )
            yield Shard(
                batch["doc_id"][rows].to_numpy(),
                offsets + np.arange(len(offsets)),
                terminated_ids,
            )


def _write_shard(
    chunks: Iterable[Shard], folder: str, name: str, dtype: str, shard_tokens: int
) -> tuple[int, int]:
    """Append chunks to a new shard until it is full, and return its document and token counts."""
    file_system, root = _resolve_filesystem(folder)
    file_system.create_dir(root)
    num_docs = num_tokens = 0
    with (
        file_system.open_output_stream(f"{root}/{name}.doc_ids") as id_file,
        file_system.open_output_stream(f"{root}/{name}.offsets") as offset_file,
        file_system.open_output_stream(f"{root}/{name}.tokens") as token_file,
    ):
        offset_file.write(np.zeros(1, "<u8"))
        for chunk in chunks:
            id_file.write(chunk.doc_ids.astype("<i8"))
            offset_file.write((num_tokens + chunk.offsets[1:]).astype("<u8"))
            token_file.write(chunk.tokens.astype(dtype))
            num_docs, num_tokens = num_docs + len(chunk.doc_ids), num_tokens + len(
                chunk.tokens
            )
            if num_tokens >= shard_tokens:
                break
    return num_docs, num_tokens


def _read_shards(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        shard = open_shard(folder, entry["name"], entry["dtype"])
        offsets = shard.offsets.astype(np.int64)
        batch_bounds = [
            *np.flatnonzero(run_start_mask(offsets[:-1] // TOKENS_PER_BATCH)),
            len(shard.doc_ids),
        ]
        for start, stop in pairwise(batch_bounds):
            batch_offsets = offsets[start : stop + 1]
            ids = shard.tokens[batch_offsets[0] : batch_offsets[-1]].astype("<u4")
            buffers = [
                None,
                pa.py_buffer(
                    ((batch_offsets - batch_offsets[0]) * ids.itemsize).astype(np.int32)
                ),
                pa.py_buffer(ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": np.asarray(shard.doc_ids[start:stop]),
                    "start": entry["base"] + batch_offsets[:-1],
                    "n_tokens": np.diff(batch_offsets),
                    "ids": pa.Array.from_buffers(pa.binary(), stop - start, buffers),
                }
            )
