"""Read lines from uncompressed files on a mounted filesystem by byte range, in blocks, directly within each task.

Spark's text source passes lines to Python one row at a time, which costs several times as much as parsing them.
Here each row describes an input split, and its task reads the lines that start in it, matching the text source.
"""

import os
from codecs import BOM_UTF8
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episurv.shipping import register_pickle_by_value
from episurv.sources.folder_names import source_path

register_pickle_by_value(__name__)

BLOCK_BYTES = 1 << 20
SEARCH_BYTES = 1 << 12
LOCAL_FILE_URI_PATTERN = r"\Afile:(//)?(?=/[^/])"
# Spark picks a codec by file extension and a cluster may add codecs, so only these extensions count as uncompressed.
UNCOMPRESSED_EXTENSION_PATTERN = r"(?i)\.(csv|txt|json|geojson)\z"


def is_plain_and_mounted() -> Column:
    """Return whether a listed file is uncompressed and locally mounted, so that a task can read it directly."""
    return source_path().rlike(LOCAL_FILE_URI_PATTERN) & source_path().rlike(
        UNCOMPRESSED_EXTENSION_PATTERN
    )


def with_byte_ranges(files: DataFrame, split_bytes: int, separator: str) -> DataFrame:
    """Explode a file listing into one row per ``split``, with a ``range`` struct of ``read_lines`` arguments."""
    size = F.col("_metadata.file_size")
    start = F.col("split")
    range_fields = {
        "name": F.regexp_replace(source_path(), LOCAL_FILE_URI_PATTERN, ""),
        "size": size,
        "start": start,
        "stop": F.least(start + split_bytes, size),
        "separator": F.lit(separator).cast("binary"),
    }
    splits = files.filter(size > 0).withColumn(
        "split", F.explode(F.sequence(F.lit(0), size - 1, F.lit(split_bytes)))
    )
    return splits.withColumn(
        "range", F.struct([value.alias(name) for name, value in range_fields.items()])
    )


def read_lines(
    name: str, size: int, start: int, stop: int, separator: bytes
) -> Iterator[pa.Array]:
    """Yield batches of the lines that start in the byte range ``[start, stop)`` of a file of ``size`` bytes.

    Every line ends with the single-byte ``separator``, which is appended to the last line if missing. A UTF-8 byte
    order mark is skipped.
    """
    with open(name, "rb") as file:
        if os.fstat(file.fileno()).st_size != size:
            raise OSError(f"{name} has changed since it was listed")
        data_start = len(BOM_UTF8) if file.read(len(BOM_UTF8)) == BOM_UTF8 else 0
        block_start = (
            data_start
            if start <= data_start
            else _find_line_start(file, start, stop, separator)
        )
        while block_start < stop:
            block_end = _find_line_start(
                file, min(block_start + BLOCK_BYTES, stop), size, separator
            )
            file.seek(block_start)
            yield _split_lines(file.read(block_end - block_start), separator)
            block_start = block_end


def _find_line_start(file: BinaryIO, start: int, stop: int, separator: bytes) -> int:
    """Return the offset of the first line that starts in ``[start, stop)``, or ``stop`` if there is none."""
    file.seek(start - 1)
    for offset in range(start, stop, SEARCH_BYTES):
        if (index := file.read(SEARCH_BYTES).find(separator)) >= 0:
            return min(offset + index, stop)
    return stop


def _split_lines(block: bytes, separator: bytes) -> pa.Array:
    terminated_block = block if block.endswith(separator) else block + separator
    line_ends = (
        np.flatnonzero(np.frombuffer(terminated_block, np.uint8) == ord(separator)) + 1
    )
    _, offsets = pa.array(np.append(0, line_ends), pa.int32()).buffers()
    return pa.Array.from_buffers(
        pa.binary(), len(line_ends), [None, offsets, pa.py_buffer(terminated_block)]
    )
