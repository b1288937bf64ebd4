"""Encode and decode region and site names in ``<field>=<name>`` partition directories.

Hand-written paths use plain or percent-encoded names. Code that must handle arbitrary names uses
``build_partitioned_writer``: a name that is not plain ASCII is encoded as ``~`` plus its URL-safe Base64, which neither
Spark nor the locale alters. A value too long for one directory name continues in ``<field>_2=``, ``<field>_3=`` and so
on. Values are never truncated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

# The partition that Spark uses for rows whose partition value is null or empty.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
ENCODED_MARKER = "~"
# File systems limit a directory name to 255 bytes, which must also fit the field name.
MAX_PARTITION_VALUE_LENGTH = 200


def build_partitioned_writer(
    df: DataFrame, partition_fields: Sequence[str], sort_column: str | None = None
) -> DataFrameWriter:
    """Return a writer that partitions ``df`` by the encoded values of ``partition_fields``.

    With ``sort_column``, each partition is written as one file sorted by that column, which is dropped from the
    output. Without it, a partition too large for one task is written as several files.
    """
    encoded = {
        field: _encode_partition_value(F.col(field)) for field in partition_fields
    }
    max_lengths = df.agg(
        *[F.max(F.length(value)) for value in encoded.values()]
    ).first()
    partition_columns = {
        f"{field}_{segment_no}" if start else field: F.substring(
            value, start + 1, MAX_PARTITION_VALUE_LENGTH
        )
        for (field, value), length in zip(encoded.items(), max_lengths, strict=True)
        for segment_no, start in enumerate(
            range(0, length or 1, MAX_PARTITION_VALUE_LENGTH), 1
        )
    }
    encoded_df = df.withColumns(partition_columns)
    if sort_column is None:
        return encoded_df.hint("rebalance", *partition_columns).write.partitionBy(
            *partition_columns
        )
    return (
        encoded_df.repartition(*partition_columns)
        .sortWithinPartitions(*partition_columns, sort_column)
        .drop(sort_column)
        .write.partitionBy(*partition_columns)
    )


def source_path() -> Column:
    """Return the percent-decoded path of each row's source file."""
    return _percent_decode(F.col("_metadata.file_path"))


def path_field(field: str) -> Column:
    """Decode the value of the innermost ``<field>=<name>`` directory in a row's file path, including continuations."""
    path_segments = F.regexp_extract(
        "_metadata.file_path", rf".*(/{field}=[^/]*(?:/{field}_\d+=[^/]*)*)/", 1
    )
    raw_value = F.regexp_replace(
        path_segments, rf"/{field}(?:_\d+)?=(?:{HIVE_DEFAULT_PARTITION})?", ""
    )
    decoded = F.unbase64(F.translate(raw_value, f"-_{ENCODED_MARKER}", "+/")).cast(
        "string"
    )
    return (
        F.when(raw_value.startswith(ENCODED_MARKER), decoded)
        .when(raw_value.contains("%"), _percent_decode(_percent_decode(raw_value)))
        .otherwise(raw_value)
        .alias(field)
    )


def _encode_partition_value(value: Column) -> Column:
    encoded = F.concat(
        F.lit(ENCODED_MARKER),
        F.translate(F.base64(value.cast("binary")), "+/=\r\n", "-_"),
    )
    return F.when(value.rlike(r"\A[A-Za-z0-9][A-Za-z0-9_-]*\z"), value).otherwise(
        encoded
    )


def _percent_decode(text: Column) -> Column:
    # Treat plus signs, and percent signs that do not start an escape sequence, as literals.
    escaped = F.regexp_replace(
        F.replace(text, F.lit("+"), F.lit("%2B")), r"%(?!\p{XDigit}{2})", "%25"
    )
    return F.url_decode(escaped)
