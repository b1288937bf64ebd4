"""Size-limited, class-balanced sampling of labelled texts for training classifiers."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episurv.workspace import temporary_table

MAX_CLASSES = 1024


class SampleLimit(NamedTuple):
    """The maximum row count and total text size in bytes of a sample."""

    rows: int
    bytes: int


class Sample(NamedTuple):
    """Untruncated ``texts``, their ``labels`` as indices into the sorted ``classes``, and the true class ``priors``."""

    texts: pa.Array
    labels: np.ndarray
    classes: list
    priors: np.ndarray

    @property
    def class_weights(self) -> np.ndarray:
        """The ratio of each class's frequency among all labelled rows to its frequency in the sample."""
        return (
            self.priors
            * len(self.labels)
            / np.bincount(self.labels, minlength=len(self.classes))
        )


def draw_balanced_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, sample_limit: SampleLimit
) -> Sample:
    """Sample texts by a hash of ``doc_id``, balancing the classes where they have enough rows.

    The sample is deterministic and independent of input partitioning. Rows with a null id, label or text are
    skipped, as is any text larger than one eighth of the byte limit. Duplicate rows count once. Raises
    ``ValueError`` if ``label_col`` has more than ``MAX_CLASSES`` distinct values.
    """
    valid_labels = labels.select("doc_id", F.col(label_col).alias("label")).dropna()
    class_counts = dict(valid_labels.groupBy("label").count().take(MAX_CLASSES + 1))
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(
            f"{label_col} has over {MAX_CLASSES} values and cannot be a class label"
        )
    class_size = F.coalesce(
        *[
            F.when(F.col("label") == value, count)
            for value, count in class_counts.items()
        ],
        F.lit(0),
    )
    # The row's expected rank in a random permutation of its class.
    expected_rank = (
        F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53) * class_size
    )
    candidates = (
        valid_labels.withColumn("draw", expected_rank)
        .filter(F.col("draw") < sample_limit.rows)
        .distinct()
    )
    sampled_labels = candidates.orderBy("draw", "doc_id", "label").limit(
        sample_limit.rows
    )
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    sized_docs = sampled_docs.select(
        "draw", "label", F.make_valid_utf8("text").alias("text")
    ).withColumn("bytes", F.octet_length("text"))
    with temporary_table(docs.sparkSession, sized_docs) as staged_df:
        eligible_df = staged_df.filter(F.col("bytes") <= sample_limit.bytes // 8)
        sizes = (
            eligible_df.groupBy("draw")
            .agg(F.sum("bytes").alias("bytes"))
            .toArrow()
            .sort_by("draw")
        )
        ranks_within_limit = sizes["draw"].to_numpy()[
            np.cumsum(sizes["bytes"].to_numpy()) <= sample_limit.bytes
        ]
        sample_table = (
            eligible_df.filter(
                F.col("draw") <= float(ranks_within_limit.max(initial=-1))
            )
            .distinct()
            .toArrow()
        )
    sample_table = sample_table.sort_by(
        [(name, "ascending") for name in ("draw", "label", "text")]
    )
    classes, label_indices = np.unique(
        sample_table["label"].to_numpy(), return_inverse=True
    )
    totals = np.array([class_counts[value] for value in classes], float)
    return Sample(
        sample_table["text"].combine_chunks(),
        label_indices,
        classes.tolist(),
        totals / max(totals.sum(), 1),
    )
