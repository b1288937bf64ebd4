"""Sample a data mix with target source weights using hash-threshold histograms and only DataFrame operations.

Each document gets a deterministic sampling hash (the ``draw`` column) from its id. A source is repeated for as many
full epochs as fit in its target size, and documents whose hash is below a threshold get one extra copy. The threshold
comes from a histogram of sizes by source and hash prefix; only the boundary bucket, where the budget is exhausted, is
refined using the next hash bits. Documents are never sorted and histograms are partially aggregated before the
shuffle, so skewed sources are safe; only the table with one row per source passes through a single task. All budgets
use the same hashes, so their mixes are nested: a smaller mix is a subset of every larger one.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from episurv.operators.joins import broadcast_if_small
from episurv.workspace import materialize

SAMPLE_HASH_BITS = 60
BUCKET_BITS = 12
PLAN_COLUMNS = ("source", "budget", "source_size", "target", "epochs", "threshold")


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the distinct sources, ordered by code point with nulls last."""
    source_idx = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    weight = F.lit([float(value) for value in cycle])[source_idx % len(cycle)]
    return docs.select("source").distinct().withColumn("weight", weight)


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Compute the sampling plan, with one row of ``PLAN_COLUMNS`` per source and budget.

    ``sizes`` has ``doc_id``, ``source`` and ``size`` and is scanned once per refinement pass, so materialize it first.
    ``weights`` has ``source`` and ``weight``. A budget is a multiple of the corpus size, allocated by weight. Each
    target is capped at ``max_epochs`` times the source size, and the excess is redistributed to the other sources by
    weight. The sampled size is within half a document of the target.

    A null source is treated as a regular source. Sources without a positive weight are not sampled, and multiple
    weights for one source are summed. A null size counts as 0. Rows with the same id, including a null id, have the
    same hash and are sampled together. Empty input produces an empty plan.
    """
    hashed = sizes.select(
        "source",
        _sample_hash(F.col("doc_id"), seed).alias("draw"),
        F.ifnull("size", F.lit(0)).alias("size"),
    )
    shift = SAMPLE_HASH_BITS - BUCKET_BITS
    histogram = materialize(_build_histogram(hashed, ["source"], shift))
    targets = _compute_targets(histogram, weights, budgets, max_epochs)
    boundaries = materialize(
        _find_boundary_buckets(_join_on_source(histogram, targets), shift)
    )
    resolved = []
    while shift > 0 and not (unresolved := boundaries.filter("crowded")).isEmpty():
        resolved.append(boundaries.filter("NOT crowded"))
        buckets_to_refine = broadcast_if_small(unresolved.drop("threshold", "crowded"))
        boundary_docs = _join_on_source(hashed, buckets_to_refine).filter(
            F.shiftright("draw", shift) == F.col("bucket")
        )
        shift -= BUCKET_BITS
        boundaries = materialize(
            _find_boundary_buckets(
                _build_histogram(boundary_docs, targets.columns, shift), shift
            )
        )
    return reduce(DataFrame.unionByName, [*resolved, boundaries]).select(*PLAN_COLUMNS)


def assign_copies(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Compute the number of ``copies`` to sample per document and budget. ``seed`` must match the plan's seed.

    The full input row is returned in the ``document`` struct, alongside the plan columns.
    """
    hashed = docs.select(
        F.struct("*").alias("document"),
        "source",
        _sample_hash(F.col("doc_id"), seed).alias("draw"),
    )
    copies = F.col("epochs") + (F.col("draw") < F.col("threshold")).cast("int")
    return _join_on_source(hashed, broadcast_if_small(plan)).select(
        "document", *PLAN_COLUMNS, copies.alias("copies")
    )


def sample_mix(
    docs: DataFrame, plan: DataFrame, budget: float = 1.0, seed: int = 0
) -> DataFrame:
    """Return the mix for one budget of a plan, repeating each row of ``docs`` by its number of copies."""
    assigned = assign_copies(docs, plan.filter(F.col("budget") == budget), seed)
    return assigned.select(
        F.inline(F.array_repeat("document", F.col("copies").cast("int")))
    )


def _sample_hash(doc_id: Column, seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 64 - SAMPLE_HASH_BITS)


def _join_on_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    renamed = right.withColumnRenamed("source", "_source")
    return left.join(renamed, F.col("source").eqNullSafe(F.col("_source")), how).drop(
        "_source"
    )


def _build_histogram(hashed: DataFrame, keys: Sequence[str], shift: int) -> DataFrame:
    """Compute each hash bucket's total size (``mass``) and whether it has multiple distinct hashes (``crowded``)."""
    return hashed.groupBy(*keys, F.shiftright("draw", shift).alias("bucket")).agg(
        F.sum("size").alias("mass"), (F.min("draw") < F.max("draw")).alias("crowded")
    )


def _compute_targets(
    histogram: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float],
    max_epochs: float,
) -> DataFrame:
    """Compute the ``target`` size, full ``epochs`` and remaining size (``wanted``) per source and budget.

    Uses water-filling: sources reach their cap in ascending order of cap / weight. Assuming that a prefix of them is
    capped gives a level (size per unit of weight) for the rest. That level is never too high and is exact for one
    prefix, so the maximum is used.
    """
    source_weights = (
        weights.filter(F.col("weight") > 0)
        .groupBy("source")
        .agg(F.sum("weight").alias("weight"))
    )
    source_sizes = histogram.groupBy("source").agg(F.sum("mass").alias("source_size"))
    sources = _join_on_source(source_sizes, source_weights, "left").withColumn(
        "budget", F.explode(F.lit(sorted({float(budget) for budget in budgets})))
    )
    size = F.col("source_size")
    weight = F.ifnull("weight", F.lit(0.0))
    cap = F.when(weight > 0, size * float(max_epochs)).otherwise(0.0)
    budget_window = Window.partitionBy("budget")
    running_window = budget_window.orderBy(
        F.try_divide(cap, weight), "source"
    ).rowsBetween(Window.unboundedPreceding, 0)
    remaining_size = F.col("budget") * F.sum(size).over(budget_window) - (
        F.sum(cap).over(running_window) - cap
    )
    remaining_weight = F.sum(weight).over(budget_window) - (
        F.sum(weight).over(running_window) - weight
    )
    levels = sources.withColumn("level", F.try_divide(remaining_size, remaining_weight))
    targets = levels.withColumn(
        "target", F.least(cap, weight * F.max("level").over(budget_window))
    )
    epochs = F.ifnull(F.floor(F.try_divide("target", size)), F.lit(0))
    remainder = F.col("target") - epochs * size
    return targets.select(
        "source",
        "budget",
        "source_size",
        "target",
        epochs.alias("epochs"),
        remainder.alias("wanted"),
    )


def _find_boundary_buckets(histogram: DataFrame, shift: int) -> DataFrame:
    """Find the bucket where the cumulative size reaches ``wanted``, per source and budget.

    The ``threshold`` is whichever edge of that bucket gives a size closer to ``wanted``.
    """
    bucket_window = Window.partitionBy("source", "budget").orderBy("bucket")
    remainder = F.col("wanted")
    bucket_size = F.col("mass")
    with_remainder = histogram.withColumns(
        {
            "wanted": remainder
            - (F.sum(bucket_size).over(bucket_window) - bucket_size),
            "is_first": F.lag("bucket").over(bucket_window).isNull(),
            "is_last": F.lead("bucket").over(bucket_window).isNull(),
        }
    )
    boundaries = with_remainder.filter(
        ((remainder > 0) | F.col("is_first"))
        & ((remainder <= bucket_size) | F.col("is_last"))
    )
    threshold = F.shiftleft(
        F.col("bucket") + (2 * remainder > bucket_size).cast("long"), shift
    )
    return boundaries.withColumn("threshold", threshold).drop(
        "mass", "is_first", "is_last"
    )
