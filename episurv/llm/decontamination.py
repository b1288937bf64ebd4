"""Find short benchmark items inside long documents by size-partitioned MinHash containment search.

The containment of an item in a document is the fraction of the item's distinct word shingles that also occur in the
document. Jaccard similarity is not a substitute, since it approaches zero as the document grows. The steps are:

1. Items are partitioned by size, in powers of two. Each item's sketch is its smallest shingle hashes (bottom-k
   MinHash), where k is derived from the upper size bound of its partition.
2. Each partition has a maximum sketch hash. A document's MinHash sketch for that partition is all of its hashes up
   to that maximum, so it grows with the document and covers every part of it. These hashes are prefiltered with a
   Bloom filter of all item sketches before the join.
3. A contained item can miss only a bounded number of shingles, so the rest of its sketch must match. Pairs with
   fewer hits are pruned, with no false negatives.
4. The remaining candidate pairs are verified against the actual shingles.

If the benchmark is too large to broadcast, document shingles are prefiltered with a Bloom filter to reduce the shuffle.
Only DataFrame operations are used. Words are lowercased runs of letters, marks and digits.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from episurv.llm.screening import build_bloom_predicate, join_rare_keys
from episurv.operators.joins import broadcast_if_small
from episurv.workspace import materialize

log = logging.getLogger("episurv")

# Sketch hashes beyond the number a contained item may miss, so that one chance hit does not produce a candidate.
EXTRA_SKETCH_HASHES = 2
# Shingles that occur in more items than this are boilerplate, such as a prompt, and are ranked last for sketches.
COMMON_SHINGLE_ITEMS = 8
# Shorter items, such as the answer 'The', match by chance and are not evidence of contamination.
MIN_ITEM_WORDS = 5


def find_contained_items(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Return every (``doc_id``, ``item_id``) pair whose exact ``containment`` is at least ``threshold``.

    ``item_words`` is the item's length in words, excluding words that only repeat a shingle.

    An item with fewer than ``shingle_words`` words is a single shingle and must match in full. Null, empty and
    wordless texts match nothing. In either table, rows with the same id (including null) are treated as one text with
    the union of their shingles, so duplicate rows have no effect. An empty table produces an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    shingles = materialize(_item_shingles(benchmark, shingle_words))
    sketches = materialize(_item_sketches(shingles, threshold))
    # One row per shingle width and power-of-two size bound.
    partitions = (
        sketches.groupBy("width", "size_bound")
        .agg(F.max("hash").alias("ceiling"))
        .collect()
    )
    widths = sorted({row.width for row in partitions}) or [shingle_words]
    # A document's sketches are nested, so the one with the highest hash cutoff covers every partition.
    max_hash = max((row.ceiling for row in partitions), default=0)

    texts = docs.select(F.struct("doc_id").alias("doc"), "text")
    hashes = _document_hashes(texts, widths).filter(
        (F.col("hash") <= max_hash) & build_bloom_predicate(sketches, "hash")
    )
    hits = join_rare_keys(
        hashes, sketches.select("hash", "item", "hits_needed"), "hash"
    )
    hit_counts = hits.groupBy("doc", "item", "hits_needed").count()
    candidates = materialize(
        hit_counts.filter(F.col("count") >= F.col("hits_needed")).select("doc", "item")
    )
    return _verify_candidates(texts, candidates, shingles, widths, threshold)


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    min_item_words: int = MIN_ITEM_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the maximum ``containment`` (or 0) per row of ``docs``.

    Items shorter than ``min_item_words`` are counted only in ``n_short_items``. Null, empty and duplicate rows are
    handled as in ``find_contained_items``.
    """
    matches = find_contained_items(docs, benchmark, shingle_words, threshold)
    is_long_enough = _meets_min_words(min_item_words)
    metrics = {
        "n_items": F.count_if(is_long_enough),
        "containment": F.max(F.when(is_long_enough, F.col("containment"))),
        "n_short_items": F.count_if(~is_long_enough),
    }
    doc_metrics = matches.groupBy(F.col("doc_id").alias("found_in")).agg(
        *[metrics[name].alias(name) for name in metrics]
    )
    flagged = docs.select("doc_id").join(
        doc_metrics, F.col("doc_id").eqNullSafe(F.col("found_in")), "left"
    )
    return flagged.fillna(0, [*metrics]).select(
        "doc_id", (F.col("n_items") > 0).alias("contaminated"), *metrics
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    min_item_words: int = MIN_ITEM_WORDS,
) -> DataFrame:
    """Drop the rows of ``docs`` that contain an item of at least ``min_item_words`` words, keeping all columns.

    Logs the item that removes the most documents, and warns about the most frequent item that was too short to count.
    """
    matches = materialize(
        find_contained_items(docs, benchmark, shingle_words, threshold)
    )
    top_items = (
        count_hits_per_item(matches)
        .groupBy(_meets_min_words(min_item_words))
        .agg(F.max(F.struct("documents", "item_id")))
    )
    for is_long_enough, (doc_count, item_id) in top_items.collect():
        level, outcome = (
            (logging.INFO, "which go")
            if is_long_enough
            else (logging.WARNING, "but is too short to remove any")
        )
        log.log(
            level,
            "benchmark item %s is in %d documents, %s",
            item_id,
            doc_count,
            outcome,
        )
    contaminated = (
        matches.filter(_meets_min_words(min_item_words)).select("doc_id").distinct()
    )
    return docs.join(
        broadcast_if_small(contaminated),
        docs["doc_id"].eqNullSafe(contaminated["doc_id"]),
        "left_anti",
    )


def count_hits_per_item(matches: DataFrame) -> DataFrame:
    """Count the ``documents`` per ``item_id`` and ``item_words`` in the output of ``find_contained_items``."""
    return matches.groupBy("item_id", "item_words").agg(F.count("*").alias("documents"))


def _meets_min_words(min_item_words: int) -> Column:
    return F.col("item_words") >= min_item_words


def _tokenize(text: str) -> Column:
    return F.regexp_extract_all(
        F.lower(F.ifnull(text, F.lit(""))), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def _join_words(*words: Column) -> Column:
    return F.concat_ws(" ", *words)


def _shingles(words: Column, width: int, shingle_fn: Callable[..., Column]) -> Column:
    """Apply ``shingle_fn`` to every sliding window of ``width`` consecutive words."""
    start_words = F.slice(words, 1, F.greatest(F.size(words) - width + 1, F.lit(0)))
    return F.transform(
        start_words,
        lambda word, pos: shingle_fn(
            word, *[words[pos + offset] for offset in range(1, width)]
        ),
    )


def _document_hashes(texts: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return the ``hash`` of every shingle. Hashes are streamed through generated code, never all held in memory.

    A shingle repeated within a document counts as multiple hits, which can only add candidates.
    """
    exploded = texts.select("doc", _tokenize("text").alias("words")).select(
        "*", F.posexplode_outer("words")
    )
    window_words = [
        F.get("words", F.col("pos") + offset) for offset in range(max(widths))
    ]
    return exploded.select(
        "doc",
        F.explode(
            F.array([F.xxhash64(*window_words[:width]) for width in widths])
        ).alias("hash"),
    )


def _document_shingles(texts: DataFrame, widths: Sequence[int]) -> DataFrame:
    tokenized = texts.select("doc", _tokenize("text").alias("words"))
    shingles = F.concat(
        *[_shingles(F.col("words"), width, _join_words) for width in widths]
    )
    return tokenized.select(
        "doc", F.explode(F.array_distinct(shingles)).alias("shingle")
    )


def _item_shingles(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return each item's distinct shingles with their ``hash``, their ``width`` in words, and the item's ``size``."""

    def build_shingle_struct(*words: Column) -> Column:
        hash_col = F.xxhash64(*words).alias("hash")
        return F.struct(
            _join_words(*words).alias("shingle"),
            hash_col,
            F.lit(len(words)).alias("width"),
        )

    words = F.col("words")
    shingles_by_width = [
        F.when(F.size(words) >= n, _shingles(words, n, build_shingle_struct))
        for n in range(shingle_words, 0, -1)
    ]
    tokenized = benchmark.select(
        F.struct("item_id").alias("item"), _tokenize("text").alias("words")
    )
    shingles = tokenized.select(
        "item", F.inline(F.coalesce(*shingles_by_width))
    ).distinct()
    return shingles.withColumn("size", F.count("*").over(Window.partitionBy("item")))


def _max_missing_shingles(size: Column, threshold: float) -> Column:
    """Return the maximum number of shingles an item can miss and still count as contained."""
    return size - F.ceil(size * F.lit(threshold).cast("decimal(10, 9)"))


def _item_sketches(shingles: DataFrame, threshold: float) -> DataFrame:
    """Return each item's sketch hashes, its partition's ``size_bound`` and the ``hits_needed`` to be a candidate."""
    common_hashes = (
        shingles.groupBy("hash").count().filter(F.col("count") > COMMON_SHINGLE_ITEMS)
    )
    rank_window = Window.partitionBy("item").orderBy(
        F.col("count").asc_nulls_first(), "hash"
    )
    ranked = shingles.join(common_hashes, "hash", "left").withColumns(
        {
            "rank": F.row_number().over(rank_window),
            "size_bound": F.pow(F.lit(2), F.ceil(F.log2("size"))).cast("long"),
        }
    )
    sketch_length = F.least(
        "size",
        _max_missing_shingles(F.col("size_bound"), threshold) + EXTRA_SKETCH_HASHES,
    )
    hits_needed = (
        (sketch_length - _max_missing_shingles(F.col("size"), threshold))
        .cast("long")
        .alias("hits_needed")
    )
    return ranked.filter(F.col("rank") <= sketch_length).select(
        "hash", "item", "width", "size_bound", hits_needed
    )


def _verify_candidates(
    texts: DataFrame,
    candidates: DataFrame,
    shingles: DataFrame,
    widths: Sequence[int],
    threshold: float,
) -> DataFrame:
    """Filter candidate pairs by exact shingle overlap. Each document is read once for all of its candidate items."""
    candidate_docs = texts.join(
        broadcast_if_small(candidates.select("doc")), "doc", "left_semi"
    )
    doc_shingles = _document_shingles(candidate_docs, widths)
    matched_shingles = join_rare_keys(
        doc_shingles, shingles.select("shingle"), "shingle", semi=True
    )
    shared_shingles = candidates.join(shingles, "item").join(
        matched_shingles, ["doc", "shingle"], "left_semi"
    )
    size, count = F.col("size"), F.col("count")
    pairs = shared_shingles.groupBy("doc", "item", "size").agg(
        F.count("*").alias("count"), F.max("width").alias("width")
    )
    metrics = [
        (count / size).alias("containment"),
        (size + F.col("width") - 1).alias("item_words"),
    ]
    return pairs.filter(size - count <= _max_missing_shingles(size, threshold)).select(
        "doc.doc_id", "item.item_id", *metrics
    )
