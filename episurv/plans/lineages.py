"""Lineage counts, shares and hierarchy of the sequenced samples.

Lineages are matched exactly against the variant lists; only the roll-up follows ancestry. All rankings and windows
run on aggregated counts, so a region has one row per lineage or week regardless of its number of samples.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episurv.functions.dates import month_start
from episurv.functions.numeric import coalesce_zero
from episurv.operators.ranking import position
from episurv.operators.reshape import collect_map
from episurv.plans.lookups import VARIANTS_OF_CONCERN, VARIANTS_OF_INTEREST, with_lookup

CATALOG_SECTIONS = ("voc", "voi", "other")
# HyperLogLog sketches with 2**14 buckets have a standard error of 0.8%.
HLL_PRECISION = 14


def filter_known_lineage(sequences: DataFrame) -> DataFrame:
    """Return the sequences that have a lineage call."""
    return sequences.filter(F.col("lineage").isNotNull())


def _classified_counts(sequences: DataFrame, lookups: DataFrame) -> DataFrame:
    counts = (
        filter_known_lineage(sequences)
        .groupBy("region", "lineage")
        .agg(F.count("*").alias("sequences"))
    )
    counts = with_lookup(counts, lookups, VARIANTS_OF_CONCERN, "lineage", "voc")
    return with_lookup(counts, lookups, VARIANTS_OF_INTEREST, "lineage", "voi")


def lineage_counts(sequences: DataFrame, lookups: DataFrame) -> DataFrame:
    """Rank each region's lineages by frequency and classify them as 'voi', 'voc' or 'other', in that precedence."""
    lineage_class = (
        F.when(F.col("voi").isNotNull(), "voi")
        .when(F.col("voc").isNotNull(), "voc")
        .otherwise("other")
    )
    rank = position(["region"], [F.desc("sequences"), "lineage"])
    return _classified_counts(sequences, lookups).select(
        "region",
        "lineage",
        "sequences",
        lineage_class.alias("lineage_class"),
        rank.alias("position"),
    )


def lineage_catalog(sequences: DataFrame, lookups: DataFrame) -> DataFrame:
    """Build each region's lineage menu: VOCs, then VOIs, then all others. A lineage may appear in two sections."""
    is_voc = F.col("voc").isNotNull()
    is_voi = F.col("voi").isNotNull()
    sections = F.array(
        *map(F.when, (is_voc, is_voi, ~is_voc & ~is_voi), CATALOG_SECTIONS)
    )
    return (
        _classified_counts(sequences, lookups)
        .select(
            "region",
            "lineage",
            F.posexplode(sections).alias("section_order", "section"),
        )
        .filter(F.col("section").isNotNull())
        .withColumn("position", position(["region"], ["section_order", "lineage"]))
        .select("region", "section", "lineage", "position")
    )


def _self_and_ancestors(lineage: Column) -> Column:
    """Return an array of the lineage followed by its non-empty dot-delimited prefixes, longest first."""
    depths = F.sequence(F.size(F.split(lineage, r"\.")) - 1, F.lit(0))
    prefixes = F.transform(
        depths,
        lambda depth: F.call_function("substring_index", lineage, F.lit("."), depth),
    )
    return F.array_prepend(F.array_remove(prefixes, ""), lineage)


def rollup_lineage_tree(sequences: DataFrame, lookups: DataFrame) -> DataFrame:
    """Build each region's lineage tree, with sequence counts for every node and for its whole clade.

    ``listed_as`` is the nearest variant of concern among a lineage and its ancestors. ``needs_listing`` flags sequenced
    lineages that descend from one but are not listed themselves: the charts match exactly and count them as 'Other'.
    """
    counts = filter_known_lineage(sequences).groupBy("region", "lineage")
    counts = counts.agg(
        F.count("*").alias("count"), F.min("collection_date").alias("day")
    )
    ancestry = F.posexplode(_self_and_ancestors(F.col("lineage"))).alias(
        "steps", "node"
    )
    clades = (
        counts.select("*", ancestry)
        .groupBy("region", F.col("node").alias("lineage"))
        .agg(
            F.sum(F.when(F.col("steps") == 0, F.col("count")).otherwise(0)).alias(
                "sequences"
            ),
            F.sum("count").alias("clade_sequences"),
            F.min("day").alias("first_date"),
        )
    )
    ancestors = with_lookup(
        clades.select("*", ancestry), lookups, VARIANTS_OF_CONCERN, "node", "family"
    )
    voc_match = F.when(
        F.col("family").isNotNull(),
        F.struct("steps", F.col("node").alias("listed_as"), "family"),
    )
    nodes = ancestors.groupBy(clades.columns).agg(
        F.max(F.when(F.col("steps") == 1, F.col("node"))).alias("parent"),
        F.min(voc_match).alias("listed"),
    )
    needs_listing = (F.col("sequences") > 0) & (
        coalesce_zero(F.col("listed.steps")) > 0
    )
    tree_columns = [
        "region",
        "lineage",
        "parent",
        "sequences",
        "clade_sequences",
        "first_date",
    ]
    return nodes.select(
        *tree_columns,
        "listed.listed_as",
        "listed.family",
        needs_listing.alias("needs_listing"),
    )


def lineage_over_time(sequences: DataFrame, lineage: str | None) -> DataFrame:
    """Return the weekly count and share of ``lineage`` versus all others. If it is None, ``rest_count`` is the total."""
    is_focus = F.col("lineage").eqNullSafe(lineage)
    weekly = (
        filter_known_lineage(sequences)
        .groupBy("region", "epiweek")
        .agg(
            F.count_if(is_focus).alias("focus_count"),
            F.count_if(~is_focus).alias("rest_count"),
        )
    )
    focus = F.col("focus_count")
    rest = F.col("rest_count")
    return weekly.withColumns(
        {"focus_share": focus / (focus + rest), "rest_share": rest / (focus + rest)}
    )


def lineage_week_matrix(sequences: DataFrame) -> DataFrame:
    """Return the count and share of every lineage in every week with sequences, across regions and including zeros.

    Missing weeks are filled from a collected array of weekly totals, whose size is bounded by the number of weeks.
    """
    counts = (
        filter_known_lineage(sequences)
        .groupBy("epiweek", "lineage")
        .agg(F.count("*").alias("sequences"))
    )
    totals = counts.groupBy("epiweek").agg(F.sum("sequences").alias("week_total"))
    weeks = totals.agg(F.collect_list(F.struct("epiweek", "week_total"))).scalar()
    lineages = counts.groupBy("lineage").agg(
        collect_map("epiweek", "sequences").alias("by_week")
    )
    count = coalesce_zero(F.col("by_week")[F.col("epiweek")])
    return (
        lineages.withColumn("weeks", weeks)
        .select("lineage", "by_week", F.inline_outer("weeks"))
        .select(
            "epiweek",
            "lineage",
            count.alias("sequences"),
            (count / F.col("week_total")).alias("share"),
        )
    )


def lineage_diversity(sequences: DataFrame) -> DataFrame:
    """Return approximate distinct counts of lineages and ZIP codes per region and month, and for their roll-ups.

    HyperLogLog sketches are built once per region and month, then merged for the roll-ups.
    """
    measures = {"lineages": "lineage", "zips": "zipcode"}
    # Hash the values first because the sketch would skip empty strings.
    sketches = [
        F.hll_sketch_agg(
            F.when(F.col(column).isNotNull(), F.xxhash64(column)), HLL_PRECISION
        ).alias(name)
        for name, column in measures.items()
    ]
    by_month = sequences.groupBy(
        "region", month_start(F.col("collection_date")).alias("month_start")
    )
    grains = F.array(*map(F.lit, ["region_month", "region", "month", "all"]))
    return (
        by_month.agg(F.count("*").alias("sequences"), *sketches)
        .cube("region", "month_start")
        .agg(
            F.get(grains, F.grouping_id().cast("int")).alias("grain"),
            F.sum("sequences").alias("sequences"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in measures
            ],
        )
        .select("grain", "region", "month_start", "sequences", *measures)
    )


def dominant_lineages(sequences: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Return the lineages that make up at least ``min_share`` of a month's sequences, across all regions.

    Each task shuffles one fixed-size frequent-items sketch per month. Counts may be overestimated by less than
    0.1% of the month's total.
    """
    month = month_start(F.col("collection_date")).alias("month_start")
    frequent_items = F.expr(
        f"approx_top_k(lineage, {int(1 / min_share) + 1}, 10000)"
    ).alias("frequent")
    monthly = (
        filter_known_lineage(sequences)
        .groupBy(month)
        .agg(F.count("*").alias("month_total"), frequent_items)
    )
    candidates = monthly.select(
        "month_start", "month_total", F.inline("frequent").alias("lineage", "sequences")
    )
    dominant = candidates.filter(F.col("sequences") >= min_share * F.col("month_total"))
    return dominant.select("month_start", "lineage", "month_total", "sequences")
