"""Compute the panels of the sequencing page for a batch of filtered requests.

Requests are rows, joined to the stored data on region. The rows that match a request are then keyed as a separate
region, so each panel reuses the plan of its unfiltered table and requests are isolated from each other. Every panel
is aggregated before it is shuffled.
"""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from episurv.plans import coverage, variants
from episurv.plans.selection import FACETS, Selection
from episurv.settings import DEFAULT_SETTINGS, Settings

# A filter that is null, or an empty list, is unset.
REQUEST_SCHEMA = """
    region string, request string, window_days int, provider string, sequencer string, zipcodes array<string>"""
REQUEST_KEYS = ["region", "request"]
LAST_MONTH, LAST_YEAR = 30, 365


def create_requests_df(
    spark: SparkSession, selections: Mapping[str, Selection]
) -> DataFrame:
    """Create a DataFrame of requests from named selections."""
    rows = [
        (
            selection.region,
            name,
            selection.window_days,
            selection.provider,
            selection.sequencer,
            selection.zip_list,
        )
        for name, selection in selections.items()
    ]
    return spark.createDataFrame(rows, REQUEST_SCHEMA)


def build_default_requests(
    sequences: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the requests to precompute for every region with sequences.

    'recent' selects the last month, 'provider' the last year for the most frequent provider, and 'zip' the core lab's
    sequences from the most frequent ZIP code. Ties are broken by ascending code point order.
    """

    def get_most_frequent(column: str) -> DataFrame:
        sort_key = F.when(F.col(column).isNotNull(), F.struct(-F.col("count"), column))
        return (
            sequences.groupBy("region", column)
            .count()
            .groupBy("region")
            .agg(F.min(sort_key)[column].alias(column))
        )

    def build_request(name: str, **filter_values: Column) -> Column:
        filters = [
            filter_values.get(key, F.lit(None)).alias(key)
            for key in ("window_days", *FACETS, "zipcodes")
        ]
        return F.struct(F.lit(name).alias("request"), *filters)

    requests = F.array(
        build_request("recent", window_days=F.lit(LAST_MONTH)),
        build_request(
            "provider", window_days=F.lit(LAST_YEAR), provider=F.col("provider")
        ),
        build_request(
            "zip",
            sequencer=F.lit(settings.core_lab),
            zipcodes=F.array_compact(F.array("zipcode")),
        ),
    )
    return (
        get_most_frequent("provider")
        .join(get_most_frequent("zipcode"), "region")
        .select("region", F.inline(requests))
    )


def compute_request_panels(
    requests: DataFrame, sequences: DataFrame, cases: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Return the rows of every ``panel`` for each request, with ``label``, ``epiweek``, ``sequences`` and ``ratio``.

    The charts are 'lineage_counts', 'variant_over_time', 'weekly_sampling_fraction' and 'zip_summary'; the last is
    used to select a ZIP code, so it ignores the ZIP filter. The 'providers' and 'sequencers' menus are facet counts,
    which apply every filter except their own.
    """
    filtered_sequences = _filter_by_requests(sequences, requests, "zipcode")
    daily = coverage.seqs_per_case(
        _filter_by_requests(cases, requests, "ziptext"), filtered_sequences
    )
    by_zip = coverage.zip_coverage(
        _filter_by_requests(
            cases.filter(F.col("grain") == "zip"),
            requests,
            "ziptext",
            ignoring="zipcodes",
        ),
        _filter_by_requests(sequences, requests, "zipcode", ignoring="zipcodes"),
        ["region", "ziptext"],
    )
    week = F.col("epiweek")
    fraction = F.col("fraction")
    panels = [
        _format_panel(
            F.col("panel"), _count_by_label(sequences, requests), F.col("label")
        ),
        _format_panel(
            "variant_over_time",
            variants.variant_over_time(filtered_sequences, lookups),
            F.col("family"),
            week,
            F.col("share"),
        ),
        _format_panel(
            "weekly_sampling_fraction",
            coverage.weekly_sampling_fraction(daily),
            F.lit(""),
            week,
            fraction,
        ),
        _format_panel("zip_summary", by_zip, F.col("ziptext"), ratio=fraction),
    ]
    return reduce(DataFrame.unionByName, panels)


def _join_requests(df: DataFrame, requests: DataFrame) -> DataFrame:
    """Join each row to its region's requests as ``asked``, and replace ``region`` with a (region, request) struct."""
    joined = df.join(requests.select("region", F.struct("*").alias("asked")), "region")
    return joined.withColumn("region", F.struct("region", "asked.request"))


def _matches_request_filters(
    df: DataFrame, zip_column: str, ignoring: str | None = None
) -> Column:
    """Build a predicate that checks whether a row from ``_join_requests`` matches its request's filters."""
    request = F.col("asked")
    predicates = {
        "window_days": F.col("days_past") <= request["window_days"],
        "zipcodes": (F.size(request["zipcodes"]) == 0)
        | F.array_contains(request["zipcodes"], F.col(zip_column)),
        **{
            facet: F.col(facet) == request[facet]
            for facet in FACETS
            if facet in df.columns
        },
    }
    conditions = [
        request[name].isNull() | predicate
        for name, predicate in predicates.items()
        if name != ignoring
    ]
    return reduce(and_, conditions)


def _filter_by_requests(
    df: DataFrame, requests: DataFrame, zip_column: str, ignoring: str | None = None
) -> DataFrame:
    """Return each row once per request whose filters it matches."""
    return _join_requests(df, requests).filter(
        _matches_request_filters(df, zip_column, ignoring)
    )


def _count_by_label(sequences: DataFrame, requests: DataFrame) -> DataFrame:
    """Count ``sequences`` per ``label`` for the lineage chart and each menu in a single pass."""

    def build_entry(panel: str, column: str) -> Column:
        label = F.when(
            _matches_request_filters(sequences, "zipcode", ignoring=column),
            F.col(column),
        )
        return F.struct(F.lit(panel).alias("panel"), label.alias("label"))

    entries = F.array(
        build_entry("lineage_counts", "lineage"),
        *[build_entry(f"{facet}s", facet) for facet in FACETS],
    )
    labeled = (
        _join_requests(sequences, requests)
        .select("region", F.inline(entries))
        .dropna(subset="label")
    )
    return labeled.groupBy("region", "panel", "label").agg(
        F.count("*").alias("sequences")
    )


def _format_panel(
    name: Column | str,
    df: DataFrame,
    label: Column,
    epiweek: Column | None = None,
    ratio: Column | None = None,
) -> DataFrame:
    return df.withColumnRenamed("new_sequences", "sequences").select(
        "region.*",
        F.lit(name).alias("panel"),
        label.alias("label"),
        F.lit(epiweek).cast("date").alias("epiweek"),
        "sequences",
        F.lit(ratio).cast("double").alias("ratio"),
    )
