"""Dashboard filters and counts for every filter combination."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episurv.operators.partitioning import repartition_by_key
from episurv.operators.ranking import position

FACETS = ("provider", "sequencer")
RECENCY_WINDOWS = (7, 30, 183, 365)


@dataclass(frozen=True)
class Selection:
    """Filters combined with AND. An unset filter matches all rows, including nulls."""

    region: str | None = None
    window_days: int | None = None
    provider: str | None = None
    sequencer: str | None = None
    zipcodes: str | Sequence[str] = ()

    @property
    def names_a_lab(self) -> bool:
        """Whether a provider or sequencer filter is set."""
        return self.provider is not None or self.sequencer is not None

    @property
    def zip_list(self) -> list[str]:
        """The selected ZIP codes, normalized to a list."""
        return (
            [self.zipcodes]
            if self.zipcodes and isinstance(self.zipcodes, str)
            else list(self.zipcodes)
        )

    def of_sequences(self) -> Column:
        """Return the filter predicate for the sequences table."""
        return self._condition(
            "zipcode",
            region=self.region,
            provider=self.provider,
            sequencer=self.sequencer,
        )

    def of_cases(self) -> Column:
        """Return the filter predicate for the cases table, which has no provider or sequencer columns."""
        return self._condition("ziptext", region=self.region)

    def _condition(self, zip_column: str, **filters: str | None) -> Column:
        conditions = [
            F.col(name) == value for name, value in filters.items() if value is not None
        ]
        if self.window_days is not None:
            conditions.append(F.col("days_past") <= self.window_days)
        if self.zipcodes:
            conditions.append(F.col(zip_column).isin(self.zip_list))
        return reduce(and_, conditions, F.lit(True))


@dataclass(frozen=True)
class Sites:
    """Exact-match filters for wastewater sites. An unset filter matches all rows."""

    region: str | None = None
    site: str | None = None

    def condition(self, site_column: str = "site") -> Column:
        """Return the filter predicate for a table with region and site columns."""
        filters = {"region": self.region, site_column: self.site}
        return reduce(
            and_,
            [
                F.col(name) == value
                for name, value in filters.items()
                if value is not None
            ],
            F.lit(True),
        )


NO_FILTER = Selection()
ALL_SITES = Sites()


def facet_counts(sequences: DataFrame, selection: Selection) -> DataFrame:
    """Count sequences per provider and sequencer facet value in each region, labelled 'value (count)'.

    Each facet is counted with every filter applied except its own, so the counts show the result of selecting
    a different value.
    """
    options = [
        F.when(
            replace(selection, **{facet: None}).of_sequences(),
            F.struct(F.lit(facet).alias("facet"), F.col(facet).alias("facet_value")),
        )
        for facet in FACETS
    ]
    return (
        sequences.select("region", F.inline(F.array(*options)))
        .filter(F.col("facet_value").isNotNull())
        .groupBy("region", "facet", "facet_value")
        .agg(F.count("*").alias("sequences"))
        .withColumn("label", F.format_string("%s (%d)", "facet_value", "sequences"))
        .withColumn("position", position(["region", "facet"], ["label"]))
    )


def filter_cube(sequences: DataFrame) -> DataFrame:
    """Count sequences and distinct lineages for every filter combination with matches; null marks an unset filter.

    The recency windows are nested, so they stay as columns until the last step to avoid multiplying rows.
    Distinct lineages are counted by grouping on lineage. Once the counts per lab and lineage are partitioned
    by region and ZIP code, the rest of the cube needs no shuffle.
    """

    def add_rollup_rows(df: DataFrame, column: str) -> DataFrame:
        return df.withColumn(
            column, F.explode(F.array_distinct(F.array(column, F.lit(None))))
        )

    filter_cols = [*FACETS, "zipcode"]
    group_cols = ["region", "lineage", *filter_cols]
    recency_filters = {
        str(days): F.col("days_past") <= days for days in RECENCY_WINDOWS
    } | {"all": F.lit(True)}
    counts = [
        F.count_if(condition).alias(recency)
        for recency, condition in recency_filters.items()
    ]
    by_zip = repartition_by_key(
        add_rollup_rows(sequences, "zipcode").groupBy(group_cols).agg(*counts),
        "region",
        "zipcode",
    )
    expanded = reduce(add_rollup_rows, FACETS, by_zip)
    per_lineage = expanded.groupBy(group_cols).agg(
        *[F.sum(recency).alias(recency) for recency in recency_filters]
    )
    totals = [
        F.struct(
            F.lit(recency).alias("recency"),
            F.sum(recency).alias("sequences"),
            F.count(F.when(F.col(recency) > 0, F.col("lineage"))).alias("lineages"),
        )
        for recency in recency_filters
    ]
    return (
        per_lineage.groupBy("region", *filter_cols)
        .agg(F.inline(F.array(*totals)))
        .filter(F.col("sequences") > 0)
        .select("region", "recency", *filter_cols, "sequences", "lineages")
    )
