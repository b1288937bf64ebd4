"""Live tables of wastewater results."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episurv.plans import prevalence, wastewater
from episurv.sources.store import TableSpec
from episurv.streaming.live_table import LiveTable


class LiveWastewaterLoad(LiveTable):
    """Raw and smoothed viral load per site. A new assay updates every smoothed value whose window it affects."""

    table = TableSpec(
        "wastewater_load",
        "region string, site string, sample_date date, gene_copies double, gene_copies_rolling double",
        ("region", "site", "sample_date"),
        lookup_keys=2,
    )

    def updates(self) -> DataFrame:
        return wastewater.daily_load(self._stream("wastewater_assays"))

    def upserts(self, batch_df: DataFrame) -> Mapping[TableSpec, DataFrame]:
        return self._restate_series(
            batch_df, wastewater.SITE_SAMPLE_SERIES, wastewater.smooth_load
        )


class LiveLineageSightings(LiveTable):
    """First detection date and site, last detection date and distinct site count per region and lineage.

    Streaming aggregations do not support distinct counts, and a set of sites in the state would grow with the region.
    Instead, detections are deduplicated per site, flagged and unioned back in, and the flagged rows are counted.
    """

    table = TableSpec(
        "lineage_sightings",
        "region string, lineage string, first_date date, first_site string, last_date date, sites bigint",
        ("region", "lineage"),
    )

    def updates(self) -> DataFrame:
        detections_df = prevalence.extract_valid_cells(
            self._stream("wastewater_lineages")
        ).filter(F.col("pct") > 0)
        new_sites_df = detections_df.dropDuplicates(
            ["region", "lineage", "site"]
        ).withColumn("new_site", F.lit(True))
        first_detection = F.min(F.struct("sample_date", "site"))
        return (
            new_sites_df.unionByName(detections_df, allowMissingColumns=True)
            .groupBy("region", "lineage")
            .agg(
                first_detection["sample_date"].alias("first_date"),
                first_detection["site"].alias("first_site"),
                F.max("sample_date").alias("last_date"),
                F.count("new_site").alias("sites"),
            )
        )
