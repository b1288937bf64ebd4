"""Point-in-time weekly variant counts, as of every past Sunday.

Counts are derived from deltas rather than recomputed per Sunday. A sample's state changes only in weeks when a
record or call for it arrives, so each state contributes +1 on the Sunday it takes effect and -1 on the Sunday it ends.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episurv.functions.dates import epiweek_start
from episurv.operators.timeseries import DAYS_PER_WEEK, SeriesSpec, running_total
from episurv.plans.lineages import filter_known_lineage
from episurv.plans.lookups import OTHER, VARIANTS_OF_CONCERN, with_lookup
from episurv.plans.sequences import build_sample_state_history, screen_sample_state
from episurv.settings import DEFAULT_SETTINGS, Settings

COUNT_REVISION_SERIES = SeriesSpec(("region", "epiweek", "family"), "as_of")


def build_count_revisions(
    metadata: DataFrame,
    calls: DataFrame,
    sample_lists: DataFrame,
    lookups: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return a row with the ``delta`` for each Sunday ``as_of`` when ``sequences`` changed, per region, week and family.

    Each Sunday reflects the rows received before that day. Sample lists and lookups use their current values.
    """
    next_sunday = F.date_add(
        epiweek_start(F.col("received_at").cast("date")), DAYS_PER_WEEK
    )
    screened = screen_sample_state(
        build_sample_state_history(metadata, calls, next_sunday, settings),
        sample_lists,
        settings,
    )
    valid_states = filter_known_lineage(screened.filter("is_sequence"))
    signs = {"as_of": 1, "until": -1}
    change_events = [
        F.struct(F.col(date_col).alias("as_of"), F.lit(sign).alias("delta"))
        for date_col, sign in signs.items()
    ]
    deltas = (
        with_lookup(valid_states, lookups, VARIANTS_OF_CONCERN, "lineage", "family")
        .select(
            "region",
            "epiweek",
            F.coalesce("family", F.lit(OTHER)).alias("family"),
            F.inline(F.array(*change_events)),
        )
        .dropna(subset="as_of")
        .groupBy(*COUNT_REVISION_SERIES.row_key)
        .agg(F.sum("delta").alias("delta"))
        .filter(F.col("delta") != 0)
    )
    total = running_total(F.col("delta"), COUNT_REVISION_SERIES)
    return deltas.select(
        *COUNT_REVISION_SERIES.row_key, total.alias("sequences"), "delta"
    )


def counts_as_of(revisions: DataFrame, as_of: date) -> DataFrame:
    """Return the positive counts from ``build_count_revisions`` as of the last Sunday on or before ``as_of``."""
    grouped = revisions.filter(F.col("as_of") <= as_of).groupBy(
        *COUNT_REVISION_SERIES.keys
    )
    return grouped.agg(F.sum("delta").alias("sequences")).filter(F.col("sequences") > 0)
