"""Build the curated sequences table from raw sample metadata and lineage calls.

Both inputs are deduplicated to the latest row per sample key before the join. The join is therefore one-to-one,
reuses the partitioning from deduplication, and is not skewed by a control sample that recurs in every run.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episurv.functions.dates import epiweek_start, parse_year_first
from episurv.functions.text import (
    is_one_of,
    last_matching_rule,
    extract_region,
    normalize_zip,
    sample_key,
    trim_whitespace,
)
from episurv.operators.joins import join_lookup_table
from episurv.operators.latest import get_latest_rows
from episurv.operators.timeseries import SeriesSpec
from episurv.plans.lookups import LAB_ALIASES, PROVIDER_ALIASES, with_lookup
from episurv.settings import DEFAULT_SETTINGS, Settings

VERDICT_ACCEPTED = "ok"
EXCLUDED_LIST = "excluded"
PUBLIC_LAB_LIST = "public_lab"
PROVIDER_LIST = "provider"
SAMPLE_HISTORY_SERIES = SeriesSpec(("sample_key",), "as_of")


def _key(id_col: str, settings: Settings) -> Column:
    # Callers drop null IDs. Making the key non-nullable avoids parsing it again for the joins' null checks.
    return F.coalesce(
        sample_key(F.col(id_col), settings.sample_key_prefix), F.lit("")
    ).alias("sample_key")


def _parsed_fields(settings: Settings) -> dict[str, Column]:
    collection_date = parse_year_first(F.col("collection_date"))
    return {
        "region": extract_region(F.col("location"), settings.continent),
        "collection_date": F.when(
            collection_date >= settings.earliest_collection, collection_date
        ),
        "zipcode": normalize_zip(F.col("zipcode")),
        "is_environmental": is_one_of(F.col("host"), settings.environmental_hosts),
    }


def _get_sample_list_entries(sample_lists: DataFrame, *list_names: str) -> DataFrame:
    entries = sample_lists.filter(F.col("list_name").isin(*list_names))
    return entries.withColumn("listed_id", trim_whitespace(F.col("sample_id")))


def _join_sample_list(
    samples: DataFrame, list_entries: DataFrame, settings: Settings
) -> DataFrame:
    """Left join ``list_entries`` to the samples on the exact sample ID.

    The lists grow with the samples and may be too large to broadcast. The IDs are compared with a range predicate
    so that the only equi-join key is the sample key, by which the samples are already partitioned.
    """
    keyed = list_entries.withColumn("listed_key", _key("listed_id", settings))
    same_id = F.col("sample_id").between(F.col("listed_id"), F.col("listed_id"))
    joined = samples.join(
        keyed, (F.col("sample_key") == F.col("listed_key")) & same_id, "left"
    )
    return joined.drop("listed_key", "listed_id")


def _with_excluded_flag(
    samples: DataFrame, sample_lists: DataFrame, settings: Settings
) -> DataFrame:
    excluded_ids = (
        _get_sample_list_entries(sample_lists, EXCLUDED_LIST)
        .select("listed_id")
        .distinct()
    )
    return _join_sample_list(
        samples, excluded_ids.withColumn("excluded", F.lit(True)), settings
    )


def _screening_verdict(settings: Settings) -> Column:
    """Return the screening verdict for a sample's latest parsed record."""
    return (
        F.when(F.col("excluded"), "excluded")
        .when(F.col("region").isNull(), "location")
        .when(F.col("collection_date").isNull(), "date")
        .when(F.col("is_environmental"), "host")
        .otherwise(VERDICT_ACCEPTED)
    )


def attribution_fields(settings: Settings = DEFAULT_SETTINGS) -> list[Column]:
    """Return the record columns that ``attribute_samples`` needs, reducing the long author list to a flag."""
    return [
        F.col("originating_lab"),
        (F.col("authors") == settings.contract_lab).alias("by_contract_lab"),
    ]


def prepare_keyed_records(
    metadata: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    carry: Sequence[Column] = (),
) -> DataFrame:
    """Select the sample key, screening fields and ``carry`` columns of every submission with a sample ID.

    The fields are parsed once here, which also narrows the rows before they are sorted and shuffled.
    """
    parsed_cols = [
        value.alias(name) for name, value in _parsed_fields(settings).items()
    ]
    records_with_id = metadata.filter(F.col("sample_id").isNotNull())
    return records_with_id.select(
        _key("sample_id", settings), "record_id", "sample_id", *parsed_cols, *carry
    )


def prepare_keyed_calls(
    calls: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    carry: Sequence[Column] = (),
) -> DataFrame:
    """Select the sample key, call ID, lineage and ``carry`` columns of every lineage call with a taxon."""
    return calls.filter(F.col("taxon").isNotNull()).select(
        _key("taxon", settings), "call_id", "lineage", *carry
    )


def get_latest_records(
    metadata: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    carry: Sequence[Column] = (),
) -> DataFrame:
    """Return the latest ``prepare_keyed_records`` row for each sample key."""
    return get_latest_rows(
        prepare_keyed_records(metadata, settings, carry), ["sample_key"], "record_id"
    )


def get_latest_calls(
    calls: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the latest ``prepare_keyed_calls`` row for each sample key."""
    return get_latest_rows(
        prepare_keyed_calls(calls, settings), ["sample_key"], "call_id"
    )


def with_verdict(
    latest_records: DataFrame,
    sample_lists: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add ``epiweek`` and ``verdict`` to the output of ``get_latest_records``."""
    flagged = _with_excluded_flag(latest_records, sample_lists, settings)
    new_cols = {
        "epiweek": epiweek_start(F.col("collection_date")),
        "verdict": _screening_verdict(settings),
    }
    return flagged.withColumns(new_cols).drop("is_environmental", "excluded")


def filter_accepted(
    latest_records: DataFrame,
    sample_lists: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the parsed records from ``get_latest_records`` that pass screening."""
    return with_verdict(latest_records, sample_lists, settings).filter(
        F.col("verdict") == VERDICT_ACCEPTED
    )


def contested_samples(
    metadata: DataFrame, sample_lists: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the small set of resubmitted or excluded samples, whose records cannot be screened row by row.

    Each row has the sample's latest record ID (``newest_id``) and whether that record is ``excluded``.
    """
    by_sample = prepare_keyed_records(metadata, settings).groupBy("sample_key")
    ids = by_sample.agg(
        F.min("record_id").alias("oldest_id"),
        F.max(F.struct("record_id", "sample_id")).alias("newest"),
    )
    flagged = _with_excluded_flag(
        ids.select("sample_key", "oldest_id", "newest.*"), sample_lists, settings
    )
    contested = flagged.filter(
        (F.col("oldest_id") < F.col("record_id")) | F.col("excluded")
    )
    return contested.select(
        "sample_key", F.col("record_id").alias("newest_id"), "excluded"
    )


def _screen_raw_rows(
    metadata: DataFrame, contested: DataFrame, settings: Settings
) -> DataFrame:
    """Parse every row, including duplicates, and add its verdict and a ``raw`` struct of its original values."""
    key = sample_key(F.col("sample_id"), settings.sample_key_prefix)
    verdict = (
        F.when(F.col("sample_id").isNull(), "no_id")
        .when(F.col("record_id") < F.col("newest_id"), "superseded")
        .otherwise(_screening_verdict(settings))
    )
    keyed = metadata.withColumns(
        {
            "raw": F.struct(*metadata.columns),
            "sample_key": key,
            **_parsed_fields(settings),
        }
    )
    return join_lookup_table(keyed, contested, "sample_key").withColumn(
        "verdict", verdict
    )


def screen_records(
    metadata: DataFrame, contested: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return every distinct parsed record with its verdict, given the output of ``contested_samples``.

    The verdict is the first match among 'no_id', 'superseded', 'excluded', 'location', 'date' and
    'host', otherwise 'ok'. The long author lists are pruned from the scan.
    """
    columns = [
        "record_id",
        "sample_id",
        "sample_key",
        "region",
        "collection_date",
        "zipcode",
        "verdict",
    ]
    return _screen_raw_rows(metadata, contested, settings).select(columns).distinct()


def get_rejected_records(
    metadata: DataFrame, contested: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the raw values and verdict of every record that ``screen_records`` rejects.

    Deduplication runs last, so accepted records are never shuffled as long as ``contested`` can be broadcast.
    """
    rejected = _screen_raw_rows(metadata, contested, settings).filter(
        F.col("verdict") != VERDICT_ACCEPTED
    )
    return rejected.select("raw.*", "verdict").distinct()


def attribute_samples(
    samples: DataFrame,
    sample_lists: DataFrame,
    lookups: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add ``lab``, ``sequencer`` and ``provider`` to samples that include the ``attribution_fields`` columns.

    The provider is the originating lab, except for the campus lab, which forwards samples from third parties
    named in the provider list. An unknown provider falls back to the sequencer.
    """
    list_name = F.col("list_name")
    entries = _get_sample_list_entries(sample_lists, PUBLIC_LAB_LIST, PROVIDER_LIST)
    list_attributes = entries.groupBy("listed_id").agg(
        F.bool_or(list_name == PUBLIC_LAB_LIST).alias("on_public_list"),
        F.max_by(
            "supplied_by", F.when(list_name == PROVIDER_LIST, F.col("entry_id"))
        ).alias("supplied_by"),
    )
    enriched = _join_sample_list(samples, list_attributes, settings)
    enriched = with_lookup(
        enriched, lookups, LAB_ALIASES, "originating_lab", "lab_name"
    )

    lab = F.coalesce("lab_name", "originating_lab")
    is_campus_lab = lab == settings.campus_lab
    is_public_lab = F.col("on_public_list") | F.col("sample_id").startswith(
        settings.public_lab_prefix
    )
    sequencer_rules = [
        (is_campus_lab, settings.campus_lab),
        (F.col("by_contract_lab"), settings.contract_lab),
        (is_public_lab, settings.public_lab),
    ]
    attributed = enriched.withColumns(
        {
            "lab": lab,
            "sequencer": last_matching_rule(F.lit(settings.core_lab), sequencer_rules),
            "supplier": F.when(is_campus_lab, F.col("supplied_by")).otherwise(lab),
        }
    )
    provider = F.coalesce("provider_name", "supplier", "sequencer")
    return with_lookup(
        attributed, lookups, PROVIDER_ALIASES, "supplier", "provider_name"
    ).select(*samples.columns, "lab", "sequencer", provider.alias("provider"))


def _is_failed_call(settings: Settings) -> Column:
    """Check whether the lineage call failed, indicating a low-quality genome. A missing call is not a failure."""
    return is_one_of(F.col("lineage"), settings.failed_calls)


def build_called_samples(
    records: DataFrame,
    calls: DataFrame,
    sample_lists: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Left join the latest records and calls, drop rejected records and failed calls, and add ``days_past``.

    The inputs come from ``get_latest_records`` and ``get_latest_calls``. ``days_past`` is relative to the latest
    accepted sample across all regions, even if its call failed.
    """
    latest_date = (
        filter_accepted(records, sample_lists, settings)
        .agg(F.max("collection_date"))
        .scalar()
    )
    joined = records.join(calls, "sample_key", "left").filter(
        ~_is_failed_call(settings)
    )
    samples = filter_accepted(joined, sample_lists, settings)
    return samples.withColumn("days_past", F.datediff(latest_date, "collection_date"))


def curate_sequences(
    records: DataFrame,
    calls: DataFrame,
    sample_lists: DataFrame,
    lookups: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the sequences table by adding the sequencer and provider to the output of ``build_called_samples``.

    ``records`` must include the ``attribution_fields`` columns.
    """
    samples = build_called_samples(records, calls, sample_lists, settings)
    return attribute_samples(samples, sample_lists, lookups, settings).select(
        "sample_id",
        "collection_date",
        "zipcode",
        "epiweek",
        "days_past",
        "sequencer",
        "provider",
        "lineage",
        "region",
    )


def build_sample_events(
    metadata: DataFrame,
    calls: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    carry: Sequence[Column] = (),
) -> DataFrame:
    """Union submissions and calls into batch or streaming events: a ``sample_key`` and a ``record`` or ``call``."""

    def pack_struct(df: DataFrame, struct_name: str) -> DataFrame:
        return df.select(
            "sample_key", F.struct(*df.drop("sample_key").columns).alias(struct_name)
        )

    records = pack_struct(prepare_keyed_records(metadata, settings, carry), "record")
    return records.unionByName(
        pack_struct(prepare_keyed_calls(calls, settings), "call"),
        allowMissingColumns=True,
    )


def build_sample_state(events: DataFrame) -> DataFrame:
    """Reduce the ``build_sample_events`` output to the only state required: the latest record and call per key.

    Both structs have their ID as the first field, so the result is independent of event order and batching.
    """
    return events.groupBy("sample_key").agg(
        F.max("record").alias("record"), F.max("call").alias("call")
    )


def build_sample_state_history(
    metadata: DataFrame,
    calls: DataFrame,
    effective_date: Column,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the history of ``build_sample_state`` per key, valid from ``as_of`` to the next event date (``until``).

    ``effective_date`` is the date on which a raw row takes effect. The current state has a null ``until``.
    """
    row_key = SAMPLE_HISTORY_SERIES.row_key
    as_of_cols = [effective_date.alias("as_of")]
    event_types = ("record", "call")

    def pack_struct(df: DataFrame, struct_name: str) -> DataFrame:
        return df.select(
            *row_key, F.struct(df.drop(*row_key).columns).alias(struct_name)
        )

    events = pack_struct(
        prepare_keyed_records(metadata, settings, as_of_cols), "record"
    ).unionByName(
        pack_struct(prepare_keyed_calls(calls, settings, as_of_cols), "call"),
        allowMissingColumns=True,
    )
    daily = events.groupBy(*row_key).agg(
        *[F.max(event_type).alias(event_type) for event_type in event_types]
    )
    latest_cols = {
        event_type: F.max(event_type).over(SAMPLE_HISTORY_SERIES.so_far)
        for event_type in event_types
    }
    return daily.withColumns(
        latest_cols | {"until": F.lead("as_of").over(SAMPLE_HISTORY_SERIES.ordered)}
    )


def with_screening_result(
    state: DataFrame, sample_lists: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the parsed sample fields and an ``is_sequence`` flag to every ``build_sample_state`` row.

    A call whose record has not arrived yet does not count as a sequence.
    """
    samples = state.select("*", "record.*", "call.lineage")
    is_sequence = (F.col("verdict") == VERDICT_ACCEPTED) & ~_is_failed_call(settings)
    return with_verdict(samples, sample_lists, settings).withColumn(
        "is_sequence", is_sequence
    )


def screen_sample_state(
    state: DataFrame, sample_lists: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the parsed samples from ``build_sample_state``; ``is_sequence`` flags those for the sequences table."""
    return with_screening_result(
        state.filter(F.col("record").isNotNull()), sample_lists, settings
    ).drop("record", "call")
