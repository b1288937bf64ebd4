"""Daily cases per state from wide-format snapshot files with one line per state and one column per day.

Every file has its own header, so each is read as a single row of text and parsed with Spark array functions.
This keeps the schema independent of the dates and allows any number of files to be read in one scan.
"""

from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from episurv.functions.dates import parse_date_stamp, parse_day_first
from episurv.functions.text import cast_if_matches, null_if_empty
from episurv.operators.latest import get_latest_rows
from episurv.operators.partitioning import repartition_by_key
from episurv.operators.timeseries import SeriesSpec, running_total
from episurv.settings import DEFAULT_SETTINGS, Settings

STATE_SERIES = SeriesSpec(("region",), "updatedate")
SNAPSHOT_NAME_PATTERN = r"\A[^/]*/daily_cases_([0-9]{8})\.csv\z"
# Field indexes within a line. Field 0, a state code that may include the byte-order mark, is unused.
POPULATION_FIELD = 1
REGION_FIELD = 2
FIRST_DAY_FIELD = 3
# Maximum number of file names to push down as an IN filter. Above this, a semi join is used instead.
MAX_LISTED_NAMES = 4096


def with_snapshot_metadata(files: DataFrame) -> DataFrame:
    """Add each file's ``feed`` and ``snapshot_date``. The date is null if the file is not a snapshot."""
    date_stamp = F.regexp_extract("file_name", SNAPSHOT_NAME_PATTERN, 1)
    feed = F.substring_index("file_name", "/", 1)
    return files.withColumns(
        {"feed": feed, "snapshot_date": parse_date_stamp(date_stamp)}
    )


def _is_fresh(settings: Settings) -> Column:
    min_date = settings.as_of - timedelta(days=settings.snapshot_days - 1)
    return F.col("snapshot_date").between(min_date, settings.as_of)


def get_feed_status(
    files: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each feed's latest fresh snapshot with status 'ok', or 'stale' if it has none. Reads only file names."""
    latest = F.max(
        F.when(_is_fresh(settings), F.struct("snapshot_date", "file_name"))
    ).alias("newest")
    status = F.when(F.col("newest").isNull(), "stale").otherwise("ok").alias("status")
    feeds = with_snapshot_metadata(files).groupBy("feed").agg(latest)
    return feeds.select("feed", "newest.file_name", "newest.snapshot_date", status)


def select_latest_snapshots(
    files: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the files selected by ``get_feed_status``, with their snapshot metadata.

    The selection runs eagerly, before any file contents are read. The content scan is then filtered by file name,
    so Spark skips other landed files and Parquet row groups. With more than ``MAX_LISTED_NAMES`` feeds, the scan
    is filtered only by the date suffixes of fresh files, and a semi join selects the latest ones.
    """
    file_name = F.col("file_name")
    fresh_dates = [
        settings.as_of - timedelta(days=age) for age in range(settings.snapshot_days)
    ]
    fresh_files = files.filter(
        reduce(
            or_,
            [file_name.endswith(f"_{day:%Y%m%d}.csv") for day in fresh_dates],
            F.lit(False),
        )
    )
    latest_names = get_feed_status(fresh_files, settings).select(file_name).dropna()
    collected_names = [row.file_name for row in latest_names.take(MAX_LISTED_NAMES + 1)]
    if len(collected_names) > MAX_LISTED_NAMES:
        return with_snapshot_metadata(
            fresh_files.join(latest_names, "file_name", "left_semi")
        )
    return with_snapshot_metadata(fresh_files.filter(file_name.isin(collected_names)))


def _sort_names_with_positions(names: Column) -> Column:
    """Pair each non-null name in an array with its index, sorted by name and then index."""
    indexed = F.transform(
        names, lambda name, index: F.struct(name.alias("name"), index.alias("place"))
    )
    return F.sort_array(F.filter(indexed, lambda entry: entry["name"].isNotNull()))


def _last_position_per_name(placed: str) -> Column:
    """Deduplicate the output of ``_sort_names_with_positions``, keeping the last index for each name."""
    next_entries = F.slice(placed, 2, F.size(placed))
    last_entries = F.zip_with(
        placed,
        next_entries,
        lambda curr, nxt: F.when(~curr["name"].eqNullSafe(nxt["name"]), curr),
    )
    return F.array_compact(last_entries)


def parse_snapshot_cells(snapshots: DataFrame) -> DataFrame:
    """Parse snapshots into one row per file, region and header date, with ``new_cases`` and ``population``.

    Within a file, the last line for each region and the last column for each date are kept. Deduplicating within
    the file's row avoids shuffling the many exploded cells. Non-integer cells become null.
    """

    def parse_integer(text: Column) -> Column:
        return cast_if_matches(text, "-?[0-9]{1,15}", "bigint")

    def parse_header_date(header: Column, index: Column) -> Column:
        return F.when(index >= FIRST_DAY_FIELD, parse_day_first(header))

    def parse_region(line: Column, index: Column) -> Column:
        return F.when(
            index > 0,
            null_if_empty(F.get(F.split(line, ",", REGION_FIELD + 2), REGION_FIELD)),
        )

    def explode_with_text(placed: Column | str, texts_col: str) -> Column:
        """Explode into one row per name with the text at its index, so each row carries only its own text.

        Uses ``inline_outer`` because with ``inline`` Spark would repeat the parsing to filter out empty arrays.
        """
        return F.inline_outer(
            F.transform(
                placed,
                lambda entry: F.struct(entry["name"], F.get(texts_col, entry["place"])),
            )
        )

    source_cols = ["file_name", "snapshot_date"]
    files = snapshots.select(
        *source_cols, F.split("file_text", r"\r?\n").alias("lines")
    ).withColumns(
        {
            "days": _sort_names_with_positions(
                F.transform(F.split(F.col("lines")[0], ","), parse_header_date)
            ),
            "regions": _sort_names_with_positions(F.transform("lines", parse_region)),
        }
    )
    lines = (
        files.withColumn("days", _last_position_per_name("days"))
        .select(
            *source_cols,
            "days",
            explode_with_text(_last_position_per_name("regions"), "lines").alias(
                "region", "line"
            ),
        )
        .withColumn("fields", F.split("line", ","))
        .withColumn("population", parse_integer(F.get("fields", POPULATION_FIELD)))
    )
    cells = lines.select(
        *source_cols,
        "region",
        "population",
        explode_with_text("days", "fields").alias("updatedate", "cell"),
    )
    return cells.dropna(subset=STATE_SERIES.row_key).select(
        *source_cols,
        *STATE_SERIES.row_key,
        parse_integer(F.col("cell")).alias("new_cases"),
        "population",
    )


def curate_state_cases(
    files: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute daily and cumulative cases per state from each feed's latest fresh snapshot.

    Days before a state's first case are dropped. ``days_past`` is relative to the snapshot date.
    """
    snapshots = repartition_by_key(
        select_latest_snapshots(files, settings), "file_name"
    )
    cells = get_latest_rows(
        parse_snapshot_cells(snapshots), STATE_SERIES.row_key, "file_name"
    )
    new_cases = F.col("new_cases").cast("double")
    return cells.select(
        *STATE_SERIES.row_key,
        new_cases.alias("new_cases"),
        running_total(new_cases, STATE_SERIES).alias("case_count"),
        "population",
        F.datediff("snapshot_date", "updatedate").alias("days_past"),
    ).filter(F.col("case_count") > 0)


def extract_published_counts(files: DataFrame) -> DataFrame:
    """Extract every non-null count from all snapshots, regardless of their age."""
    snapshots = with_snapshot_metadata(files).filter(F.col("snapshot_date").isNotNull())
    cells = parse_snapshot_cells(repartition_by_key(snapshots, "file_name"))
    return cells.filter(F.col("new_cases").isNotNull()).drop("population")


def get_latest_counts(counts: DataFrame) -> DataFrame:
    """Return the latest snapshot's count for each state and day in the ``extract_published_counts`` output."""
    latest = F.max(F.struct("snapshot_date", "file_name", "new_cases")).alias("newest")
    daily = counts.groupBy(*STATE_SERIES.row_key).agg(latest)
    return daily.select(
        *STATE_SERIES.row_key, "newest.new_cases", "newest.snapshot_date"
    )


def find_revised_days(counts: DataFrame) -> DataFrame:
    """Return the days from ``extract_published_counts`` whose count changed between snapshots, with revision counts."""
    history_window = Window.partitionBy(*STATE_SERIES.row_key).orderBy(
        "snapshot_date", "file_name"
    )
    flagged = counts.withColumns(
        {
            "edition": F.row_number().over(history_window),
            "revised": F.col("new_cases") != F.lag("new_cases").over(history_window),
        }
    )
    return (
        flagged.groupBy(*STATE_SERIES.row_key)
        .agg(
            F.count("*").alias("snapshots"),
            F.min_by("new_cases", "edition").alias("first_cases"),
            F.max_by("new_cases", "edition").alias("last_cases"),
            F.count_if("revised").alias("revisions"),
            F.max(F.when(F.col("revised"), F.col("snapshot_date"))).alias(
                "last_revised"
            ),
        )
        .filter(F.col("revisions") > 0)
    )


def union_cases(zip_cases: DataFrame, state_cases: DataFrame) -> DataFrame:
    """Union ZIP and state rows into the cases table, labelled by ``grain``. State rows have no ZIP or catchment."""
    zip_rows = zip_cases.select(F.lit("zip").alias("grain"), "*")
    return zip_rows.unionByName(
        state_cases.withColumn("grain", F.lit("state")), allowMissingColumns=True
    )
