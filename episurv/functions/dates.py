"""Date parsing and truncation. All functions are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from episurv.functions.text import cast_if_matches

MILLIS_PER_DAY = 86_400_000


def epiweek_start(day: Column) -> Column:
    """Return the start of the date's epidemiological week: the Sunday on or before it."""
    return F.date_sub(day, F.dayofweek(day) - 1)


def month_start(day: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def parse_year_first(text: Column) -> Column:
    """Parse a year-month-day date with optional zero padding; null if invalid."""
    return cast_if_matches(text, "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", "date")


def parse_day_first(text: Column) -> Column:
    """Parse a dd-MM-yyyy date; null if invalid."""
    iso_date = F.concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return F.when(
        text.rlike(r"\A[0-9]{2}-[0-9]{2}-[0-9]{4}\z"), iso_date.try_cast("date")
    )


def parse_date_stamp(text: Column) -> Column:
    """Parse a yyyyMMdd date; null if invalid."""
    iso_date = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(text.rlike(r"\A[0-9]{8}\z"), iso_date.try_cast("date"))


def parse_day_of_timestamp(text: Column) -> Column:
    """Parse the date part of an ISO date or timestamp. The time and zone are discarded without conversion."""
    return parse_year_first(F.regexp_extract(text, r"\A *([^T ]*)", 1))


def day_of_epoch_millis(millis: Column) -> Column:
    """Convert milliseconds since the Unix epoch to a date."""
    return F.date_from_unix_date(F.floor(millis / MILLIS_PER_DAY).try_cast("int"))
