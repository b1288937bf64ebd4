"""Display formatting for estimates. Spark always formats with the US English locale, regardless of the host's."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def number_text(value: Column, decimals: int) -> Column:
    """Format a number without thousands separators, such as '1204.5'."""
    return F.when(value.isNotNull(), F.format_string(f"%.{decimals}f", value))


def percent_text(fraction: Column, decimals: int) -> Column:
    """Format a fraction as a percentage, such as '5.4%'."""
    return F.concat(number_text(fraction * 100, decimals), F.lit("%"))


def day_text(day: Column) -> Column:
    """Format a date as month and day, such as 'Sep 04'."""
    return F.date_format(day, "MMM dd")


def format_estimate(value: Column, lower: Column, upper: Column) -> Column:
    """Format three string columns as 'value (lower-upper)' with an en dash; null if any input is null."""
    return F.concat(value, F.lit(" ("), lower, F.lit("\N{EN DASH}"), upper, F.lit(")"))
