"""Cleaning and parsing of manually entered text."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITESPACE = " \t\n\x0b\f\r"


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing ASCII whitespace; Spark's ``trim`` only strips spaces."""
    return F.btrim(text, F.lit(ASCII_WHITESPACE))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    """Cast text that fully matches ``pattern``; null otherwise. A plain cast would also accept '1e3' or '2021-03'."""
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def split_csv_lines(text: Column) -> Column:
    """Split CSV text into non-empty lines, preserving line breaks inside quoted fields."""
    quoted_field = r'(?<![^,\r\n])(?:"[^"]*+")++'
    return F.regexp_extract_all(text, F.lit(rf'(?:{quoted_field}|[^"\r\n]++|")++'), 0)


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into any number of fields. Quoted fields may contain commas, and escape quotes by doubling."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(r'((?:"[^"]*")+|[^,]*),')
    )

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.regexp_replace(field, r'\A"|"\z', ""), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    return F.when(line.contains('"'), F.transform(fields, unquote)).otherwise(
        F.split(line, ",")
    )


def parse_population(text: Column) -> Column:
    """Parse a population count with optional thousands separators, such as ' 12,345'."""
    return cast_if_matches(F.trim(F.translate(text, ",", "")), "[0-9]{1,12}", "bigint")


def normalize_zip(text: Column) -> Column:
    """Extract the base ZIP code from '02139', '02139-4307', '02139:1' or '02139.0'; null for other formats."""
    return null_if_empty(
        F.regexp_extract(text, r"\A *([0-9]+)(?:\.0)? *(?:[-:]|\z)", 1)
    )


def is_missing_zip(text: Column) -> Column:
    """Check whether a ZIP code is missing: null, blank, or 'nan' from a spreadsheet export."""
    return text.isNull() | text.rlike(r"\A *(?:nan *)?(?:[-:]|\z)")


def sample_key(sample_name: Column, prefix: str) -> Column:
    """Extract the digits following ``prefix`` anywhere in a sample name, falling back to the full name.

    Sequencing tools embed sample ids in longer names, so this gives both forms a common join key.
    """
    return F.coalesce(
        null_if_empty(F.regexp_extract(sample_name, f"{re.escape(prefix)}([0-9]+)", 1)),
        sample_name,
    )


def extract_region(location: Column, continent: str) -> Column:
    """Extract the region from a 'continent/country/region[/town]' location; null for other continents."""
    return null_if_empty(
        F.regexp_extract(location, rf"\A{re.escape(continent)}/[^/]*/([^/]*)", 1)
    )


def is_one_of(text: Column, values: Sequence[str]) -> Column:
    """Null-safe ``isin``: return false for null, so that negating the result keeps null rows."""
    return F.coalesce(text.isin(*values), F.lit(False))


def last_matching_rule(default: Column, rules: Sequence[tuple[Column, str]]) -> Column:
    """Return the value of the last matching ``(condition, value)`` rule, or ``default`` if none match."""
    result = default
    for condition, value in rules:
        result = F.when(condition, value).otherwise(result)
    return result


def recode(text: Column, aliases: Mapping[str, str]) -> Column:
    """Replace exact matches using ``aliases``, without chaining replacements. Unmapped values are unchanged."""
    return last_matching_rule(
        text,
        [(text == alias, canonical_name) for alias, canonical_name in aliases.items()],
    )
