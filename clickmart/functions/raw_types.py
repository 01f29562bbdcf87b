"""Strict parsing of strings into the raw table's types.

Spark's casts accept padding, exponents and partial dates. A load must reject these, so each value
is validated against a pattern before it is cast.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    isnotnull,
    isnull,
    length,
    lit,
    substring_index,
    unix_micros,
    when,
)

from clickmart.functions.utc import DAY, midnight_micros
from clickmart.schemas import RAW_EVENTS, TEXT_LIMITS

# Accepted formats for each non-string column.
TIME_OF_DAY_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?(?: UTC)?"
_INTEGER_PATTERN = r"[+-]?\d+"
_FIELD_PATTERNS = {
    "event_date": _INTEGER_PATTERN,
    "event_time": rf"(?!0000)\d\d\d\d-\d\d-\d\d {TIME_OF_DAY_PATTERN}",
    "session_id": _INTEGER_PATTERN,
    "purchase_revenue": r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)",
    "total_item_quantity": _INTEGER_PATTERN,
}


def blank_to_null(text: Column) -> Column:
    """Replace empty strings with null, since the raw table never stores them."""
    return when(text != "", text)


def has_four_digit_year(timestamp: Column | str) -> Column:
    """Return whether a timestamp is null or in UTC years 1 to 9999, the range extracts support."""
    in_range = unix_micros(timestamp).between(
        midnight_micros(date.min), midnight_micros(date.max) + DAY - 1
    )
    return coalesce(in_range, lit(True))


def convert_field(name: str, text: Column) -> Column:
    """Cast an already validated string to the type of raw column `name`."""
    text = blank_to_null(text)
    if name == "event_time":
        text = concat(substring_index(text, " UTC", 1), lit("Z"))
    return text.try_cast(RAW_EVENTS[name].dataType)


def parse_field(name: str, text: Column) -> Column:
    """Validate a string and cast it to the type of raw column `name`; null if empty or invalid."""
    if name in TEXT_LIMITS:
        is_valid = length(text) <= TEXT_LIMITS[name]
    else:
        is_valid = text.rlike(rf"\A{_FIELD_PATTERNS[name]}\z")
    return when(is_valid, convert_field(name, text))


def first_invalid_column(
    raw: Mapping[str, Column], parsed: Mapping[str, Column]
) -> Column:
    """Return the name of the first column that failed conversion, or null if none did."""
    return coalesce(
        *[when(isnotnull(raw[name]) & isnull(parsed[name]), name) for name in parsed]
    )
