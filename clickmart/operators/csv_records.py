"""Validation and parsing of CSV extract records held in a `line_text` column.

Spark's CSV reader skips blank lines and repairs malformed quotes, which would let a corrupt file
load. Each line is therefore validated against the CSV grammar before any is parsed for loading.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    from_csv,
    transform,
    when,
)

from clickmart.functions.raw_types import (
    TIME_OF_DAY_PATTERN,
    blank_to_null,
    convert_field,
    first_invalid_column,
    parse_field,
)
from clickmart.schemas import EVENT_COLUMNS, TEXT_LIMITS

# An RFC 4180 field: quoted with inner quotes doubled, or containing no quotes or commas.
CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

# Fast-path patterns for values that are always valid: short numbers, non-leap days, simple text.
_NON_LEAP_MONTH_DAY_PATTERN = (
    r"(?!02-29|02-30|0[2469]-31|11-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])"
)
_SIMPLE_VALUE_PATTERNS = {
    "event_date": r"\d{8}",
    "event_time": rf"2\d\d\d-{_NON_LEAP_MONTH_DAY_PATTERN} {TIME_OF_DAY_PATTERN}",
    "session_id": r"\d{1,18}",
    "purchase_revenue": r"-?\d{1,15}(?:\.\d{1,9})?",
    "total_item_quantity": r"\d{1,9}",
    **{name: f'[^",]{{1,{limit}}}+' for name, limit in TEXT_LIMITS.items()},
}


def _matches_field_patterns(patterns: list[str]) -> Column:
    return col("line_text").rlike(rf"\A{','.join(patterns)}\z")


def _fields(line: Column | str) -> Column:
    """Parse a well-formed CSV line into a struct of strings."""
    schema = ", ".join(f"{name} string" for name in EVENT_COLUMNS)
    options = {
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "maxColumns": str(len(EVENT_COLUMNS) + 1),
    }
    return from_csv(line, schema, options)


def find_rejected_lines(lines: DataFrame) -> DataFrame:
    """Apply `find_rejected_records` to numbered lines, skipping the header on line 1."""
    return find_rejected_records(lines.filter(col("line_no") != 1))


def find_rejected_records(records: DataFrame) -> DataFrame:
    """Return the invalid records unchanged, with a rejection `reason`.

    The reason is 'shape' for malformed quoting or a wrong field count, and otherwise the name of
    the first invalid column. A single regex accepts nearly all lines at a fraction of the cost of
    casting their fields; only the remaining lines are fully validated.
    """
    patterns = [_SIMPLE_VALUE_PATTERNS[name] for name in EVENT_COLUMNS]
    matches_fast_path = _matches_field_patterns(
        [f'(?:{pattern}|"(?:{pattern})?")?' for pattern in patterns]
    )
    well_formed_line = when(
        _matches_field_patterns([CSV_FIELD_PATTERN] * len(EVENT_COLUMNS)),
        col("line_text"),
    )

    def get_rejection_reason(fields: Column) -> Column:
        invalid_column = first_invalid_column(
            {name: blank_to_null(fields[name]) for name in EVENT_COLUMNS},
            {name: parse_field(name, fields[name]) for name in EVENT_COLUMNS},
        )
        return when(fields.isNull(), "shape").otherwise(invalid_column)

    # Passing the struct as a lambda argument parses the line once rather than once per field.
    reasons = array_compact(
        transform(array(_fields(well_formed_line)), get_rejection_reason)
    )
    return records.filter(~matches_fast_path).withColumn("reason", explode(reasons))


def parse_records(records: DataFrame) -> DataFrame:
    """Parse records into the raw event schema. Validate them with `find_rejected_records` first."""
    return records.select(_fields("line_text").alias("fields")).select(
        *[
            convert_field(name, col(f"fields.{name}")).alias(name)
            for name in EVENT_COLUMNS
        ]
    )
