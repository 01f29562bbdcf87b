"""Raw event cleaning. Every step is an idempotent projection that also supports streaming."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from clickmart.schemas import CHANNEL

# Tracker placeholder values, the columns to null them in, and the source/medium replacements.
NOT_SET = "(not set)"
PLACEHOLDER_COLUMNS = ("device_category", "operating_system", "country", "city")
SOURCE_NAMES = {"(data deleted)": "Unknown", "(direct)": "Direct", "<Other>": "Unknown"}
MEDIUM_NAMES = {"(data deleted)": "Unknown", "(none)": "Unknown", "<Other>": "Unknown"}

MEASURE_COLUMNS = ("purchase_revenue", "total_item_quantity")

CLEANED_COLUMNS = (*PLACEHOLDER_COLUMNS, *CHANNEL, *MEASURE_COLUMNS)
"""The only columns that staging can modify."""


def null_placeholders(
    events: DataFrame, columns: Sequence[str] = PLACEHOLDER_COLUMNS
) -> DataFrame:
    """Replace '(not set)' with null so that min and max aggregations ignore it."""
    return events.replace(NOT_SET, None, list(columns))


def normalize_source(
    events: DataFrame, names: Mapping[str, str] = SOURCE_NAMES
) -> DataFrame:
    """Map placeholder traffic sources to readable names, keeping direct traffic separate."""
    return events.replace(dict(names), subset=["traffic_source"])


def normalize_medium(
    events: DataFrame, names: Mapping[str, str] = MEDIUM_NAMES
) -> DataFrame:
    """Map placeholder traffic mediums to a single readable name."""
    return events.replace(dict(names), subset=["traffic_medium"])


def fill_measures(
    events: DataFrame, columns: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Fill null amounts and quantities with 0."""
    return events.fillna(0, list(columns))


def stage_events(raw_events: DataFrame) -> DataFrame:
    """Apply all cleaning steps, keeping every row and leaving other columns unchanged."""
    return (
        raw_events.transform(null_placeholders)
        .transform(normalize_source)
        .transform(normalize_medium)
        .transform(fill_measures)
    )
