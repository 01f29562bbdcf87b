"""Flatten the nested export into events matching the raw table schema. No step needs a shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    isnotnull,
    isnull,
    timestamp_micros,
)

from clickmart.functions.params import (
    SESSION_PARAM,
    EventParam,
    event_param,
    is_repeated,
)
from clickmart.functions.raw_types import (
    blank_to_null,
    first_invalid_column,
    parse_field,
)
from clickmart.schemas import FUNNEL_STAGES, RAW_EVENTS


def filter_funnel_events(
    events: DataFrame, stages: Sequence[str] = FUNNEL_STAGES
) -> DataFrame:
    """Keep the events whose name exactly matches one of `stages`."""
    return events.filter(col("event_name").isin(*stages))


def ambiguous_events(export_df: DataFrame) -> DataFrame:
    """Return the events with a repeated session parameter, unchanged, for quarantine."""
    return export_df.filter(is_repeated(SESSION_PARAM))


def flatten_events(export_df: DataFrame) -> DataFrame:
    """Flatten events to 13 columns, values unchanged, excluding `ambiguous_events` rows."""
    return export_df.filter(~is_repeated(SESSION_PARAM)).select(
        "event_date",
        timestamp_micros("event_timestamp").alias("event_time"),
        "event_name",
        "user_pseudo_id",
        event_param(SESSION_PARAM).alias("session_id"),
        col("device.category").alias("device_category"),
        "device.operating_system",
        "geo.country",
        "geo.city",
        col("traffic_source.source").alias("traffic_source"),
        col("traffic_source.medium").alias("traffic_medium"),
        "ecommerce.purchase_revenue",
        "ecommerce.total_item_quantity",
    )


def event_param_lookup(
    export_df: DataFrame, params: Mapping[str, EventParam]
) -> DataFrame:
    """Extract one column per parameter and flag events where any of their keys is repeated."""
    return export_df.select(
        "event_timestamp",
        "event_name",
        "user_pseudo_id",
        *[event_param(param).alias(name) for name, param in params.items()],
        array_contains(array(*map(is_repeated, params.values())), True).alias(
            "repeated_key"
        ),
    )


def cast_to_raw_schema(flat_events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return valid events cast to the raw schema, and invalid events unchanged with a `reason`.

    Empty strings become null and amounts are rounded to cents. The reason names the first column
    whose value is malformed, not finite, out of range or too long.
    """
    string_cols = {name for name, dtype in flat_events.dtypes if dtype == "string"}
    source_cols, typed_cols = {}, {}
    for name in RAW_EVENTS.names:
        if name in string_cols:
            source_cols[name] = blank_to_null(col(name))
            typed_cols[name] = parse_field(name, col(name))
        else:
            source_cols[name] = col(name)
            typed_cols[name] = source_cols[name].try_cast(RAW_EVENTS[name].dataType)
    checked_df = flat_events.withColumn(
        "reason", first_invalid_column(source_cols, typed_cols)
    )
    valid_df = (
        checked_df.filter(isnull("reason")).withColumns(typed_cols).drop("reason")
    )
    return valid_df, checked_df.filter(isnotnull("reason"))
