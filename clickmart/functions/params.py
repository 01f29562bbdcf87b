"""Lookups in an event's key/value parameter array, without exploding it."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    get,
    lit,
    when,
)


class EventParam(NamedTuple):
    """A parameter's key and the typed field that holds its value."""

    key: str
    field: str


SESSION_PARAM = EventParam("ga_session_id", "int_value")


def is_repeated(param: EventParam) -> Column:
    """Return whether the key occurs more than once in the event; never null."""
    keys = col("event_params.key")
    occurrences = array_size(keys) - array_size(array_remove(keys, param.key))
    return coalesce(occurrences > 1, lit(False))


def event_param(param: EventParam) -> Column:
    """Return the parameter's value; null if it is missing, in another typed field, or repeated."""
    position = array_position("event_params.key", param.key).cast("int")
    # Select one field so nested schema pruning can skip the others, especially long page URLs.
    values = col(f"event_params.value.{param.field}")
    return when(~is_repeated(param), get(values, position - 1))
