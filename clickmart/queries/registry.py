"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickmart.queries import (
    estimates,
    ingestion,
    journeys,
    models,
    publishing,
    quality,
    refreshes,
    reports,
    star_schema,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    ingestion,
    star_schema,
    refreshes,
    publishing,
    quality,
    reports,
    journeys,
    estimates,
    models,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
