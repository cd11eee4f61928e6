"""Registry of predefined queries, used by the CLI to look them up by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetbeat.queries import (
    alerts,
    archive,
    feed,
    indicators,
    maps,
    models,
    snapshots,
    stations,
    streams,
    traffic,
    vehicles,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    archive,
    feed,
    indicators,
    alerts,
    maps,
    snapshots,
    vehicles,
    traffic,
    stations,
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
