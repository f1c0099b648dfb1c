"""Registry for looking up predefined queries and their reference SQL by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from evenmeans.queries import (
    auditing,
    clusters,
    comparing,
    fitting,
    generating,
    loading,
    operating,
    streams,
    tuning,
)

_MODULES = (
    comparing,
    generating,
    loading,
    clusters,
    fitting,
    tuning,
    auditing,
    operating,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def get_reference_sql(name: str) -> str | None:
    """Return the DuckDB reference SQL for the named query, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
