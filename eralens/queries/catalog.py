"""Registry for looking up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eralens.queries import (
    archives,
    cogroups,
    estimates,
    fields,
    files,
    lines,
    means,
    models,
    releases,
    repairs,
    statistics,
    streams,
    text,
)

_QUERY_MODULES = (
    files,
    archives,
    lines,
    fields,
    text,
    means,
    cogroups,
    releases,
    repairs,
    statistics,
    estimates,
    models,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: query_fn
        for module in _QUERY_MODULES
        for name, query_fn in inspect.getmembers(module, inspect.isfunction)
        if query_fn.__module__ == module.__name__ and not name.startswith("_")
    }
