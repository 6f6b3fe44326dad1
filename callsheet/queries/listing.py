"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from callsheet.queries import (
    bronze,
    gold,
    learning,
    network,
    recommendations,
    silver,
    steps,
    streams,
    vectors,
)

_QUERY_MODULES = (
    bronze,
    silver,
    gold,
    recommendations,
    network,
    vectors,
    learning,
    streams,
    steps,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
