"""Look up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from swellcast.queries import (
    dashboard,
    datasets,
    indicators,
    learning,
    monitoring,
    preparation,
    profiling,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = [
    preparation,
    indicators,
    profiling,
    datasets,
    learning,
    monitoring,
    dashboard,
    streams,
]


def discover_queries() -> dict[str, Query]:
    """Return all public ``(spark, data_dir)`` functions in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
