"""Query lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hazemill.queries import (
    evaluation,
    exploration,
    ingest,
    jobs,
    learning,
    mapping,
    preparation,
    streams,
    timelines,
)

QUERY_MODULES = (
    ingest,
    preparation,
    timelines,
    exploration,
    evaluation,
    mapping,
    learning,
    jobs,
    streams,
)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
