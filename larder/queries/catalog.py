"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from larder.queries import (
    archive,
    charts,
    cleaning,
    dashboard,
    distributions,
    files,
    history,
    insights,
    models,
    profiling,
    search,
    stores,
    streams,
)

_TOPICS = (
    files,
    archive,
    profiling,
    cleaning,
    insights,
    distributions,
    charts,
    stores,
    dashboard,
    search,
    history,
    streams,
    models,
)


class Query(NamedTuple):
    """A query function and its DuckDB reference SQL, if any."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


QUERIES = {
    name: Query(function, getattr(module, f"{name.upper()}_SQL", None))
    for module in _TOPICS
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
