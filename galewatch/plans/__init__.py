"""Named queries, each of which runs one job or report on the tables in a data directory.

A query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that persist data
write to a new directory under ``spark.checkpoint.dir`` and return the result read back from there.
Queries that can be expressed in plain SQL have a ``.sql`` file of the same name alongside them.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

QUERY_AREAS = (
    "feeds",
    "risk",
    "archive",
    "quality",
    "weather",
    "neighbours",
    "streams",
    "estimates",
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions keyed by name, ordered by area."""
    modules = (import_module(f"{__name__}.{area}.queries") for area in QUERY_AREAS)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
