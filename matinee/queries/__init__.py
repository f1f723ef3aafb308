"""Named queries: functions that take a SparkSession and an input folder and return a DataFrame.

Queries run the jobs and operators with default parameters. Those that persist data write to a new
session-scoped folder under `spark.checkpoint.dir` and return the data read back from it.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

QUERY_GROUPS = (
    "catalog",
    "profiles",
    "offline",
    "profiling",
    "events",
    "online",
    "candidates",
)


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in `QUERY_GROUPS` that take `spark` and `data_dir`, by name."""
    return {
        name: function
        for group in QUERY_GROUPS
        for name, function in vars(import_module(f"{__name__}.{group}")).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
