"""Catalog of named queries, each taking a Spark session and a directory of Parquet tables."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "delays",
    "network",
    "timetable",
    "quality",
    "estimates",
    "models",
    "warehouse",
    "sources",
    "operators",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    queries = {}
    for package in _PACKAGES:
        module = importlib.import_module(f"skylag.{package}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries
