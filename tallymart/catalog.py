"""Sales query discovery: collects the public functions of each package's `queries` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "analytics",
    "dashboard",
    "models",
    "operators",
    "plans",
    "quality",
    "reports",
    "streaming",
    "synthesis",
)


def get_package_queries(package: str) -> dict[str, Query]:
    """Return a package's queries by name. Each takes a SparkSession and a tables directory."""
    module = import_module(f"{package}.queries")
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return all sales queries by name."""
    return {
        name: query
        for package in _PACKAGES
        for name, query in get_package_queries(f"tallymart.{package}").items()
    }
