"""Registry of named queries: the public functions of each package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "bronze",
    "silver",
    "gold",
    "plans",
    "quality",
    "reports",
    "analysis",
    "models",
    "streaming",
)

type Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Map each query name to its function, which takes a SparkSession and an input directory."""
    modules = [import_module(f"civiclake.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
