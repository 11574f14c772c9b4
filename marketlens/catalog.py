"""Catalog of query functions, keyed by name."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

QUERY_PACKAGES = (
    "plans",
    "models",
    "reports",
    "quality",
    "analytics",
    "streaming",
    "learning",
)


def discover_queries(
    *packages: str,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's ``queries`` module by name. Defaults to ``QUERY_PACKAGES``."""
    modules = [
        importlib.import_module(f"marketlens.{package}.queries")
        for package in packages or QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
