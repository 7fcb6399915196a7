"""Catalog of the built-in queries, keyed by name."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "sources",
    "ingest",
    "models",
    "plans",
    "quality",
    "analytics",
    "learning",
    "streaming",
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(*packages: str) -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module. Each takes a session and a data directory."""
    modules = [
        importlib.import_module(f"tradeloom.{package}.queries") for package in packages
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
