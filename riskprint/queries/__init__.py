"""Predefined jobs and reports over a directory of the lender's tables.

Every query takes a SparkSession and the data directory, and returns a DataFrame. Any output it writes
goes to a new subdirectory of the session's shared directory. Queries expressible in plain SQL have a
DuckDB reference implementation in the matching ``_sql`` module, and the tests compare the two.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "uploads",
    "vocabulary",
    "examples",
    "labelled_sets",
    "quality",
    "decisions",
    "stability",
    "inference",
    "vectors",
    "streams",
)


def catalogue() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions, keyed by name."""
    queries = {}
    for topic in TOPICS:
        module = importlib.import_module(f"{__name__}.{topic}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries
