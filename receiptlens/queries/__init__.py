"""Predefined queries over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write data use a new subfolder of the session's shared folder. Where a query can be
expressed in SQL, an adjacent constant holds the equivalent DuckDB query, over views named after
the tables. The tests verify that both produce the same result.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def get_query_catalog() -> dict[str, Query]:
    """Discover this package's public functions that return a DataFrame, keyed by name."""
    modules = [
        importlib.import_module(module.name)
        for module in pkgutil.iter_modules(__path__, prefix=f"{__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }
