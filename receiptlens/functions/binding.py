"""Helpers to evaluate an expensive expression, such as a JSON parse, only once per row."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that downstream filters reuse without re-evaluating it.

    Predicate pushdown inlines a projected expression into the filter, which evaluates it twice.
    Spark cannot push a filter below the generator (``explode``) that produces the column.
    """
    return df.select("*", explode(array(value)).alias(name))
