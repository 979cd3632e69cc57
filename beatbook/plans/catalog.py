"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from beatbook.plans import (
    customers,
    exports,
    field_force,
    loading,
    predictions,
    products,
    quality,
    reports,
    streams,
)

QUERY_MODULES = (
    reports,
    loading,
    exports,
    quality,
    field_force,
    customers,
    products,
    predictions,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and inspect.signature(function).return_annotation is DataFrame
}


def get_reference_sql(name: str) -> str | None:
    """Return a query's DuckDB reference SQL, or None if the query has no exact expected result."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
