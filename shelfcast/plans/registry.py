"""Discovery of named queries and lookup of their reference SQL."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from shelfcast import plans

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return this package's public functions with the signature ``(spark, sf_dir)``, by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        if module_info.name.startswith("_"):
            continue
        module = import_module(f"{plans.__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public_definition = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if is_public_definition and list(
                inspect.signature(function).parameters
            ) == ["spark", "sf_dir"]:
                queries[name] = function
    return queries


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB SQL that defines a query's expected result, or None if there is none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
