"""Catalog of the built-in queries in `logweir.plans`, keyed by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from logweir import plans

QueryFunction = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, QueryFunction]:
    """Return every public function in `logweir.plans` that takes `(spark, data_dir)`, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            is_public_definition = (
                function.__module__ == module_info.name and not name.startswith("_")
            )
            if is_public_definition and list(inspect.signature(function).parameters)[
                :2
            ] == ["spark", "data_dir"]:
                queries[name] = function
    return dict(sorted(queries.items()))


def get_reference_sql(query: QueryFunction) -> str | None:
    """Return the equivalent DuckDB SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
