"""Registry of built-in queries, keyed by name."""

import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from homemarket import queries

Query = Callable[[SparkSession, str], DataFrame]


def _discover_queries() -> Iterator[tuple[str, Query]]:
    """Yield, by name, the public functions that take exactly ``spark`` and ``warehouse`` and return a DataFrame."""
    for module in pkgutil.walk_packages(queries.__path__, f"{queries.__name__}."):
        for name, func in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        ):
            signature = inspect.signature(func)
            is_query = (
                list(signature.parameters) == ["spark", "warehouse"]
                and signature.return_annotation is DataFrame
            )
            if (
                is_query
                and func.__module__ == module.name != f"{queries.__name__}.inputs"
                and name[0] != "_"
            ):
                yield name, func


QUERIES = dict(_discover_queries())
