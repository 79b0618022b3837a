"""Query discovery. A query is a public function that takes ``(spark, location)`` and returns a DataFrame."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

_PACKAGES = ("cleaning", "plans", "quality", "reports", "models", "streaming")


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries keyed by function name. New queries are picked up without registration."""
    queries = {}
    for package in (
        importlib.import_module(f"tallyhouse.{name}") for name in _PACKAGES
    ):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, func in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if func.__module__ == module_info.name and _is_query(func):
                    queries[name] = func
    return queries


def _is_query(func: Callable) -> bool:
    signature = inspect.signature(func, eval_str=True)
    has_query_params = list(signature.parameters)[:2] == ["spark", "location"]
    return (
        has_query_params
        and signature.return_annotation is DataFrame
        and not func.__name__.startswith("_")
    )
