"""Registry of built-in queries, which take a session and data directory and return a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from furrow import analytics, models, plans, quality, streaming

Query = Callable[[SparkSession, str], DataFrame]


def _is_query(member: object) -> bool:
    """Check for a public function whose first parameters are ``spark`` and ``data_dir``."""
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]


def _discover_queries() -> Iterator[tuple[str, Query]]:
    for package in (plans, quality, analytics, streaming, models):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            yield from inspect.getmembers(
                importlib.import_module(module.name), _is_query
            )


QUERIES = dict(sorted(dict(_discover_queries()).items()))
