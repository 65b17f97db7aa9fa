"""Entry points that run each job and report on a folder of Parquet tables: ``query(spark, folder)``.

Jobs write their tables to a scratch lakehouse and return the stored data. A ``<NAME>_SQL``
constant next to a query holds the equivalent DuckDB SQL; the tests compare the two results.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "bronze",
    "silver",
    "gold",
    "streams",
    "upkeep",
    "history",
    "quality",
    "monitoring",
    "audience",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of all topics, keyed by names like ``gold.user_scorecard``."""
    queries = {}
    for topic in TOPICS:
        module = importlib.import_module(f"{__name__}.{topic}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[f"{topic}.{name}"] = function
    return queries
