"""Registry of queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfrank.queries import (
    candidates,
    collaborative,
    content,
    evaluation,
    features,
    hybrid,
    preparation,
    rating_model,
    refresh,
    streams,
)

_QUERY_MODULES = (
    preparation,
    features,
    candidates,
    content,
    collaborative,
    rating_model,
    hybrid,
    evaluation,
    refresh,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all functions in the query modules that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
