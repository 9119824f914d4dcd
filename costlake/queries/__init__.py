"""Predefined queries. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Queries that write data use their own scratch lake. ``sql/`` contains the plain SQL equivalent of each query.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from costlake.queries import (
    billing,
    dashboard,
    forecasts,
    ingestion,
    layers,
    quality,
    resources,
    steps,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    ingestion,
    layers,
    dashboard,
    quality,
    resources,
    billing,
    forecasts,
    steps,
)


def all_queries() -> dict[str, Query]:
    """Return all queries keyed by name: the public functions defined in ``QUERY_MODULES``."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
