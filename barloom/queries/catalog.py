"""Discovery of named queries for the CLI and tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barloom.queries import (
    analytics,
    ingest,
    models,
    monitoring,
    store,
    streams,
    transform,
)
from barloom.queries.stages import flattening, ingesting

QueryFunction = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, QueryFunction]:
    """Return all public functions taking ``(spark, data_dir)`` in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            ingest,
            transform,
            store,
            monitoring,
            analytics,
            streams,
            models,
            ingesting,
            flattening,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
