"""Query lookup by name for the CLI and tests."""

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec

from pyspark.sql import DataFrame, SparkSession

from earshot.queries import (
    archive,
    catalog,
    dashboards,
    exports,
    ingestion,
    media,
    models,
    reports,
    streams,
    zones,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    catalog,
    ingestion,
    zones,
    dashboards,
    reports,
    archive,
    media,
    exports,
    streams,
    models,
)


def get_all_queries() -> dict[str, Query]:
    """Return the query modules' public functions that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_sql_statement(query: Query) -> str | None:
    """Return the query's DuckDB SQL statement, or None if it has no exact SQL equivalent."""
    module_name = f"{query.__module__}_sql"
    return (
        getattr(import_module(module_name), query.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )
