"""Catalog of the library's named queries and their equivalent SQL."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources
from string import Template

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("wakeline.plans", "wakeline.streaming", "wakeline.models")


def discover_queries() -> dict[str, Query]:
    """Return all public functions with the signature ``(spark, data_dir)``, keyed by name."""
    modules = [
        importlib.import_module(f"{package}.{module.name}")
        for package in _PACKAGES
        for module in pkgutil.iter_modules(importlib.import_module(package).__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def load_equivalent_sql(name: str) -> str | None:
    """Return the DuckDB SQL equivalent of a named query, or None if it has none.

    Statements are stored in each package's ``sql`` directory and reference feeds by name. A
    ``$other`` placeholder expands to the statement in ``other.sql``.
    """
    for package in _PACKAGES:
        sql_file = resources.files(package) / "sql" / f"{name}.sql"
        if sql_file.is_file():
            template = Template(sql_file.read_text(encoding="utf-8"))
            subqueries = {
                identifier: f"({load_equivalent_sql(identifier)})"
                for identifier in template.get_identifiers()
            }
            return template.safe_substitute(subqueries)
    return None
