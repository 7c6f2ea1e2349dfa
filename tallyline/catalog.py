"""Lookup of queries and table definitions by name, for the CLI."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyline import plans
from tallyline.sinks import tables
from tallyline.sinks.table import Table


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the functions in ``plans`` whose first parameters are ``spark`` and ``data_dir``."""
    queries = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                queries[name] = function
    return dict(sorted(queries.items()))


def get_table_definitions() -> dict[str, Table]:
    """Return the base (first declared) definition of each stored table, keyed by name."""
    definitions: dict[str, Table] = {}
    for table in vars(tables).values():
        if isinstance(table, Table):
            definitions.setdefault(table.name, table)
    return definitions
