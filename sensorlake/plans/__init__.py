"""Predefined queries over a directory of captured tables.

Each is a function of ``(spark, data_dir)`` that wires the captures to operators and jobs and returns a DataFrame.
Options, such as a date range or a zone filter, are keyword arguments. Queries that write tables or run streams do
so in a new directory under ``spark.checkpoint.dir``.

A ``<QUERY_NAME>_SQL`` constant holds the query's reference implementation in plain DuckDB SQL. The tests compare
the two results.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from sensorlake.plans import dashboard, devices, feeds, layers, learned, places, trends

MODULES = (layers, dashboard, feeds, devices, trends, places, learned)


def catalogue() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Callable[..., DataFrame]) -> str | None:
    """Return the reference SQL for a query with its default options, or ``None`` if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
