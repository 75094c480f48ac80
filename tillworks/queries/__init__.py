"""Named query entry points: functions that take ``(spark, raw_dir)`` and return a DataFrame.

Queries that also write tables accept a ``warehouse_dir``. If it is omitted, they write to a new
directory under ``spark.checkpoint.dir``, so each run starts with an empty warehouse.

``sql/`` contains DuckDB SQL reference implementations of most queries over the raw tables, which
the tests compare against.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillworks.queries import (
    catalogue,
    checkouts,
    customers,
    executive,
    experience,
    finance,
    loading,
    measures,
    operations,
    quality,
    runs,
    sales,
    web,
)

_MODULES = (
    loading,
    runs,
    quality,
    sales,
    measures,
    customers,
    catalogue,
    web,
    checkouts,
    finance,
    operations,
    experience,
    executive,
)


def get_queries_by_name() -> dict[str, Callable[..., DataFrame]]:
    """Return all query entry points keyed by name, ordered by business area."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
