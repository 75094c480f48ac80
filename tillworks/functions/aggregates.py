"""Conditional and unrounded aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions.columns import ColumnOrName, as_column, coalesce_zero


def sum_or_zero(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum ``value`` over rows matching ``where``, returning 0 if there are no non-null values."""
    return coalesce_zero(
        F.sum(value if where is None else F.when(where, as_column(value)))
    )


def true_fraction(flag: ColumnOrName) -> Column:
    """Return the fraction of non-null flags that are true, or null if there are none."""
    return F.avg(as_column(flag).cast("int"))


def exact_mean(value: ColumnOrName) -> Column:
    """Return the mean of a decimal column as a double.

    ``avg`` would round the result to the input scale plus four decimal places.
    """
    return F.try_divide(F.sum(value).cast("double"), F.count(value))


def sum_dollars(dollars: ColumnOrName, where: Column | None = None) -> Column:
    """Apply ``sum_or_zero`` to a dollar amount, preserving its ``decimal(16,2)`` type."""
    return sum_or_zero(dollars, where).cast("decimal(16,2)")
