"""Aggregations over nested array columns.

These are evaluated per row, so parent totals need no explode, shuffle or join. Each reads
individual fields (``line_items.quantity``), which allows Parquet nested column pruning. A null
array is treated as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillworks.functions.columns import ColumnOrName, coalesce_zero


def list_size(values: ColumnOrName) -> Column:
    """Count the array elements, including nulls."""
    return coalesce_zero(F.array_size(values)).cast("bigint")


def list_count(values: ColumnOrName, target: str | bool) -> Column:
    """Count the elements equal to ``target``."""
    return list_size(values) - list_size(F.array_remove(values, target))


def list_sum(values: ColumnOrName) -> Column:
    """Sum the non-null integers, returning null if there are none."""
    return F.aggregate(
        values,
        F.lit(None).cast("bigint"),
        lambda acc, value: F.coalesce(acc + value, acc, value),
    )


def list_sum_or_zero(values: ColumnOrName) -> Column:
    """Sum the non-null integers, returning 0 if there are none."""
    return coalesce_zero(list_sum(values))


def mask_list_by_label(
    values: ColumnOrName, labels: ColumnOrName, target: str | bool
) -> Column:
    """Keep values whose label at the same index equals ``target`` and set the rest to null."""
    return F.zip_with(
        values, labels, lambda value, label: F.when(label == target, value)
    )


def line_amounts(lines: str) -> Column:
    """Return quantity times unit price for each line item, in cents."""
    return F.zip_with(
        f"{lines}.quantity",
        f"{lines}.unit_price_cents",
        lambda quantity, price: quantity * price,
    )


def line_counts(lines: str) -> dict[str, Column]:
    """Return the line item count and total quantity."""
    quantities = f"{lines}.quantity"
    return {
        "line_item_count": list_size(quantities),
        "total_quantity": list_sum_or_zero(quantities),
    }


def first_event_at(events: str, event_type: str) -> Column:
    """Return the earliest timestamp for ``event_type``. Events may be duplicated or unordered."""
    return F.array_min(
        mask_list_by_label(f"{events}.occurred_at", f"{events}.event_type", event_type)
    )


def drop_list_columns(df: DataFrame) -> DataFrame:
    """Drop all array columns."""
    return df.drop(
        *(field.name for field in df.schema if isinstance(field.dataType, ArrayType))
    )
