"""The seven data quality check types, each implemented as a function that returns violations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.operators.joins import skew_safe_join


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Return rows where the column is null. Empty strings pass."""
    return check_expression(df, F.col(column).isNotNull())


def check_expression(df: DataFrame, condition: Column) -> DataFrame:
    """Return rows where the condition is false. Rows where it evaluates to null pass."""
    return df.filter(~condition)


def check_accepted_range(
    df: DataFrame,
    column: str,
    lowest: float | None = None,
    highest: float | None = None,
) -> DataFrame:
    """Return rows whose value is outside the inclusive bounds. Nulls pass."""
    return check_expression(df, is_in_range(column, lowest, highest))


def check_accepted_values(
    df: DataFrame, column: str, values: Sequence[object]
) -> DataFrame:
    """Return each ``bad_value`` not in ``values``, with its ``row_count``. Nulls pass."""
    invalid_df = check_expression(df, F.col(column).isin(*values))
    bad_value = F.col(column).cast("string").alias("bad_value")
    return invalid_df.groupBy(bad_value).agg(F.count("*").alias("row_count"))


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null value with its ``occurrences``."""
    return check_unique_combination(df.filter(F.col(column).isNotNull()), [column])


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each duplicated combination of column values. Nulls are treated as equal."""
    counts_df = df.groupBy(*columns).agg(F.count("*").alias("occurrences"))
    return counts_df.filter("occurrences > 1")


def check_relationships(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return child rows whose foreign key has no matching parent. Null foreign keys pass.

    The anti join runs on distinct keys, so only the missing keys are joined back to the child rows.
    """
    child_keys_df = child_df.select(foreign_key).dropna().distinct()
    missing_keys_df = child_keys_df.join(
        parent_df.select(F.col(parent_key).alias(foreign_key)).distinct(),
        foreign_key,
        "left_anti",
    )
    return skew_safe_join(child_df, missing_keys_df, [foreign_key], "left_semi")


def is_in_range(column: str, lowest: float | None, highest: float | None) -> Column:
    """Return a predicate that is false outside the inclusive bounds.

    Comparing with a ``None`` bound evaluates to null, so that bound never causes a failure.
    """
    return F.col(column).between(F.lit(lowest), F.lit(highest))
