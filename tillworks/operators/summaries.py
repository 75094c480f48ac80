"""Helpers for aggregating and for combining aggregates without a cross join."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import ColumnOrName, as_column


def summarize(
    df: DataFrame, by: Sequence[ColumnOrName], measures: Mapping[str, Column]
) -> DataFrame:
    """Compute named aggregates per group. An empty ``by`` yields exactly one row."""
    return df.groupBy(*by).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )


def summarize_by_dimensions(
    df: DataFrame,
    dimensions: Mapping[str, ColumnOrName],
    measures: Mapping[str, Column],
    overall: bool = True,
) -> DataFrame:
    """Aggregate the same measures by each dimension separately, in one pass and one shuffle.

    Groups are identified by ``dimension`` and ``dimension_value``; the grand total uses ``overall``
    and ``all``. Null dimension values are excluded.
    """
    all_dimensions = {"overall": F.lit("all"), **dimensions} if overall else dimensions
    value_cols = [
        as_column(value).cast("string").alias(name)
        for name, value in all_dimensions.items()
    ]
    unpivoted = df.unpivot(df.columns, value_cols, "dimension", "dimension_value")
    return summarize(
        unpivoted.dropna(subset="dimension_value"),
        ["dimension", "dimension_value"],
        measures,
    )


def value_counts(df: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
    """Count the rows for each non-null value of each given column."""
    dimensions = {column: column for column in columns}
    return summarize_by_dimensions(df, dimensions, {name: F.count("*")}, overall=False)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A balanced union tree keeps plan analysis time close to linear for hundreds of inputs.
    """
    dfs = list(dfs)
    if not dfs:
        raise ValueError("there is nothing to unite")
    if len(dfs) == 1:
        return dfs[0]
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(
        union_all(dfs[mid:]), allowMissingColumns=True
    )


def union_tagged(dfs: Mapping[str, DataFrame], tag: str) -> DataFrame:
    """Union DataFrames, prepending a ``tag`` column that identifies each row's source."""
    return union_all(df.select(F.lit(name).alias(tag), "*") for name, df in dfs.items())


def count_rows(dfs: Mapping[str, DataFrame], tag: str, name: str) -> DataFrame:
    """Count the rows of each DataFrame, including empty ones, in a single shuffle."""
    spark = next(iter(dfs.values())).sparkSession
    zero_counts = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(dfs))).alias(tag), F.lit(0).alias(name)
    )
    unit_counts = [
        df.select(F.lit(key).alias(tag), F.lit(1).alias(name))
        for key, df in dfs.items()
    ]
    return summarize(union_all([zero_counts, *unit_counts]), [tag], {name: F.sum(name)})


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of DataFrames that have at most one row each into exactly one row.

    An empty input yields null columns. The inputs are unioned, so they are computed concurrently.
    """
    unioned = union_all(summaries)
    return summarize(unioned, [], {name: F.max(name) for name in unioned.columns})


def attach_scalars(df: DataFrame, scalars_df: DataFrame) -> DataFrame:
    """Add the columns of a single-row DataFrame to every row, using one scalar subquery."""
    scalars = scalars_df.select(F.struct(*scalars_df.columns)).scalar()
    return df.withColumn("_scalars", scalars).select(*df.columns, "_scalars.*")
