"""Helpers for collecting and comparing query results."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillworks.queries.plain_sql import render_sql
from tillworks.sources.schemas import REQUIRED_TABLE_SCHEMAS

SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as tuples, sorted ascending with nulls first."""
    return sort_rows(tuple(row) for row in df.select(*columns or df.columns).collect())


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each key to its column value, or to a tuple for several columns. Keys must be unique."""
    collected = rows(df, key, *columns)
    by_key = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in collected}
    assert len(by_key) == len(collected)
    return by_key


def sort_rows(tuples: Iterable[tuple]) -> list[tuple]:
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def assert_matches_reference_sql(
    result_df: DataFrame, query_name: str, raw_dir: str, may_have_more: bool = False
) -> None:
    """Assert that columns, types and rows match the query's reference SQL over the same tables.

    If ``may_have_more`` is set, extra columns in the result are ignored.
    """
    with duckdb.connect() as connection:
        for table in REQUIRED_TABLE_SCHEMAS:
            path = Path(raw_dir, f"{table}.parquet")
            parts = path.glob("*.parquet") if path.is_dir() else [path]
            if files := [str(part) for part in parts]:
                connection.read_parquet(files).create_view(table)
        relation = connection.sql(render_sql(query_name))
        duckdb_types = [str(dtype).lower() for dtype in relation.types]
        expected_dtypes = [
            (n, SPARK_TYPES.get(dtype, dtype))
            for n, dtype in zip(relation.columns, duckdb_types)
        ]
        expected = sort_rows(relation.fetchall())

    if may_have_more:
        result_df = result_df.select(*dict(expected_dtypes))
    assert result_df.dtypes == expected_dtypes
    actual = rows(result_df)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _values_match(value: object, wanted: object) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return value == wanted
