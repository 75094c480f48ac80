"""Copy the sample tables, injecting every data quality issue that the sources do not rule out.

The corruption is synthetic: nulls at every nesting level, blank and inconsistently cased strings,
one hot key per foreign key column, tied and sub-second timestamps, negative amounts, and duplicate
rows and array elements.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support.raw_data import RawLayerBuilder
from tillworks.sources.schemas import REQUIRED_TABLE_SCHEMAS

# Columns that identify a row (together with its first column), and columns that are never null.
UNCORRUPTED_COLUMNS = {"kind", "warehouse_id", "extracted_at", "batch_id", "target"}
NON_NULL_COLUMNS = {"loaded_at", "occurred_at", "started_at", "ordered_at", "order_id"}

# The first timestamp falls in a daylight saving gap of the time zone that the tests run in.
EDGE_CASE_TIMESTAMPS = (
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 4, 7),
    datetime(2025, 5, 1),
)


class DataCorruptor:
    def __init__(self, seed: int) -> None:
        self._random = random.Random(seed)
        self._hot: dict[str, str] = {}

    def copy(self, source_dir: Path, target_dir: Path) -> str:
        """Write a corrupted copy of each table, with its rows shuffled across three files."""
        builder = RawLayerBuilder(target_dir)
        for table in REQUIRED_TABLE_SCHEMAS:
            rows = self._table(
                table, pq.read_table(source_dir / f"{table}.parquet").to_pylist()
            )
            self._random.shuffle(rows)
            for part in range(3):
                builder.add(table, *rows[part::3])
        return builder.dir

    def _table(self, table: str, rows: list[dict]) -> list[dict]:
        duplicate_indices = self._random.choices(
            range(len(rows) // 2), k=len(rows) // 5
        )
        if table in ("raw_orders", "raw_items"):
            corrupted = list({row["id"]: self._row(row) for row in rows}.values())
            return corrupted + [corrupted[index] for index in duplicate_indices]
        if table == "raw_web_events":
            rows = rows + [rows[index] for index in duplicate_indices]
        return [self._row(row) for row in rows]

    def _row(self, row: dict) -> dict:
        corrupted = dict(row)
        for column in list(row)[1:]:
            if column not in UNCORRUPTED_COLUMNS:
                value = self._value(column, row[column])
                corrupted[column] = (
                    row[column]
                    if value is None and column in NON_NULL_COLUMNS
                    else value
                )
        return corrupted

    def _value(self, field_name: str, value: object) -> object:
        if value is None or self._happens(0.05):
            return None
        if isinstance(value, dict):
            return {
                field: self._value(field, nested_value)
                for field, nested_value in value.items()
            }
        if isinstance(value, list):
            elements = value * self._random.choice([1, 1, 1, 1, 1, 1, 0, 2])
            return [self._value(field_name, element) for element in elements]
        if isinstance(value, str):
            if (
                field_name.endswith(("_id", "sku", "customer"))
                and value
                and self._happens(0.2)
            ):
                return self._hot.setdefault(field_name, value)
            return self._sometimes(value, "", value.upper(), f"{value} ", f"é{value}")
        if isinstance(value, datetime):
            return self._sometimes(
                value, value + timedelta(microseconds=999_999), *EDGE_CASE_TIMESTAMPS
            )
        if isinstance(value, int) and not isinstance(value, bool):
            return self._sometimes(value, 0, -value, 500, -1500)
        return value

    def _sometimes(self, value: object, *replacements: object) -> object:
        return self._random.choice(replacements) if self._happens(0.08) else value

    def _happens(self, probability: float) -> bool:
        return self._random.random() < probability
