"""Helpers for building small raw tables from individual rows."""

from __future__ import annotations

import os
from datetime import datetime
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.sources.schemas import RAW_SCHEMAS, REQUIRED_TABLE_SCHEMAS

parse_ts = datetime.fromisoformat


@cache
def arrow_schema(table: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(RAW_SCHEMAS[table]))


class RawLayerBuilder:
    """Builds a raw layer, writing one Parquet file per call. Omitted columns default to null."""

    def __init__(self, root_dir: Path) -> None:
        self.dir = str(root_dir)
        self._folder = root_dir
        self._files = 0
        for table in REQUIRED_TABLE_SCHEMAS:
            (root_dir / f"{table}.parquet").mkdir(parents=True)

    def add(self, table: str, *rows: dict) -> None:
        self._files += 1
        path = self._folder / f"{table}.parquet" / f"part-{self._files:04}.parquet"
        path.parent.mkdir(exist_ok=True)
        # A streaming file source skips hidden files and reads the rest in modification time order.
        temp_path = path.with_name(f".{path.name}")
        pq.write_table(pa.Table.from_pylist(list(rows), arrow_schema(table)), temp_path)
        mtime = self._folder.stat().st_ctime + self._files
        os.utime(temp_path, (mtime, mtime))
        temp_path.rename(path)

    def add_records(self, kind: str, **fields_by_id: dict | None) -> None:
        self.add("raw_records", *_packed(kind, fields_by_id))

    def add_lookups(self, kind: str, **fields_by_id: dict | None) -> None:
        self.add("raw_lookups", *_packed(kind, fields_by_id))


def _packed(kind: str, fields_by_id: dict[str, dict | None]) -> list[dict]:
    return [
        {"id": record_id, "kind": kind, kind: fields}
        for record_id, fields in fields_by_id.items()
    ]
