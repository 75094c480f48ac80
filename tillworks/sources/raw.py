"""The raw layer: a folder with one Parquet file or directory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.lists import drop_list_columns
from tillworks.sources.files import HadoopPath
from tillworks.sources.schemas import (
    EXTRACT_COLUMNS,
    RAW_SCHEMAS,
    AUXILIARY_RECORD_SCHEMAS,
    AUXILIARY_SEED_TABLES,
)


class RawTables:
    """Reads the sources in ``folder`` using their declared schemas.

    Five tables contain multiple sources, distinguished by the ``kind`` column. ``row_cap`` is for
    trial builds: it limits each source to that many rows, keeping those with the lowest keys.
    """

    def __init__(
        self, spark: SparkSession, folder: str, row_cap: int | None = None
    ) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.row_cap = row_cap
        self._scans: dict[str, DataFrame] = {}

    def relisted(self) -> RawTables:
        """Return a new reader with a fresh file listing, to pick up newly arrived files."""
        return RawTables(self.spark, self.folder, self.row_cap)

    def has(self, name: str) -> bool:
        """Return whether the raw table exists."""
        return HadoopPath(self.spark, f"{self.folder}/{name}.parquet").exists()

    def table(self, name: str) -> DataFrame:
        """Read a raw table without transforming it."""
        return self._capped(self._scan(name))

    def records(self, kind: str) -> DataFrame:
        """Read a back-office source, flattening its struct into columns."""
        return self._unpack("raw_records", kind)

    def lookups(self, kind: str) -> DataFrame:
        """Read a lookup source, flattening its struct into columns."""
        return self._unpack("raw_lookups", kind)

    def side(self, kind: str) -> DataFrame:
        """Read an auxiliary source with its ``record_id``, which is null for seed tables."""
        if self.has(AUXILIARY_SEED_TABLES[kind]):
            return self.table(AUXILIARY_SEED_TABLES[kind]).withColumn(
                "record_id", F.lit(None).cast("bigint")
            )
        packed_df = self._scan(
            "raw_side_records"
            if kind in AUXILIARY_RECORD_SCHEMAS
            else "raw_side_lookups"
        )
        return self._capped(
            packed_df.filter(F.col("kind") == kind).select(f"{kind}.*", "record_id")
        )

    def extracts(self, kind: str) -> DataFrame:
        """Read all full extracts (snapshots) of a mutable source."""
        columns = EXTRACT_COLUMNS[kind]
        df = self._scan("raw_extracts").filter(F.col("kind") == kind)
        if "warehouse_id" not in columns:
            df = df.filter(F.col("warehouse_id") == "")
        return self._capped(df.select("entity_id", *columns, "extracted_at"))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a raw table as a streaming file source."""
        # The default maxFileAge would skip files moved in with a modification time over a week old.
        reader = self.spark.readStream.schema(RAW_SCHEMAS[name]).option(
            "maxFileAge", "36500d"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source rejects a path to a single file, but accepts a glob that matches it.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def _scan(self, name: str) -> DataFrame:
        """Read a table, reusing its file listing so that all of its sources see the same rows."""
        if name not in self._scans:
            reader = self.spark.read.schema(RAW_SCHEMAS[name])
            self._scans.setdefault(
                name, reader.parquet(f"{self.folder}/{name}.parquet")
            )
        return self._scans[name]

    def _unpack(self, name: str, kind: str) -> DataFrame:
        return self._capped(
            self._scan(name).filter(F.col("kind") == kind).select("id", f"{kind}.*")
        )

    def _capped(self, df: DataFrame) -> DataFrame:
        if self.row_cap is None:
            return df
        return df.orderBy(*drop_list_columns(df).columns).limit(self.row_cap)
