"""A folder of Parquet tables that jobs publish to."""

from __future__ import annotations

import json
from contextlib import AbstractContextManager
from dataclasses import astuple, dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tillworks.concurrency import run_concurrently
from tillworks.scratch import new_scratch_path
from tillworks.sources.files import HadoopPath

COMPRESSION_CODEC_KEY = "spark.sql.parquet.compression.codec"


@dataclass(frozen=True)
class TableLayout:
    """The partitioning and sort order of a table's files.

    Attributes:
        partition_by: The partition column, with one directory per value.
        cluster_by: The sort columns within each file.
        gather: Whether to rebalance by the partition column before writing, so that tasks do not
            each write a small file to every partition. Unnecessary for one or two partitions.
    """

    partition_by: str
    cluster_by: tuple[str, ...] = ()
    gather: bool = True


class TableStore:
    """Reads and writes tables at ``folder/<name>.parquet``, the same layout as the raw layer.

    ``folder`` defaults to a new folder in the cluster's shared scratch space. Each table's schema
    is saved alongside its data files once the write completes. This lets readers skip schema
    inference and distinguish an empty table from an interrupted write.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/") if folder else new_scratch_path(spark)

    def path(self, name: str) -> str:
        """Return the table's path."""
        return f"{self.folder}/{name}.parquet"

    def exists(self, name: str) -> bool:
        """Return whether the table has been completely written."""
        return self._schema_file(self._location(name)).has_content()

    def schema(self, name: str) -> StructType:
        """Return the table's current schema."""
        return StructType.fromJson(
            json.loads(self._schema_file(self._location(name)).read_text())
        )

    def read(self, name: str) -> DataFrame:
        """Read the table with its current schema. Columns missing from older files are null."""
        return self._read(self._location(name), self.schema(name))

    def names(self) -> list[str]:
        """List the names of the tables in the store."""
        entries = HadoopPath(self.spark, self.folder).children()
        return [
            entry.removesuffix(".parquet")
            for entry in entries
            if entry.endswith(".parquet")
        ]

    def register(self) -> None:
        """Register each table as a temporary view of the same name, using its current schema."""
        for name in filter(self.exists, self.names()):
            self.read(name).createOrReplaceTempView(name)

    def note(self, name: str) -> HadoopPath:
        """Return the marker file for a job's in-progress operation. It is cleared on completion."""
        return HadoopPath(self.spark, f"{self.folder}/_notes/{name}")

    def replace(
        self, name: str, df: DataFrame, layout: TableLayout | None = None
    ) -> DataFrame:
        """Overwrite the entire table and return it, read back from storage.

        The existing table is kept until the new data is fully written to a temporary folder.
        ``read`` uses that folder until the copy into place completes, even if it is interrupted.
        """
        if self.exists(name):
            with self.working_folder() as temp_path:
                self._write(temp_path, df, layout)
                pending = {"aside": temp_path, "layout": layout and astuple(layout)[:2]}
                self.note(f"{name}.replacement").write_text(json.dumps(pending))
                self.finish_replacement(name)
        else:
            self._write(self.path(name), df, layout)
        return self._read(self.path(name), df.schema)

    def finish_replacement(self, name: str) -> None:
        """Complete a pending overwrite, if any, by copying the temporary data into place."""
        if pending := self._replacement(name):
            layout = pending["layout"] and TableLayout(*pending["layout"], gather=False)
            self._write(self.path(name), self.read(name), layout)
            self.note(f"{name}.replacement").write_text("")

    def replace_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Overwrite independent tables concurrently and return them, read back from storage."""
        stored_dfs = run_concurrently(
            self.spark, lambda name: self.replace(name, tables[name]), tables
        )
        return dict(zip(tables, stored_dfs))

    def append(
        self, name: str, df: DataFrame, layout: TableLayout | None = None
    ) -> None:
        """Append rows to the table, creating it if it does not exist."""
        self._prepare_append(name, df.schema)
        # With the default attempt ID of 0, the job commit would also publish the completed tasks
        # of an earlier append that was killed, duplicating their rows.
        attempt_id = uuid4().int % 2**30 + 1
        writer = create_layout_writer(df, layout).option(
            "mapreduce.job.application.attempt.id", attempt_id
        )
        writer.parquet(self.path(name), mode="append")

    def append_once(self, name: str, df: DataFrame, batch_id: str) -> None:
        """Append a batch exactly once, even across retries and interruptions.

        The rows are written to a temporary folder, marked complete, then moved into the table.
        The success marker is kept so that repeated calls with the same ``batch_id`` are idempotent.
        """
        temp_path = f"{self.folder}/_deliveries/{name}/{batch_id}"
        success_marker = HadoopPath(self.spark, f"{temp_path}/_receipt")
        if not success_marker.has_content():
            df.write.parquet(temp_path, mode="overwrite")
            success_marker.write_text(batch_id)
        self._prepare_append(name, df.schema)
        HadoopPath(self.spark, temp_path).move_files_into(self.path(name))

    def replace_partitions(self, name: str, df: DataFrame, layout: TableLayout) -> None:
        """Overwrite only the partitions present in ``df``, using dynamic partition overwrite."""
        writer = create_layout_writer(df, layout).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path(name), mode="overwrite")
        if not self.exists(name):
            self.save_schema(name, df.schema)

    def empty_partition(self, name: str, layout: TableLayout, value: str) -> None:
        """Truncate a single partition, which dynamic partition overwrite cannot do."""
        schema = self.schema(name)
        view_name = f"table_{uuid4().hex}"
        reader = self.spark.read.option("partitionOverwriteMode", "static").schema(
            schema
        )
        reader.parquet(self.path(name)).createTempView(view_name)
        empty_query = f"select {', '.join(['null'] * (len(schema) - 1))} limit 0"
        try:
            target = f"{view_name} partition ({layout.partition_by} = :value)"
            self.spark.sql(f"insert overwrite {target} {empty_query}", {"value": value})
        finally:
            self.spark.catalog.dropTempView(view_name)

    def save_schema(self, name: str, schema: StructType) -> None:
        """Save the schema to use for subsequent reads of the table."""
        self._schema_file(self.path(name)).write_text(schema.json())

    def working_folder(self) -> AbstractContextManager[str]:
        """Provide a temporary folder in the store that is deleted on success and kept on failure."""
        return HadoopPath.working_folder(self.spark, f"{self.folder}/_pending")

    def _prepare_append(self, name: str, schema: StructType) -> None:
        self.finish_replacement(name)
        if not self.exists(name):
            self.save_schema(name, schema)

    def _replacement(self, name: str) -> dict:
        marker = self.note(f"{name}.replacement")
        return json.loads(marker.read_text()) if marker.has_content() else {}

    def _location(self, name: str) -> str:
        return self._replacement(name).get("aside", self.path(name))

    def _write(self, location: str, df: DataFrame, layout: TableLayout | None) -> None:
        writer = create_layout_writer(df, layout).option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(location, mode="overwrite")
        self._schema_file(location).write_text(df.schema.json())

    def _read(self, location: str, schema: StructType) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(location)
        return df if df.columns == schema.names else df.select(*schema.names)

    def _schema_file(self, location: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{location}/_schema.json")


def create_layout_writer(df: DataFrame, layout: TableLayout | None) -> DataFrameWriter:
    """Create a writer that partitions and sorts the rows according to ``layout``."""
    if layout is None:
        return _create_writer(df)
    if layout.gather:
        # Unlike repartition, the rebalance hint splits skewed partitions across multiple tasks.
        df = df.hint("rebalance", layout.partition_by)
    sorted_df = df.sortWithinPartitions(layout.partition_by, *layout.cluster_by)
    return _create_writer(sorted_df).partitionBy(layout.partition_by)


def _create_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer using the session codec, or zstd if unset: Snappy can't compress random IDs."""
    return df.write.option(
        "compression", df.sparkSession.conf.get(COMPRESSION_CODEC_KEY, "zstd")
    )
