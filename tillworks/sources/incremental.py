"""In-place updates of a partitioned Parquet table. Only one writer may run at a time.

Insert-only partitions get new files appended, while partitions with updates or deletes are
rewritten. Both are written to a temporary folder first, because the commit is not atomic across
partitions: a job that fails midway would otherwise lose the rows it needs to retry. The next
writer completes any interrupted commit.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence
from dataclasses import replace
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.functions.columns import ColumnOrName
from tillworks.operators.joins import bloom_anti_join, bloom_semi_join
from tillworks.operators.ranking import deduplicate
from tillworks.operators.summaries import union_all
from tillworks.scratch import materialize
from tillworks.sources.files import HadoopPath
from tillworks.sources.store import TableLayout, TableStore, create_layout_writer


def get_partition_values(df: DataFrame, column: str) -> set[str]:
    """Return the distinct values of a partition column as strings, one per partition directory."""
    values = df.select(column).distinct().select(F.col(column).cast("string"))
    return {value for (value,) in values.collect()}


class IncrementalTable:
    """A table that batch and streaming jobs upsert into. The partition column must not be null."""

    def __init__(self, store: TableStore, name: str, layout: TableLayout) -> None:
        self.store = store
        self.name = name
        self.layout = layout
        self._note = HadoopPath(store.spark, f"{store.path(name)}/_pending.json")

    def read(self) -> DataFrame:
        """Read the table without running recovery. Writers should use ``open``."""
        return self.store.read(self.name)

    def open(self) -> DataFrame | None:
        """Complete any interrupted commit and return the table, or None if it does not exist."""
        self.store.finish_replacement(self.name)
        if self._note.has_content():
            self._swap_in(**json.loads(self._note.read_text()))
        return self.read() if self.store.exists(self.name) else None

    def partitions(self) -> list[str]:
        """List the partition directories' values as strings. May include empty partitions."""
        return list(self._directories(self.store.path(self.name)))

    def is_in(self, partitions: Collection[str]) -> Column:
        """Return a predicate that prunes the scan to the given partitions."""
        return F.col(self.layout.partition_by).cast("string").isin(list(partitions))

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the entire table."""
        return self.store.replace(self.name, df, self.layout)

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        prefer: Sequence[ColumnOrName] = (),
        delete_where: Column | None = None,
        within: Collection[str] | None = None,
    ) -> None:
        """Insert ``df``, replacing existing rows with the same keys in any partition.

        Existing keys are scanned but not shuffled, so shuffle size scales with the batch rather
        than the table. The table schema evolves to match ``df``. Unaffected partitions keep their
        files: added columns read as null there, and dropped columns are no longer read. The only
        schema change that forces a full rewrite is re-adding a dropped column, whose stale values
        must be cleared.

        Args:
            df: The incoming rows. Keys must not be null.
            keys: The join keys used to match existing rows.
            prefer: Sort order for resolving conflicts between existing and incoming rows; the
                first row is kept. By default the incoming row is kept.
            delete_where: Predicate marking incoming rows as deletes of their key.
            within: The only partitions that can contain the keys, if known, for partition pruning.
        """
        keys = list(keys)
        partition_column = self.layout.partition_by
        target_df = self.open()
        if target_df is None:
            self.replace(_exclude_rows(df, delete_where))
            return
        needs_full_rewrite = self._lingers_in_files(
            set(df.columns) - set(target_df.columns)
        )
        target_df = _conform_to_schema(target_df, df.schema)

        with self.store.working_folder() as temp_path:
            folders = [upserts_path := f"{temp_path}/arrivals"]
            # If every incoming row is kept, write the batch only once, as the final data files.
            keeps_all_rows = not prefer and delete_where is None
            if keeps_all_rows:
                create_layout_writer(df, self.layout).parquet(upserts_path)
                incoming_df = self.store.spark.read.schema(df.schema).parquet(
                    upserts_path
                )
            else:
                incoming_df = materialize(df, f"{temp_path}/incoming")
            pruned_df = (
                target_df if within is None else target_df.where(self.is_in(within))
            )
            materialize_candidates = partial(
                materialize, path=f"{temp_path}/candidates"
            )
            matched_df = bloom_semi_join(
                pruned_df.select(*{*keys, partition_column}),
                incoming_df,
                keys,
                materialize_candidates,
            )
            matched_df = materialize(matched_df, f"{temp_path}/matched")
            outdated = (
                self.partitions()
                if needs_full_rewrite
                else get_partition_values(matched_df, partition_column)
            )

            affected_df = target_df.where(self.is_in(outdated))
            if prefer and outdated:
                conflicting_df = affected_df.join(matched_df, keys, "left_semi")
                incoming_df = deduplicate(
                    incoming_df.unionByName(conflicting_df), keys, prefer
                )
            if not keeps_all_rows:
                create_layout_writer(
                    _exclude_rows(incoming_df, delete_where), self.layout
                ).parquet(upserts_path)
            if outdated:
                folders.append(f"{temp_path}/bystanders")
                unchanged_df = bloom_anti_join(affected_df, matched_df, keys)
                create_layout_writer(
                    unchanged_df, replace(self.layout, gather=False)
                ).parquet(folders[-1])
            self._commit(folders, df.schema, outdated)

    def rewrite(self, df: DataFrame, partitions: Collection[str]) -> None:
        """Clear the given partitions and insert ``df``, which may safely be derived from them."""
        with self.store.working_folder() as temp_path:
            create_layout_writer(df, self.layout).parquet(temp_path)
            self._commit([temp_path], df.schema, partitions)

    def _commit(
        self, folders: list[str], schema: StructType, outdated: Collection[str]
    ) -> None:
        pending_commit = {
            "folders": folders,
            "schema": schema.jsonValue(),
            "outdated": [*outdated],
        }
        self._note.write_text(json.dumps(pending_commit))
        self._swap_in(**pending_commit)

    def _swap_in(self, folders: list[str], schema: dict, outdated: list[str]) -> None:
        """Apply a pending commit from its temporary folders to the table. Idempotent."""
        spark = self.store.spark
        new_schema = StructType.fromJson(schema)
        partitions_to_overwrite = set()
        for folder in folders:
            for value, directory in self._directories(folder).items():
                if value in outdated:
                    partitions_to_overwrite.add(value)
                else:
                    source_path = HadoopPath(spark, f"{folder}/{directory}")
                    source_path.move_files_into(
                        f"{self.store.path(self.name)}/{directory}"
                    )
        if partitions_to_overwrite:
            df = union_all(
                spark.read.schema(new_schema).parquet(folder) for folder in folders
            )
            self.store.replace_partitions(
                self.name, df, replace(self.layout, gather=False)
            )
        if self.store.schema(self.name).names != new_schema.names:
            self._publish_columns(new_schema)
        for partition_to_truncate in set(outdated) - partitions_to_overwrite:
            self.store.empty_partition(self.name, self.layout, partition_to_truncate)
        self._note.write_text("")

    def _publish_columns(self, schema: StructType) -> None:
        """Save the schema and write ``_common_metadata``, which plain Parquet readers use for it."""
        file_schema = StructType(
            [field for field in schema if field.name != self.layout.partition_by]
        )
        metadata_buffer = pa.BufferOutputStream()
        pq.write_metadata(to_arrow_schema(file_schema), metadata_buffer)
        metadata_path = f"{self.store.path(self.name)}/_common_metadata"
        HadoopPath(self.store.spark, metadata_path).write_bytes(
            metadata_buffer.getvalue().to_pybytes()
        )
        self.store.save_schema(self.name, schema)

    def _directories(self, folder: str) -> dict[str, str]:
        prefix = f"{self.layout.partition_by}="
        names = HadoopPath(self.store.spark, folder).children()
        return {
            unquote(n.removeprefix(prefix)): n for n in names if n.startswith(prefix)
        }

    def _lingers_in_files(self, added_columns: set[str]) -> bool:
        if not added_columns or self.read().isEmpty():
            return False
        merged_schema_df = self.store.spark.read.parquet(
            self.store.path(self.name), mergeSchema=True
        )
        return not added_columns.isdisjoint(merged_schema_df.columns)


def _exclude_rows(df: DataFrame, condition: Column | None) -> DataFrame:
    return df if condition is None else df.where(~condition)


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns in ``schema``, filling missing ones with nulls."""
    missing_fields = [field for field in schema if field.name not in df.columns]
    null_columns = {
        field.name: F.lit(None).cast(field.dataType) for field in missing_fields
    }
    return df.withColumns(null_columns).select(*schema.names)
