"""Incremental maintenance of the three SCD Type 2 history tables.

These are the only tables that cannot be rebuilt once old extracts are deleted. Open versions are
stored in one partition, and each run adds a partition with the versions it closed. A run therefore
reads and rewrites only the current versions, regardless of how large the history grows.
"""

from __future__ import annotations

import json
import logging
from datetime import datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.concurrency import run_concurrently
from tillworks.functions.dates import timestamp_ntz_lit
from tillworks.models import histories
from tillworks.operators.history import EXTRACTED_AT
from tillworks.operators.summaries import union_all
from tillworks.sources.incremental import IncrementalTable
from tillworks.sources.store import TableLayout, TableStore
from tillworks.tables import TABLES_BY_NAME
from tillworks.warehouse import Warehouse

log = logging.getLogger(__name__)

# History table name -> (staging view containing its extracts, merge function).
SNAPSHOTS = {
    "customer_accounts_snapshot": (
        "stg_account_extracts",
        histories.customer_accounts_snapshot,
    ),
    "products_snapshot": ("stg_product_extracts", histories.products_snapshot),
    "inventory_levels_snapshot": (
        "stg_stock_extracts",
        histories.inventory_levels_snapshot,
    ),
}

_PARTITION_COLUMN = "versions"
_OPEN_PARTITION = "open"
_LAYOUT = TableLayout(_PARTITION_COLUMN, gather=False)


def take_snapshot(
    warehouse: Warehouse, store: TableStore, name: str, before: datetime | None = None
) -> DataFrame:
    """Merge new or changed extracts into a history table and return the full history.

    Keys are evaluated independently, so a late-arriving extract still opens versions for keys that
    have no newer version. Rows that predate their key's open version, and would have opened a
    version had they arrived on time, are quarantined in ``<name>_late`` and their count is logged.
    If ``before`` is set, extracts taken at or after that time are ignored.
    """
    view_name, merge_fn = SNAPSHOTS[name]
    extracts_df = warehouse.table(view_name)
    if before is not None:
        extracts_df = extracts_df.filter(
            F.col(EXTRACTED_AT) < timestamp_ntz_lit(before)
        )
    table = IncrementalTable(store, name, _LAYOUT)
    checkpoint = store.note(f"{name}.extracts")
    existing_df = table.open()
    source_checksums = _compute_checksums(extracts_df)
    has_checkpoint = existing_df is not None and checkpoint.has_content()
    merged_checksums = json.loads(checkpoint.read_text()) if has_checkpoint else {}
    pending_timestamps = [
        ts
        for ts, checksum in source_checksums.items()
        if merged_checksums.get(ts) != checksum
    ]

    if existing_df is None:
        table.replace(_with_partition_column(merge_fn(None, extracts_df)))
    elif pending_timestamps:
        updates_df = extracts_df.filter(
            F.col(EXTRACTED_AT)
            >= timestamp_ntz_lit(datetime.fromisoformat(min(pending_timestamps)))
        )
        table.rewrite(
            _with_partition_column(
                merge_fn(existing_df.filter(table.is_in([_OPEN_PARTITION])), updates_df)
            ),
            [_OPEN_PARTITION],
        )
        if not has_checkpoint or min(pending_timestamps) < max(
            merged_checksums, default=""
        ):
            _quarantine_late_rows(store, name, updates_df)
    checkpoint.write_text(json.dumps(merged_checksums | source_checksums))
    return read_history(store, name)


def take_snapshots(
    warehouse: Warehouse, store: TableStore, before: datetime | None = None
) -> None:
    """Update all history tables concurrently."""
    run_concurrently(
        warehouse.spark,
        partial(take_snapshot, warehouse, store, before=before),
        SNAPSHOTS,
    )


def count_versions(store: TableStore) -> int:
    """Return the total number of versions across all history tables."""
    history_dfs = (IncrementalTable(store, name, _LAYOUT).open() for name in SNAPSHOTS)
    version_dfs = [df.select(_PARTITION_COLUMN) for df in history_dfs if df is not None]
    return union_all(version_dfs).count() if version_dfs else 0


def register_histories(warehouse: Warehouse, store: TableStore) -> None:
    """Register existing history tables so the warehouse reads them instead of the extracts."""
    for name in SNAPSHOTS:
        if IncrementalTable(store, name, _LAYOUT).open() is not None:
            warehouse.use(name, read_history(store, name))


def read_history(store: TableStore, name: str) -> DataFrame:
    """Read all versions from a history table, without the partition column."""
    return store.read(name).drop(_PARTITION_COLUMN)


def _compute_checksums(extracts_df: DataFrame) -> dict[str, int]:
    """Return a checksum per extract timestamp, used to detect rows added to an extract."""
    checksums_df = extracts_df.groupBy(EXTRACTED_AT).agg(
        F.bit_xor(F.xxhash64(*extracts_df.columns))
    )
    return {ts.isoformat(): checksum for ts, checksum in checksums_df.collect()}


def _quarantine_late_rows(store: TableStore, name: str, extracts_df: DataFrame) -> None:
    """Replay the history and extracts in time order, and quarantine versions the history lacks."""
    _, merge_fn = SNAPSHOTS[name]
    history_df = read_history(store, name)
    late_table = f"{name}_late"
    key_columns = [*TABLES_BY_NAME[name].key[:-1], EXTRACTED_AT]
    replayed_df = merge_fn(
        None,
        history_df.select(*extracts_df.columns)
        .union(extracts_df)
        .dropDuplicates(key_columns),
    )
    late_df = replayed_df.join(history_df, key_columns, "left_anti").select(
        *extracts_df.columns
    )
    if store.exists(late_table):
        late_df = late_df.union(store.read(late_table)).dropDuplicates(key_columns)
    if late_count := store.replace(late_table, late_df).count():
        log.warning(
            "%d rows came too late for %s, and are in %s", late_count, name, late_table
        )


def _with_partition_column(versions_df: DataFrame) -> DataFrame:
    closed_partition = f"closed_{uuid4().hex}"
    return versions_df.withColumn(
        _PARTITION_COLUMN,
        F.when(F.col("is_current"), _OPEN_PARTITION).otherwise(closed_partition),
    )
