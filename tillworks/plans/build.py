"""Build and publish the warehouse tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tillworks.concurrency import run_concurrently
from tillworks.quality.full_suite import build_key_checks
from tillworks.quality.report import build_quality_report
from tillworks.sources.store import TableStore
from tillworks.tables import BUILD_LAYERS, TABLES_BY_NAME
from tillworks.warehouse import Warehouse


class KeyConstraintError(RuntimeError):
    """Raised when a published table has a duplicate or null key."""


def publish(warehouse: Warehouse, store: TableStore, *names: str) -> None:
    """Overwrite independent tables concurrently and register them for downstream models."""

    def write_table(name: str) -> DataFrame:
        return store.replace(name, warehouse.table(name), TABLES_BY_NAME[name].layout)

    for name, stored in zip(
        names, run_concurrently(warehouse.spark, write_table, names)
    ):
        warehouse.use(name, stored)


def build_all(warehouse: Warehouse, store: TableStore) -> None:
    """Publish every dimension, fact and mart once, in dependency order."""
    for layer in BUILD_LAYERS:
        publish(warehouse, store, *(table.name for table in layer))


def validate_keys(warehouse: Warehouse, names: Iterable[str]) -> None:
    """Raise ``KeyConstraintError`` if any given table has a duplicate or disallowed null key."""
    tables = [TABLES_BY_NAME[name] for name in names]
    checks = [
        check
        for t in tables
        for check in build_key_checks(t.name, t.key, not t.has_null_key)
    ]
    if failed := build_quality_report(warehouse.spark, warehouse.table, checks).failed:
        raise KeyConstraintError(", ".join(failed))
