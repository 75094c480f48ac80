"""Trial builds that test a change on a sample of each source, isolated from production."""

from __future__ import annotations

import posixpath
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.lists import drop_list_columns
from tillworks.operators.summaries import count_rows
from tillworks.quality import routine
from tillworks.quality.checks import Relationship
from tillworks.quality.report import FailureCallback, build_quality_report
from tillworks.sources.files import HadoopPath
from tillworks.sources.store import TableStore
from tillworks.warehouse import Warehouse

PRODUCTION_TARGET = "prod"
TRIAL_ROW_LIMIT = 1000

TRIAL_VIEWS = (
    "stg_orders",
    "stg_order_items",
    "stg_customers",
    "stg_checkouts",
    "stg_payment_attempts",
)
TRIAL_CHECKS = (
    routine.ITEM_ORDER_CHECK,
    routine.ORDER_CUSTOMER_CHECK,
    Relationship("checkout_customer", "stg_checkouts", "customer_id", "stg_customers"),
    Relationship(
        "attempt_checkout", "stg_payment_attempts", "checkout_id", "stg_checkouts"
    ),
    replace(routine.ORDER_TOTAL_CHECK, table="stg_orders"),
)


def get_row_limit(target: str) -> int | None:
    """Return the per-source row limit for a target, or ``None`` (no limit) for production."""
    return None if target == PRODUCTION_TARGET else TRIAL_ROW_LIMIT


def create_trial_store(
    spark: SparkSession, trial_dir: str | None, production_dirs: tuple[str, ...]
) -> TableStore:
    """Create the store for all trial output, in a new directory or one outside production."""
    store = TableStore(spark, trial_dir)
    if trial_dir is None:
        return store
    trial_path = HadoopPath(spark, store.folder).qualified()
    for production_path in (
        HadoopPath(spark, directory).qualified() for directory in production_dirs
    ):
        if posixpath.commonpath([trial_path, production_path]) == posixpath.normpath(
            production_path
        ):
            raise ValueError(
                f"a trial must not write into the production folder {production_path}"
            )
    return store


def run_trial(
    warehouse: Warehouse, store: TableStore, on_failure: FailureCallback | None = None
) -> DataFrame:
    """Materialize the main staging views and check the stored copies, counting failures per row."""
    views = {name: drop_list_columns(warehouse.table(name)) for name in TRIAL_VIEWS}
    staged_tables = store.replace_all(**views)
    is_sampled = warehouse.raw.row_cap is not None
    report = build_quality_report(
        warehouse.spark, staged_tables.get, TRIAL_CHECKS, is_sampled, by_row=True
    )
    report.notify(on_failure)
    row_counts_df = count_rows(staged_tables, "table_name", "rows_checked")
    return report.results.join(row_counts_df, "table_name").select(
        "check_name", "rows_checked", "failures", "status"
    )
