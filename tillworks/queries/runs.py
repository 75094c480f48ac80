"""Warehouse pipeline runs, snapshots and run history queries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.dates import timestamp_ntz_lit
from tillworks.models.inventory import dim_inventory_level
from tillworks.plans import trial
from tillworks.plans.build import publish
from tillworks.plans.increment import RUN_LOG_TABLE, IncrementalRun
from tillworks.plans.scheduled import STEPS, ScheduledRun
from tillworks.plans.snapshots import take_snapshot
from tillworks.quality.report import FailureCallback
from tillworks.reports import observability
from tillworks.settings import DEFAULT_SETTINGS, Settings
from tillworks.sources.store import TableStore
from tillworks.warehouse import Warehouse

# Loads that bootstrap a new warehouse, as (arrival cutoff, lookback in days) pairs.
INITIAL_INCREMENTAL_LOADS = (
    (datetime(2025, 4, 1), 0),
    (datetime(2025, 5, 1), 0),
    (datetime(2025, 6, 1), 7),
    (None, 7),
)


def scheduled_warehouse_run(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    step: str | None = None,
    on_failure: FailureCallback | None = None,
) -> DataFrame:
    """Run the snapshot, build and test steps, or a single ``step``, and return row counts.

    Failing checks are logged as a failed run, but tables are not rolled back. If a step fails on
    all three attempts, its error is raised.
    """
    run = ScheduledRun(spark, raw_dir, TableStore(spark, warehouse_dir), settings)
    result = run.run([step] if step else STEPS)
    if result.error:
        raise result.error
    if on_failure and result.failed_checks:
        on_failure(result.failed_checks)
    return run.row_counts(result.completed)


def scheduled_incremental_run(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    calls: Sequence[tuple[datetime | None, int]] = (),
    on_failure: FailureCallback | None = None,
) -> DataFrame:
    """Incrementally update the snapshots and clickstream, run checks and return the run log.

    Each entry in ``calls`` defines one load as a cutoff (or None) and a lookback in days. By
    default, a new warehouse is bootstrapped month by month and an existing one gets a single load.
    Failing checks do not stop subsequent loads.
    """
    store = TableStore(spark, warehouse_dir)
    run = IncrementalRun(spark, raw_dir, store)
    for load_args in calls or (
        INITIAL_INCREMENTAL_LOADS[-1:]
        if store.exists(RUN_LOG_TABLE)
        else INITIAL_INCREMENTAL_LOADS
    ):
        run.call(*load_args).notify(on_failure)
    return store.read(RUN_LOG_TABLE).drop("run_status")


def sampled_trial_build(
    spark: SparkSession,
    raw_dir: str,
    trial_dir: str | None = None,
    target: str = "dev",
    production_dirs: tuple[str, ...] = (),
    on_failure: FailureCallback | None = None,
) -> DataFrame:
    """Stage and validate the main sources outside production, limited to 1,000 rows each.

    Sampling breaks referential integrity, so failed relationship checks only warn. The ``prod``
    target disables the limit. ``trial_dir`` must be outside ``raw_dir`` and all ``production_dirs``.
    """
    store = trial.create_trial_store(spark, trial_dir, (raw_dir, *production_dirs))
    warehouse = Warehouse(spark, raw_dir, row_cap=trial.get_row_limit(target))
    return trial.run_trial(warehouse, store, on_failure)


def customer_accounts_snapshot(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge account extracts into their SCD Type 2 history, versioned by update timestamp."""
    store = TableStore(spark, warehouse_dir)
    return take_snapshot(
        Warehouse(spark, raw_dir), store, "customer_accounts_snapshot"
    ).select(
        "account_id",
        "customer_id",
        "account_email",
        "account_status",
        "account_type",
        "valid_from",
        "valid_to",
    )


def products_snapshot(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge product extracts into their SCD Type 2 history, adding a version for every change."""
    store = TableStore(spark, warehouse_dir)
    return take_snapshot(Warehouse(spark, raw_dir), store, "products_snapshot").select(
        "product_id",
        "product_name",
        "product_type",
        "product_description",
        "product_price",
        "valid_from",
        "valid_to",
    )


def inventory_levels_snapshot(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge inventory extracts into their SCD Type 2 history, tracking quantity and reorder point."""
    store = TableStore(spark, warehouse_dir)
    history = take_snapshot(
        Warehouse(spark, raw_dir), store, "inventory_levels_snapshot"
    )
    return dim_inventory_level(history)


def run_health(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return model and test counts by status, duration and success for each warehouse run."""
    return Warehouse(spark, raw_dir).run_health


def run_summary(
    spark: SparkSession, raw_dir: str, since: datetime | None = None
) -> DataFrame:
    """Summarize run success rate, failures and average duration, optionally from ``since`` onward."""
    runs = Warehouse(spark, raw_dir).run_health
    return observability.build_pipeline_summary(
        _filter_since(runs, "started_at", since)
    )


def model_executions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the duration and status of each execution of the warehouse's own models."""
    return Warehouse(spark, raw_dir).model_executions


def execution_summary(
    spark: SparkSession, raw_dir: str, since: datetime | None = None
) -> DataFrame:
    """Summarize model success rate and average duration, optionally from ``since`` onward."""
    executions = Warehouse(spark, raw_dir).model_executions
    return observability.compute_execution_totals(
        _filter_since(executions, "executed_at", since)
    )


def slowest_models(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank the warehouse's models by average build time. Also writes ``model_executions``."""
    warehouse = Warehouse(spark, raw_dir)
    publish(warehouse, TableStore(spark, warehouse_dir), "model_executions")
    return observability.rank_models_by_build_time(warehouse.model_executions)


def _filter_since(
    df: DataFrame, timestamp_col: str, since: datetime | None
) -> DataFrame:
    return (
        df
        if since is None
        else df.filter(F.col(timestamp_col) >= timestamp_ntz_lit(since))
    )
