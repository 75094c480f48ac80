"""Scheduled pipeline: take snapshots, build all tables, then run data quality checks.

Each step is idempotent and reads the persisted output of earlier steps, so it can be run on its
own, retried, or restarted after an interruption.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators.summaries import count_rows, union_tagged
from tillworks.plans.build import build_all
from tillworks.plans.retry import with_retries
from tillworks.plans.snapshots import take_snapshots, register_histories
from tillworks.quality.checks import Check, TableResolver
from tillworks.quality.full_suite import get_table_resolver, build_declared_checks
from tillworks.quality.report import SKIPPED_TABLE, QualityReport, build_quality_report
from tillworks.quality.routine import ROUTINE_CHECKS
from tillworks.settings import DEFAULT_SETTINGS, Settings
from tillworks.sources.store import TableStore
from tillworks.tables import ALL_TABLES, BUILT_TABLES, SNAPSHOT_TABLES
from tillworks.warehouse import Warehouse

log = logging.getLogger(__name__)

TEST_RESULTS_TABLE = "data_test_run"

# Steps in execution order, each with the tables it reports (display name -> table name).
STEP_TABLES = {
    "snapshot": {table.name: table.name for table in SNAPSHOT_TABLES},
    "build": {t.query or t.name: t.name for t in BUILT_TABLES if not t.is_supporting},
    "test": {TEST_RESULTS_TABLE: TEST_RESULTS_TABLE},
}
STEPS = tuple(STEP_TABLES)


@dataclass(frozen=True)
class RunOutcome:
    """The result of a pipeline run.

    Attributes:
        completed: Steps that published their tables. The test step publishes even if checks fail.
        failed_step: The step that exhausted its retries or reported failing checks.
        error: The exception raised by the failed step, if any.
        failed_checks: Names of the checks that failed.
    """

    completed: tuple[str, ...]
    failed_step: str | None = None
    error: Exception | None = None
    failed_checks: tuple[str, ...] = ()

    @property
    def is_success(self) -> bool:
        """Whether all steps ran and no check failed."""
        return self.failed_step is None

    def __str__(self) -> str:
        if self.is_success:
            return f"Warehouse run succeeded: {', '.join(self.completed)}"
        cause = self.error or f"{len(self.failed_checks)} checks failed"
        return f"Warehouse run failed at step {self.failed_step}: {cause}"


@dataclass(frozen=True)
class ScheduledRun:
    """A pipeline run that reads raw tables from ``raw_dir`` and writes its output to ``store``."""

    spark: SparkSession
    raw_dir: str
    store: TableStore
    settings: Settings = DEFAULT_SETTINGS
    row_cap: int | None = None

    def run(self, steps: Sequence[str] = STEPS) -> RunOutcome:
        """Run the steps in order, with up to three attempts each, stopping at the first failed step."""
        if unknown_steps := set(steps).difference(STEPS):
            raise ValueError(
                f"the steps are {', '.join(STEPS)}, not {', '.join(sorted(unknown_steps))}"
            )
        outcome = self._run([step for step in STEPS if step in steps])
        log.log(logging.INFO if outcome.is_success else logging.ERROR, "%s", outcome)
        return outcome

    def snapshot(self) -> None:
        """Merge new extracts into the history tables."""
        take_snapshots(self._warehouse(), self.store)

    def build(self) -> None:
        """Rebuild and overwrite every dimension, fact and mart."""
        warehouse = self._warehouse()
        register_histories(warehouse, self.store)
        build_all(warehouse, self.store)

    def test(self) -> QualityReport:
        """Run the routine checks, publish the results and append them to the results history."""
        checked_tables = {check.table for check in ROUTINE_CHECKS}
        warehouse = self.published(
            [t.name for t in BUILT_TABLES if t.name in checked_tables]
        )
        report = self._check(warehouse.table, ROUTINE_CHECKS)
        self.store.replace(TEST_RESULTS_TABLE, report.results)
        return report

    def test_everything(self) -> QualityReport:
        """Run and record the full suite of checks, building the tables first if any is missing."""
        table_names = [table.name for table in ALL_TABLES]
        if not all(map(self.store.exists, table_names)):
            self.snapshot()
            self.build()
        report = self._check(
            get_table_resolver(self.published(table_names)), build_declared_checks()
        )
        self.store.replace(SKIPPED_TABLE, report.skipped())
        return report

    def published(self, table_names: Sequence[str]) -> Warehouse:
        """Return a warehouse that reads the given tables from the store, if they exist there."""
        warehouse = self._warehouse()
        for name in filter(self.store.exists, table_names):
            warehouse.use(name, self.store.read(name))
        return warehouse

    def row_counts(self, steps: Sequence[str]) -> DataFrame:
        """Return ``step``, ``table_name`` and ``row_count`` for the steps' persisted tables."""

        def count_step_rows(step: str) -> DataFrame:
            tables = {
                label: self.store.read(name)
                for label, name in STEP_TABLES[step].items()
            }
            return count_rows(tables, "table_name", "row_count")

        return union_tagged({step: count_step_rows(step) for step in steps}, "step")

    def _run(self, steps: Sequence[str]) -> RunOutcome:
        actions = {"snapshot": self.snapshot, "build": self.build, "test": self.test}
        completed: tuple[str, ...] = ()
        for step in steps:
            try:
                report = with_retries(f"Step {step}", actions[step])
            except Exception as error:
                return RunOutcome(completed, failed_step=step, error=error)
            completed += (step,)
            if report and report.failed:
                return RunOutcome(
                    completed, failed_step=step, failed_checks=report.failed
                )
        return RunOutcome(completed)

    def _check(
        self, resolve_table: TableResolver, checks: Sequence[Check]
    ) -> QualityReport:
        is_sampled = self.row_cap is not None
        report = build_quality_report(self.spark, resolve_table, checks, is_sampled)
        report.record(self.store)
        return report

    def _warehouse(self) -> Warehouse:
        """Create a new warehouse per attempt to avoid stale references to overwritten files."""
        return Warehouse(self.spark, self.raw_dir, self.settings, self.row_cap)
