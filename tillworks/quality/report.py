"""Run a suite of data quality checks, assign each a status and persist the results."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cache
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.dates import timestamp_ntz_lit
from tillworks.quality.checks import WARN, Check, Relationship, TableResolver
from tillworks.quality.tally import count_failures
from tillworks.scratch import intermediates
from tillworks.sources.store import TableStore

log = logging.getLogger(__name__)

HISTORY_TABLE = "test_history"
SKIPPED_TABLE = "skipped_checks"

_RESULTS_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ["check_name", "table_name", "check_type", "severity"], pa.string()
        ),
        "failures": pa.int64(),
        "status": pa.string(),
        "lacking_columns": pa.string(),
    }
)

# Receives the names of the failed checks so that the caller can handle them.
FailureCallback = Callable[[Sequence[str]], None]


@dataclass(frozen=True)
class QualityReport:
    """Check results, one row per check, and the names of the checks with status ``fail``."""

    results: DataFrame
    failed: tuple[str, ...]

    def record(
        self,
        store: TableStore,
        run_id: str | None = None,
        tested_at: datetime | None = None,
    ) -> None:
        """Append the results and overall run status to the history table, and log the status.

        Defaults to a new run ID and the current UTC time. The write is idempotent per ``run_id``.
        """
        run_id = run_id or uuid4().hex
        run_metadata = {
            "test_run_id": F.lit(run_id),
            "tested_at": timestamp_ntz_lit(
                tested_at or datetime.now(UTC).replace(tzinfo=None)
            ),
            "run_status": F.lit("fail" if self.failed else "pass"),
        }
        store.append_once(
            HISTORY_TABLE, self.results.withColumns(run_metadata).coalesce(1), run_id
        )
        if self.failed:
            log.error(
                "The test run failed %d checks: %s",
                len(self.failed),
                " ".join(self.failed),
            )
        else:
            log.info("The test run passed")

    def notify(self, on_failure: FailureCallback | None) -> None:
        """Invoke the failure callback, if provided, when any check failed."""
        if on_failure and self.failed:
            on_failure(self.failed)

    def skipped(self) -> DataFrame:
        """Return the skipped checks with the required columns missing from their tables."""
        skipped_df = self.results.filter(F.col("status") == "skipped")
        return skipped_df.select("check_name", "table_name", "lacking_columns")


def read_recorded_results(store: TableStore) -> DataFrame:
    """Read the history table in the staged test results schema, for the data quality reports."""
    return store.read(HISTORY_TABLE).selectExpr(
        "concat(test_run_id, '-', check_name) as test_result_id",
        "check_name as test_unique_id",
        "table_name as model_unique_id",
        "check_name as test_name",
        "check_type as test_type",
        "severity",
        "status",
        "failures",
        "tested_at as created_at",
    )


def build_quality_report(
    spark: SparkSession,
    resolve_table: TableResolver,
    checks: Sequence[Check],
    sampled: bool = False,
    by_row: bool = False,
) -> QualityReport:
    """Run all checks without failing fast, and mark each as ``pass``, ``warn`` or ``fail``.

    A check is ``skipped`` if its table is missing a required column.

    Args:
        spark: The Spark session.
        resolve_table: Returns the DataFrame for a table name.
        checks: The checks to run.
        sampled: Downgrade relationship failures to warnings, because sampling sources
            independently breaks referential integrity.
        by_row: Count every failing row instead of counting each distinct failure once.
    """
    if len({check.name for check in checks}) < len(checks):
        raise ValueError("the checks of a suite need distinct names")
    get_table = cache(resolve_table)
    missing_columns = {
        c.name: [n for n in c.needs if n not in get_table(c.table).columns]
        for c in checks
    }
    with intermediates(spark) as save:
        runnable_checks = [check for check in checks if not missing_columns[check.name]]
        failure_counts = (
            count_failures(get_table, runnable_checks, by_row, save)
            if runnable_checks
            else {}
        )
    results = [
        _build_check_result(
            c, failure_counts.get(c.name, 0), missing_columns[c.name], sampled
        )
        for c in checks
    ]
    failed_names = tuple(
        result["check_name"] for result in results if result["status"] == "fail"
    )
    return QualityReport(
        spark.createDataFrame(pa.Table.from_pylist(results, _RESULTS_SCHEMA)),
        failed_names,
    )


def _build_check_result(
    check: Check, failure_count: int, missing_columns: list[str], sampled: bool
) -> dict[str, object]:
    severity = WARN if sampled and isinstance(check, Relationship) else check.severity
    status_on_failure = "warn" if severity == WARN else "fail"
    return {
        "check_name": check.name,
        "table_name": check.table,
        "check_type": check.check_type,
        "severity": severity,
        "failures": None if missing_columns else failure_count,
        "status": (
            "skipped"
            if missing_columns
            else status_on_failure if failure_count else "pass"
        ),
        "lacking_columns": ",".join(missing_columns) or None,
    }
