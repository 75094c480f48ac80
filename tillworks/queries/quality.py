"""Data quality queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.models.observability import get_result_trends
from tillworks.plans.clickstream import filter_loaded_before
from tillworks.plans.scheduled import ScheduledRun
from tillworks.quality import freshness, routine, tally
from tillworks.quality.checks import AcceptedValues, RowCheck, Unique
from tillworks.quality.report import (
    FailureCallback,
    build_quality_report,
    read_recorded_results,
)
from tillworks.reports import observability
from tillworks.settings import DEFAULT_SETTINGS, Settings
from tillworks.sources.raw import RawTables
from tillworks.sources.store import TableStore
from tillworks.warehouse import Warehouse

_RESULT_COLUMNS = ("check_type", "severity", "failures", "status")


def orphan_key_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return rows whose foreign key has no match in the parent table."""
    return tally.find_orphans(
        Warehouse(spark, raw_dir).table, routine.RELATIONSHIP_CHECKS
    )


def duplicate_key_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return duplicate keys, such as those from retried orders and repeated votes."""
    return Unique.failures(Warehouse(spark, raw_dir).table, routine.UNIQUE_KEY_CHECKS)


def accepted_values_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return status and type values outside the accepted values, with occurrence counts."""
    return AcceptedValues.failures(
        Warehouse(spark, raw_dir).table, routine.ACCEPTED_VALUES_CHECKS
    )


def row_rule_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return rows that violate an accounting identity, timestamp ordering or range constraint."""
    return RowCheck.failures(Warehouse(spark, raw_dir).table, routine.ROW_RULE_CHECKS)


def data_test_run(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    on_failure: FailureCallback | None = None,
) -> DataFrame:
    """Run all routine checks, append the results to ``test_history`` and log whether any failed."""
    report = build_quality_report(
        spark, Warehouse(spark, raw_dir).table, routine.ROUTINE_CHECKS
    )
    report.record(TableStore(spark, warehouse_dir))
    report.notify(on_failure)
    return report.results.select("check_name", *_RESULT_COLUMNS)


def full_check_suite(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    on_failure: FailureCallback | None = None,
) -> DataFrame:
    """Run every declared check on all staging views and built tables, and record the results.

    Validates the tables published in ``warehouse_dir``, building them first if any is missing. The
    ``subject`` column holds the checked columns or the rule number. Also writes ``skipped_checks``.
    """
    report = ScheduledRun(
        spark, raw_dir, TableStore(spark, warehouse_dir), settings
    ).test_everything()
    report.notify(on_failure)
    subject = F.split_part("check_name", F.lit("."), F.lit(2)).alias("subject")
    return report.results.select("check_name", "table_name", subject, *_RESULT_COLUMNS)


def check_history_report(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    first_run_at: datetime = datetime(2025, 5, 1),
) -> DataFrame:
    """Return the latest and previous result of each check from ``test_history``.

    First records two runs, unless they already exist: all routine checks with web events limited to
    those loaded before ``first_run_at``, then the web event checks on all events as of
    ``settings.as_of``. Also writes ``check_summary``, ``check_counts`` and ``check_issues``.
    """
    warehouse = Warehouse(spark, raw_dir)
    store = TableStore(spark, warehouse_dir)

    def get_table_as_of_first_run(name: str) -> DataFrame:
        df = warehouse.table(name)
        return (
            filter_loaded_before(df, first_run_at) if name == "stg_web_events" else df
        )

    event_checks = [
        check for check in routine.ROUTINE_CHECKS if check.table == "stg_web_events"
    ]
    for run_at, get_table, checks in (
        (first_run_at, get_table_as_of_first_run, routine.ROUTINE_CHECKS),
        (settings.as_of, warehouse.table, event_checks),
    ):
        build_quality_report(spark, get_table, checks).record(
            store, f"{run_at:%Y%m%dT%H%M%S}", run_at
        )

    latest_df = store.replace(
        "check_trends", get_result_trends(read_recorded_results(store))
    )
    store.replace_all(
        check_summary=observability.build_quality_summary(latest_df),
        check_counts=observability.count_quality_tests(latest_df),
        check_issues=observability.get_quality_issues(latest_df),
    )
    return latest_df.select(
        F.col("test_name").alias("check_name"),
        F.col("test_type").alias("check_type"),
        *("severity", "status", "failures", "last_run_at", "is_failing", "is_warning"),
        *("runs_recorded", "previous_status", "previous_failures"),
    )


def source_freshness(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the latest timestamp in each monitored source and its age in seconds."""
    sources = freshness.get_monitored_sources(RawTables(spark, raw_dir))
    return freshness.source_freshness(sources, settings.as_of)


def latest_test_results(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the latest recorded result of each test. Also writes ``test_result_counts``."""
    store = TableStore(spark, warehouse_dir)
    latest_df = store.replace(
        "latest_test_results", Warehouse(spark, raw_dir).latest_test_results
    )
    store.replace("test_result_counts", observability.count_quality_tests(latest_df))
    return latest_df


def quality_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count tests in total and by latest result: passed, failed or warned."""
    return observability.build_quality_summary(
        Warehouse(spark, raw_dir).latest_test_results
    )


def quality_issues(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return tests whose latest result is a failure or a warning, with failures first."""
    return observability.get_quality_issues(
        Warehouse(spark, raw_dir).latest_test_results
    )
