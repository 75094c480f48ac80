"""The scheduled incremental run, whose cost scales with new data rather than stored data.

It merges new extracts into the snapshot history tables and new events into the clickstream table,
runs that table's quality checks, and logs what changed. Run state is checkpointed before tables
are modified, so an interrupted run resumes with the same run number and metrics.
"""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tillworks.functions.aggregates import sum_or_zero
from tillworks.operators.joins import key_hash, bloom_semi_join, split_by_bloom_filter
from tillworks.operators.summaries import summarize
from tillworks.plans import clickstream
from tillworks.plans.snapshots import count_versions, take_snapshots
from tillworks.quality.full_suite import get_table_resolver, build_declared_checks
from tillworks.quality.report import QualityReport, build_quality_report
from tillworks.scratch import intermediates
from tillworks.sources.incremental import IncrementalTable, get_partition_values
from tillworks.sources.store import TableStore
from tillworks.warehouse import Warehouse

log = logging.getLogger(__name__)

RUN_LOG_TABLE = "incremental_run_log"
LOG_COLUMNS = {
    "run_number": "int",
    "lookback_days": "int",
    "high_water_mark": "timestamp_ntz",
    "events_inserted": "bigint",
    "events_changed": "bigint",
    "versions_opened": "bigint",
    "events_stored": "bigint",
    "orphan_events": "bigint",
    "run_status": "string",
}


@dataclass(frozen=True)
class IncrementalRun:
    """Incremental job that syncs the tables in ``store`` with the raw tables in ``raw_dir``."""

    spark: SparkSession
    raw_dir: str
    store: TableStore

    def call(
        self, cutoff: datetime | None = None, lookback_days: int = 0
    ) -> QualityReport:
        """Ingest data loaded before ``cutoff`` (all data if None) and append a row to the run log.

        Events count as new if they occurred after the high-water mark minus ``lookback_days``.
        Failed checks mark the run as failed in the report and log, but writes are not rolled back.
        """
        warehouse = Warehouse(self.spark, self.raw_dir)
        table = clickstream.get_fact_table(self.store)
        state = self._begin(table, lookback_days)
        take_snapshots(warehouse, self.store, cutoff)
        self._merge(warehouse, table, cutoff, state)

        warehouse.use(table.name, table.read())
        report = build_quality_report(
            self.spark, get_table_resolver(warehouse), build_declared_checks(table.name)
        )
        run_id = f"incremental-{state['run_number']}"
        report.record(self.store, run_id)
        metrics = state | _count_stored_events(warehouse)
        metrics["versions_opened"] = (
            count_versions(self.store) - state["versions_before"]
        )
        metrics["run_status"] = "fail" if report.failed else "pass"
        log_row = [
            F.lit(metrics[name]).cast(data_type).alias(name)
            for name, data_type in LOG_COLUMNS.items()
        ]
        self.store.append_once(
            RUN_LOG_TABLE, self.spark.range(1, numPartitions=1).select(log_row), run_id
        )
        self.store.note(RUN_LOG_TABLE).write_text("")
        level = logging.ERROR if report.failed else logging.INFO
        log.log(
            level, "Incremental call: %s", {name: metrics[name] for name in LOG_COLUMNS}
        )
        return report

    def _begin(self, table: IncrementalTable, lookback_days: int) -> dict:
        """Restore the state of an interrupted run, or initialize and checkpoint a new one."""
        checkpoint = self.store.note(RUN_LOG_TABLE)
        if checkpoint.has_content():
            return json.loads(checkpoint.read_text())
        high_water_mark = clickstream.get_high_water_mark(table)
        completed_runs = (
            self.store.read(RUN_LOG_TABLE).count()
            if self.store.exists(RUN_LOG_TABLE)
            else 0
        )
        return self._remember(
            {
                "run_number": completed_runs + 1,
                "lookback_days": lookback_days,
                "high_water_mark": high_water_mark and high_water_mark.isoformat(),
                "versions_before": count_versions(self.store),
            }
        )

    def _merge(
        self,
        warehouse: Warehouse,
        table: IncrementalTable,
        cutoff: datetime | None,
        state: dict,
    ) -> None:
        """Upsert only new or changed events, to minimize rewrites within the lookback window."""
        high_water_mark = state["high_water_mark"] and datetime.fromisoformat(
            state["high_water_mark"]
        )
        events = clickstream.filter_loaded_before(warehouse.stg.web_events, cutoff)
        events = clickstream.filter_after_high_water_mark(
            events, high_water_mark, timedelta(days=state["lookback_days"])
        )
        key = clickstream.EVENT_KEY
        with intermediates(self.spark) as save:
            batch = save(clickstream.batch_rows(events, warehouse.stg.sessions))
            stored = table.open()
            stored = batch.limit(0) if stored is None else stored
            existing_keys = save(
                bloom_semi_join(stored.select(*key, "event_date"), batch, key, save)
            )
            partitions = get_partition_values(existing_keys, "event_date")
            key_hashes = existing_keys.select(key_hash(key))
            # Only events whose ID may already exist need to be compared with stored rows.
            candidates, new_events = split_by_bloom_filter(batch, key_hashes, key)
            stored_subset, _ = split_by_bloom_filter(
                stored.filter(table.is_in(partitions)), key_hashes, key
            )
            repairs = save(clickstream.find_repairs(stored_subset, candidates))
            if "events_inserted" not in state:
                repair_counts = dict(repairs.groupBy("problem").count().collect())
                state["events_inserted"] = new_events.count() + repair_counts.get(
                    "missing", 0
                )
                state["events_changed"] = repair_counts.get("stale", 0)
                self._remember(state)
            table.upsert(
                new_events.union(repairs.select(*batch.columns)), key, within=partitions
            )

    def _remember(self, state: dict) -> dict:
        self.store.note(RUN_LOG_TABLE).write_text(json.dumps(state))
        return state


def _count_stored_events(warehouse: Warehouse) -> dict[str, int]:
    known_sessions = warehouse.stg.sessions.select(
        "session_id", F.lit(True).alias("is_known")
    )
    events_per_session = (
        warehouse.fct_web_event.groupBy("session_id")
        .count()
        .join(known_sessions, "session_id", "left")
    )
    is_orphan = (F.col("session_id") != "") & F.isnull("is_known")
    measures = {
        "events_stored": sum_or_zero("count"),
        "orphan_events": sum_or_zero("count", is_orphan),
    }
    return summarize(events_per_session, [], measures).first().asDict()
