from __future__ import annotations

from datetime import datetime, timedelta

import duckdb
import pytest

from tests.support.compare import assert_matches_reference_sql, rows
from tests.support.plans import files_by_partition
from tests.support.raw_data import parse_ts
from tillworks.plans.clickstream import FACT_TABLE
from tillworks.plans.increment import RUN_LOG_TABLE, IncrementalRun
from tillworks.plans.snapshots import SNAPSHOTS, read_history
from tillworks.quality.report import HISTORY_TABLE
from tillworks.queries import runs
from tillworks.queries.plain_sql import render_sql
from tillworks.sources.incremental import IncrementalTable
from tillworks.sources.store import TableStore


def replay_expected_log(input_dir: str) -> list[tuple]:
    """Return the expected run log by replaying the four initial loads into an in-memory dict."""
    stored_events: dict[str, tuple] = {}
    run_log, version_count = [], 0
    for run_number, (cutoff, lookback_days) in enumerate(
        runs.INITIAL_INCREMENTAL_LOADS, 1
    ):
        with duckdb.connect() as connection:
            for table, ts_column in [
                ("web_events", "loaded_at"),
                ("extracts", "extracted_at"),
                ("sessions", "null"),
            ]:
                cutoff_filter = f"coalesce({ts_column} < timestamp '{cutoff or datetime.max}', true)"
                connection.sql(
                    f"from '{input_dir}/raw_{table}.parquet' where {cutoff_filter}"
                ).create_view(f"raw_{table}")
            event_rows = connection.sql(
                f"from ({render_sql('_event_copies')}) order by place desc"
            ).fetchall()
            valid_session_ids = {
                None,
                "",
                *(row[0] for row in connection.sql("from raw_sessions").fetchall()),
            }
            new_versions = (
                sum(
                    len(connection.sql(render_sql(name)).fetchall())
                    for name in SNAPSHOTS
                )
                - version_count
            )
        watermark = max((event[7] for event in stored_events.values()), default=None)
        batch = {
            row[0]: row[:10]
            for row in event_rows
            if not watermark or row[7] > watermark - timedelta(lookback_days)
        }
        inserted = len(batch.keys() - stored_events.keys())
        updated = sum(
            stored_events.get(key, event) != event for key, event in batch.items()
        )
        stored_events, version_count = (
            stored_events | batch,
            version_count + new_versions,
        )
        orphans = sum(
            event[1] not in valid_session_ids for event in stored_events.values()
        )
        run_log.append(
            (
                run_number,
                lookback_days,
                watermark,
                inserted,
                updated,
                new_versions,
                len(stored_events),
                orphans,
            )
        )
    return run_log


def test_initial_loads_match_replay_and_rerun_is_idempotent(spark, data_dir, store):
    sample_dir = str(data_dir / "sf0.01")
    expected_log = replay_expected_log(sample_dir)
    assert (
        rows(runs.scheduled_incremental_run(spark, sample_dir, store.folder))
        == expected_log
    )
    assert any(entry[4] for entry in expected_log)

    files_before = files_by_partition(store.path(FACT_TABLE))
    *previous_runs, last_run = rows(
        runs.scheduled_incremental_run(spark, sample_dir, store.folder)
    )
    assert (previous_runs, last_run[3:]) == (
        expected_log,
        (0, 0, 0, *expected_log[-1][6:]),
    )
    assert files_by_partition(store.path(FACT_TABLE)) == files_before
    assert store.read(HISTORY_TABLE).count() == 5 * 6
    for name in SNAPSHOTS:
        assert_matches_reference_sql(
            read_history(store, name), name, sample_dir, may_have_more=True
        )


@pytest.mark.parametrize(
    ("owner", "method", "target"),
    [(IncrementalTable, "upsert", None), (TableStore, "append_once", RUN_LOG_TABLE)],
)
def test_interrupted_run_resumes_with_same_metrics(
    spark, raw, store, break_off, owner, method, target
):
    def event(event_id: str, day: int, **fields) -> dict:
        timestamp = datetime(2025, 3, day)
        return {
            "id": event_id,
            "session_id": "gone",
            "occurred_at": timestamp,
            "loaded_at": timestamp,
            **fields,
        }

    run = IncrementalRun(spark, raw.dir, store)
    raw.add("raw_web_events", event("e1", 5), event("e2", 6, session_id=""))
    run.call()
    raw.add("raw_web_events", event("e1", 7), event("late", 5), event("too late", 4))
    product = {"entity_id": "p1", "kind": "product", "warehouse_id": ""}
    raw.add("raw_extracts", product | {"extracted_at": parse_ts("2025-03-07")})

    break_off(
        owner,
        method,
        when=lambda _, name, *__: target is None or name == target,
        after=True,
    )
    with pytest.raises(OSError):
        run.call(lookback_days=2)
    run.call(lookback_days=2)
    assert rows(store.read(RUN_LOG_TABLE)) == [
        (1, 0, None, 2, 0, 0, 2, 1, "pass"),
        (2, 2, parse_ts("2025-03-06"), 1, 1, 1, 3, 2, "pass"),
    ]
