from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_matches_reference_sql, collect_by_key, rows
from tests.support.plans import files_by_partition
from tests.support.raw_data import parse_ts
from tillworks.plans.clickstream import (
    FACT_COLUMNS,
    FACT_TABLE,
    get_fact_table,
    get_high_water_mark,
)
from tillworks.queries import loading
from tillworks.sources.files import HadoopPath
from tillworks.streaming.runner import StreamOptions


def make_event(
    event_id: str, day: int, loaded_day: int | None = None, **fields
) -> dict:
    timestamps = {
        "occurred_at": march_timestamp(day),
        "loaded_at": march_timestamp(loaded_day or day),
    }
    return {"id": event_id, "session_id": "s1", **timestamps, **fields}


def march_timestamp(day: int):
    return parse_ts(f"2025-03-{day:02} 12:00")


@pytest.fixture
def merge(spark, raw, store):
    """Seed the fact table with three days of events and return an incremental merge runner."""
    raw.add(
        "raw_sessions",
        {"id": "s1", "customer_id": "c1", "started_at": march_timestamp(1)},
    )
    raw.add(
        "raw_web_events", make_event("e1", 1), make_event("e2", 2), make_event("e3", 3)
    )

    def run_merge(lookback=timedelta(0)):
        return loading.web_event_incremental_merge(
            spark, raw.dir, store.folder, [None], lookback
        )

    run_merge()
    return run_merge


def test_fact_table_is_partitioned_by_date_and_clustered_by_type(spark, raw, store):
    event_types = ["search", "add_to_cart", "page_view"] * 3
    raw.add(
        "raw_web_events",
        *(make_event(f"e{n}", 1, event_type=t) for n, t in enumerate(event_types)),
    )
    loading.web_event_full_refresh(spark, raw.dir, store.folder)
    (file,) = Path(store.path(FACT_TABLE), "event_date=2025-03-01").glob("*.parquet")
    assert pq.ParquetFile(file).read()["event_type"].to_pylist() == sorted(event_types)


def test_merge_loads_only_newer_events_and_rewrites_only_affected_partitions(
    raw, store, merge
):
    files_before = files_by_partition(store.path(FACT_TABLE))
    raw.add("raw_web_events", make_event("late", 2, 5), make_event("tied", 3, 5))
    raw.add("raw_web_events", make_event("e1", 4), make_event("e5", 5))
    expected = {
        "e1": march_timestamp(4),
        "e2": march_timestamp(2),
        "e3": march_timestamp(3),
        "e5": march_timestamp(5),
    }
    assert collect_by_key(merge(), "event_id", "occurred_at") == expected

    files_after = files_by_partition(store.path(FACT_TABLE))
    assert set(files_before) - set(files_after) == {"2025-03-01"}
    assert all(
        files_before[day] == files_after[day] for day in ("2025-03-02", "2025-03-03")
    )
    merge()
    assert files_by_partition(store.path(FACT_TABLE)) == files_after


def test_merge_loads_late_events_within_lookback(raw, merge):
    raw.add("raw_web_events", make_event("slightly", 2, 5), make_event("very", 1, 5))
    assert set(collect_by_key(merge(timedelta(days=2)), "event_id")) == {
        "e1",
        "e2",
        "e3",
        "slightly",
    }


def test_interrupted_merge_recovers_without_data_loss_or_duplicates(
    raw, store, merge, break_off
):
    raw.add("raw_web_events", make_event("e1", 4), make_event("e5", 5))
    # Fail after one partition is written: the high-water mark has advanced, but the old
    # version of that partition's event has not been removed yet.
    break_off(HadoopPath, "move_files_into", after=True)
    with pytest.raises(OSError):
        merge()
    assert rows(store.read(FACT_TABLE), "event_id") == [
        ("e1",),
        ("e1",),
        ("e2",),
        ("e3",),
    ]
    expected = {
        "e1": march_timestamp(4),
        "e2": march_timestamp(2),
        "e3": march_timestamp(3),
        "e5": march_timestamp(5),
    }
    assert collect_by_key(merge(), "event_id", "occurred_at") == expected


def test_high_water_mark_reads_only_latest_non_empty_partition(store, merge):
    for file in Path(store.path(FACT_TABLE)).glob("event_date=2025-03-0[12]/*.parquet"):
        file.write_text("corrupted on purpose for the test")
    Path(store.path(FACT_TABLE), "event_date=2025-03-09").mkdir()
    assert get_high_water_mark(get_fact_table(store)) == march_timestamp(3)


def test_backfill_repairs_only_missing_and_stale_events(spark, raw, store, merge):
    replayed_events = [make_event("e3", 3, 9, page_url="/new"), make_event("e1", 1, 9)]
    raw.add("raw_web_events", make_event("late", 2, 9), *replayed_events)
    merge()
    files_before = files_by_partition(store.path(FACT_TABLE))

    repairs_df = loading.web_event_late_backfill(spark, raw.dir, store.folder)
    assert collect_by_key(repairs_df, "event_id", "problem") == {
        "late": "missing",
        "e3": "stale",
    }
    fact_df = store.read(FACT_TABLE).select(*FACT_COLUMNS)
    assert_matches_reference_sql(fact_df, "web_event_full_refresh", raw.dir)
    assert (
        files_by_partition(store.path(FACT_TABLE))["2025-03-01"]
        == files_before["2025-03-01"]
    )
    assert loading.web_event_late_backfill(spark, raw.dir, store.folder).isEmpty()


def test_schema_sync_populates_new_column_without_backfill_and_is_idempotent(
    spark, raw, store
):
    details = {"page_url": "/search", "search_query": "tea"}
    raw.add(
        "raw_web_events",
        make_event("old", 1, **details),
        make_event("new", 3, **details),
    )
    loads = [(march_timestamp(2), ["page_url"]), (None, ["search_query"])]
    for _ in range(2):
        synced_df = loading.web_event_schema_sync(spark, raw.dir, store.folder, loads)
        assert "page_url" not in synced_df.columns
        assert collect_by_key(synced_df, "event_id", "search_query") == {
            "old": None,
            "new": "tea",
        }
    parquet_df = spark.read.parquet(store.path("slim_web_event"))
    assert (parquet_df.dtypes, rows(parquet_df)) == (synced_df.dtypes, rows(synced_df))


@pytest.mark.parametrize("direction", [1, -1])
def test_stream_deduplication_is_independent_of_arrival_order(
    spark, raw, store, direction
):
    raw.add("raw_sessions")
    batches = [
        [
            make_event("moved", 1),
            make_event("blank", 1, product_sku=""),
            make_event("reload", 1, 9),
        ],
        [
            make_event("moved", 2),
            make_event("blank", 1, event_type="b"),
            make_event("reload", 1, event_type="z"),
        ],
    ]
    for batch in batches[::direction]:
        raw.add("raw_web_events", *batch)
    fact_df = loading.web_event_stream_upsert(
        spark, raw.dir, store.folder, StreamOptions(files_per_batch=1)
    )
    assert rows(fact_df, "event_id", "occurred_at", "event_type") == [
        ("blank", march_timestamp(1), None),
        ("moved", march_timestamp(2), None),
        ("reload", march_timestamp(1), None),
    ]
