"""Test that stream output is independent of batching, arrival order, restarts and replays."""

from __future__ import annotations

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support.compare import assert_matches_reference_sql, collect_by_key, rows
from tests.support.feed import make_item_line, make_feed_line, make_order_line
from tillworks.queries import loading
from tillworks.sources.incremental import IncrementalTable
from tillworks.streaming.order_feed import REJECTED_LINES_TABLE
from tillworks.streaming.runner import StreamOptions

SOURCES = {
    "order_feed_stream": "raw_landing",
    "order_item_match_stream": "raw_landing",
    "daily_store_sales_stream": "raw_orders",
    "web_event_stream_upsert": "raw_web_events",
}
ONE_FILE_PER_BATCH = StreamOptions(files_per_batch=1)


@pytest.mark.parametrize("name", SOURCES)
def test_stream_with_out_of_order_input_recovers_from_crash(
    spark, data_dir, raw, store, break_off, monkeypatch, name
):
    monkeypatch.setattr("tillworks.streaming.order_feed.BATCHES_PER_PARTITION", 1)

    def read_sample(table: str) -> list[dict]:
        return pq.read_table(data_dir / "sf0.001" / f"{table}.parquet").to_pylist()

    for table in ("raw_sessions", "raw_products"):
        raw.add(table, *read_sample(table))
    source = SOURCES[name]
    run_stream = getattr(loading, name)
    records = read_sample(source)
    random.Random(5).shuffle(records)
    raw.add(source, *records[0::3])
    raw.add(source, *records[1::3])

    # Fail the second micro-batch after its first upsert, before it is committed to the checkpoint.
    break_off(
        IncrementalTable, "upsert", when=lambda t, *_: store.exists(t.name), after=True
    )
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        run_stream(spark, raw.dir, store.folder, ONE_FILE_PER_BATCH)

    raw.add(source, *records[2::3], *records[:20])
    assert_matches_reference_sql(
        run_stream(spark, raw.dir, store.folder, ONE_FILE_PER_BATCH), name, raw.dir
    )


@pytest.mark.parametrize("name", SOURCES)
def test_stream_without_input_files_produces_empty_table(spark, raw, name):
    assert getattr(loading, name)(spark, raw.dir).isEmpty()


def test_deduplication_keeps_earliest_line_even_if_it_arrives_late(spark, raw, store):
    raw.add(
        "raw_landing",
        make_order_line(5, "o1"),
        make_feed_line(6, "orders", "made-up noise"),
    )
    earliest_line = make_order_line(1, "o1", ordered_at="2025-01-02T03:04:05")
    raw.add("raw_landing", earliest_line, make_order_line(7, "o1"))
    orders = loading.order_feed_stream(spark, raw.dir, store.folder, ONE_FILE_PER_BATCH)
    assert rows(orders, "order_id", "ordered_at") == [("o1", date(2025, 1, 2))]
    rejected_df = store.read(REJECTED_LINES_TABLE)
    assert collect_by_key(rejected_df, "line_id", "reason") == {
        6: "not a complete JSON object"
    }


def test_out_of_range_amount_is_rejected_without_failing_stream(spark, raw, store):
    raw.add(
        "raw_landing",
        make_order_line(1, "o1", order_total=10**16),
        make_order_line(2, "o2", subtotal=5),
    )
    assert rows(
        loading.order_feed_stream(spark, raw.dir, store.folder), "order_id"
    ) == [("o2",)]
    assert collect_by_key(store.read(REJECTED_LINES_TABLE), "line_id", "reason") == {
        1: "amount too large"
    }


def test_match_state_updates_as_orders_and_items_arrive(spark, raw, store):
    def ingest_and_get_states(*lines: dict) -> dict[str, str]:
        raw.add("raw_landing", *lines)
        matches = loading.order_item_match_stream(spark, raw.dir, store.folder)
        return collect_by_key(matches, "order_id", "state")

    raw.add("raw_products", {"sku": "p1", "price": 250})
    assert ingest_and_get_states(
        make_item_line(10, "i1", "o1"),
        make_item_line(11, "i2", "ghost"),
        make_order_line(12, "o2", subtotal=500),
    ) == {"o1": "without_order", "ghost": "without_order", "o2": "without_items"}
    # An earlier line for i2 arrives late and reassigns it to o2, so the "ghost" row is deleted.
    assert ingest_and_get_states(
        make_order_line(13, "o1", subtotal=250), make_item_line(1, "i2", "o2")
    ) == {
        "o1": "matched",
        "o2": "mismatch",
    }


def test_stream_with_trigger_interval_processes_new_files_until_stopped(
    spark, raw, store
):
    raw.add("raw_landing", make_order_line(1, "o1"))
    with ThreadPoolExecutor(1) as executor:
        options = StreamOptions(interval="100 milliseconds")
        orders_future = executor.submit(
            loading.order_feed_stream, spark, raw.dir, store.folder, options
        )
        while not (spark.streams.active or orders_future.done()):
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            raw.add("raw_landing", make_order_line(2, "o2"))
            query.processAllAvailable()
        finally:
            query.stop()
    assert rows(orders_future.result(), "order_id") == [("o1",), ("o2",)]
