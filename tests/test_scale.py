"""Test scan counts, shuffle volume and task skew using the executed query and write plans."""

from __future__ import annotations

import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_matches_reference_sql, rows
from tests.support.feed import make_item_line, make_order_line
from tests.support.plans import (
    NO_AUTO_OPTIMIZATION_CONF,
    UNSCALABLE_PLAN_PATTERN,
    configured,
)
from tests.support.raw_data import RawLayerBuilder
from tests.support.work import observed
from tillworks.operators import joins
from tillworks.queries import get_queries_by_name, loading
from tillworks.sources.incremental import IncrementalTable
from tillworks.sources.store import TableLayout

ROWS = 18_000
FULL_PATHS_CONF = {"spark.sql.maxMetadataStringLength": "1000"}


@pytest.fixture(scope="module")
def lopsided(spark, tmp_path_factory) -> str:
    """Write a skewed raw layer in which one value of each join key covers a third of the rows."""

    def make_skewed_key(prefix: str, n: int, num_keys: int = ROWS) -> str:
        return f"{prefix}{0 if n % 3 == 0 else n * 7 % num_keys}"

    def make_ts(n: int) -> datetime:
        return datetime(2025, 1, 1) + timedelta(days=n % 160)

    raw = RawLayerBuilder(tmp_path_factory.mktemp("lopsided"))
    row_ids = range(ROWS)
    raw.add(
        "raw_products",
        *({"sku": f"p{n}", "type": "food", "price": n} for n in range(500)),
    )
    raw.add("raw_customers", *({"id": f"c{n}"} for n in row_ids))
    orders = (
        {"id": f"o{n}", "customer": make_skewed_key("c", n), "ordered_at": make_ts(n)}
        for n in row_ids
    )
    raw.add("raw_orders", *orders)
    items = (
        {
            "id": f"i{n}",
            "order_id": make_skewed_key("o", n),
            "sku": make_skewed_key("p", n, 500),
        }
        for n in row_ids
    )
    raw.add("raw_items", *items)
    raw.add("raw_sessions", *({"id": f"s{n}", "customer_id": f"c{n}"} for n in row_ids))
    events = (
        {
            "id": f"e{n}",
            "session_id": make_skewed_key("s", n),
            "occurred_at": make_ts(n),
        }
        for n in row_ids
    )
    raw.add("raw_web_events", *events)
    base_row = {
        "warehouse_id": "",
        "extracted_at": make_ts(0),
        "updated_at": make_ts(0),
        "customer_id": "c0",
    }
    raw.add(
        "raw_extracts",
        base_row | {"entity_id": "a0", "kind": "account"},
        base_row | {"entity_id": "p0", "kind": "product"},
    )
    return raw.dir


@pytest.mark.parametrize(
    "name",
    [
        "revenue_by_product_type",
        "revenue_mix_and_profit",
        "order_items_mart",
        "orders_mart",
        "order_measures_by_customer",
        "point_in_time_sales",
        "web_event_full_refresh",
    ],
)
def test_hot_keys_do_not_cause_task_skew(spark, lopsided, name):
    with configured(spark, NO_AUTO_OPTIMIZATION_CONF), observed(spark) as metrics:
        assert_matches_reference_sql(
            get_queries_by_name()[name](spark, lopsided), name, lopsided
        )
    assert metrics.busiest_share(least_rows=ROWS // 2) < 0.15


@pytest.mark.parametrize(
    "small_bytes", [0, joins.SMALL_LOOKUP_BYTES], ids=["filtered", "broadcast"]
)
def test_upsert_shuffle_volume_does_not_grow_with_table_size(
    spark, store, monkeypatch, small_bytes
):
    def make_facts(start: int, end: int, version: int):
        return spark.range(start, end).select(
            "id", F.expr("id div 10000 as day"), F.lit(version).alias("n")
        )

    monkeypatch.setattr(joins, "SMALL_LOOKUP_BYTES", small_bytes)
    shuffled_rows = []
    for size in (20_000, 200_000):
        table = IncrementalTable(store, f"facts_{size}", TableLayout("day"))
        table.replace(make_facts(0, size, 1))
        with configured(spark, NO_AUTO_OPTIMIZATION_CONF), observed(spark) as metrics:
            table.upsert(make_facts(size - 100, size + 900, 2), ["id"])
        shuffled_rows.append(metrics.shuffled_rows)
        assert rows(table.read().groupBy("n").count()) == [(1, size - 100), (2, 1000)]
    assert 0 < shuffled_rows[1] < 1.05 * shuffled_rows[0]


def test_match_micro_batch_runs_one_full_scan_of_stored_records(
    spark, raw, store, monkeypatch
):
    monkeypatch.setattr("tillworks.streaming.order_feed.BATCHES_PER_PARTITION", 1)
    raw.add("raw_landing", make_item_line(1, "i1", "o1"), make_order_line(2, "o1"))
    loading.order_item_match_stream(spark, raw.dir, store.folder)
    raw.add("raw_landing", make_item_line(3, "i2", "o2"))
    with configured(spark, FULL_PATHS_CONF), observed(spark) as metrics:
        loading.order_item_match_stream(spark, raw.dir, store.folder)
    metrics.nodes = [node for node in metrics.nodes if "PartitionFilters: []" in node]
    assert (metrics.scans("feed_records"), metrics.scans("order_matches")) == (1, 0)


@pytest.mark.parametrize(
    ("name", "most_scans"),
    [
        ("data_test_run", {"raw_web_events": 2}),
        ("store_sales_build", {"raw_orders": 1, "raw_items": 1}),
        ("dashboard_totals", {"raw_payment_attempts": 2, "raw_checkouts": 4}),
        ("executive_signals", {"raw_extracts": 1}),
        ("business_health", {"raw_extracts": 1}),
        ("web_event_full_refresh", {"raw_web_events": 1}),
        ("web_event_stream_upsert", {"raw_sessions": 1}),
        ("products_snapshot", {"raw_extracts": 2}),
        ("order_feed_append", {"raw_landing": 3}),
        ("customer_lookup_profiles", {"raw_orders": 1}),
    ],
)
def test_jobs_stay_within_scan_limits_and_use_scalable_plans(
    spark, data_dir, name, most_scans
):
    with configured(spark, FULL_PATHS_CONF), observed(spark) as metrics:
        get_queries_by_name()[name](spark, str(data_dir / "sf0.001")).collect()
    assert not re.findall(UNSCALABLE_PLAN_PATTERN, "".join(metrics.plans))
    for table, scan_limit in most_scans.items():
        assert 0 < metrics.scans(table) <= scan_limit, table
