"""Tests for the ingestion jobs. The addresses and truncated lines are synthetic."""

from __future__ import annotations

import pytest

from tests.support.compare import collect_by_key, rows
from tests.support.feed import make_item_line, make_feed_line, make_order_line
from tests.support.raw_data import RawLayerBuilder, parse_ts
from tillworks.plans import ingest
from tillworks.queries import loading
from tillworks.sources.files import HadoopPath
from tillworks.sources.raw import RawTables
from tillworks.sources.store import TableStore

HEADER = (
    "id,customer_id,address_type,line1,city,region,postal_code,country_code,is_default"
)
FEED = (
    make_item_line(1, "i1", "o1"),
    make_order_line(2, "o1", subtotal=250),
    make_order_line(3, "o1", subtotal=250),
    make_order_line(4, "o2", subtotal="n/a"),
    make_item_line(5, "i2", "o3", batch=2),
    make_feed_line(6, "items", '{"id": "i3", "order_', batch=2),
    make_order_line(7, "o3", batch=2),
)


@pytest.fixture
def appends(monkeypatch) -> list[str]:
    """Record the names of the tables appended to, in call order."""
    table_names = []
    original_append = TableStore.append_once

    def append_spy(store, name, *args):
        original_append(store, name, *args)
        table_names.append(name)

    monkeypatch.setattr(TableStore, "append_once", append_spy)
    return table_names


def test_seed_load_accounts_for_every_line_and_is_idempotent(spark, raw, store):
    valid_line = "a1,c1,billing,1 Test Row,Sampleton,RG-001,00123,XA,true"
    lines = [HEADER, valid_line, valid_line, "a2,c1", None, HEADER]
    raw.add(
        "raw_landing",
        *(
            make_feed_line(n, "customer_addresses", line)
            for n, line in enumerate(lines)
        ),
    )
    raw.add("raw_landing", make_order_line(9, "o1"))
    for _ in range(2):
        loaded_df = loading.seed_csv_load(spark, raw.dir, store.folder)
    assert rows(loaded_df, "id", "postal_code") == [("a1", "00123")] * 2
    assert rows(
        store.read("raw_customer_addresses_rejects"), "line_id", "line", "reason"
    ) == [
        (3, "a2,c1", "wrong number of fields"),
        (4, None, "empty line"),
    ]


def test_feed_appends_items_first_and_quarantines_orders_in_batch_with_rejected_item(
    spark, raw, store, appends
):
    raw.add("raw_landing", *FEED)
    outcomes_df = loading.order_feed_append(spark, raw.dir, store.folder)
    assert rows(
        outcomes_df.filter("outcome <> 'appended'"), "line_id", "outcome", "record_id"
    ) == [
        (4, "rejected", None),
        (6, "rejected", None),
        (7, "held", "o3"),
    ]
    assert appends[:2] == ["raw_items", "raw_orders"]
    orders_df = RawTables(spark, store.folder).table("raw_orders")
    expected_order = ("o1", 250, parse_ts("2025-06-09 17:00:43"))
    assert rows(orders_df, "id", "subtotal", "ordered_at") == [
        expected_order,
        expected_order,
    ]
    assert collect_by_key(
        store.read(ingest.FEED_QUARANTINE_TABLE), "line", "reason"
    ) == {
        FEED[3]["line"]: "value of the wrong type",
        FEED[5]["line"]: "not a complete JSON object",
        FEED[6]["line"]: ingest.HELD_REASON,
    }
    report_df = store.read(ingest.FEED_REPORT_TABLE)
    assert collect_by_key(report_df, "table_name", "rows_appended") == {
        "raw_items": 2,
        "raw_orders": 2,
    }


def test_failed_append_succeeds_on_third_attempt(spark, raw, store, break_off, waits):
    raw.add("raw_landing", *FEED)
    break_off(TableStore, "append_once", times=2)
    loading.order_feed_append(spark, raw.dir, store.folder)
    assert len(waits) == 2
    assert rows(store.read("raw_items"), "id") == [("i1",), ("i2",)]


def test_orders_are_not_appended_when_item_append_fails(
    spark, raw, store, break_off, waits
):
    raw.add("raw_landing", *FEED)
    break_off(TableStore, "append_once", times=3)
    with pytest.raises(ingest.AppendError, match="raw_items"):
        loading.order_feed_append(spark, raw.dir, store.folder)
    assert not store.exists("raw_orders")


def test_funnel_load_appends_tables_in_order_and_reports_row_counts(
    spark, data_dir, store, appends
):
    report_df = loading.hourly_funnel_load(
        spark, str(data_dir / "sf0.001"), store.folder
    )
    table_names = "raw_sessions raw_web_events raw_records raw_checkouts raw_payment_attempts".split()
    assert appends[:5] == table_names
    target_tables = RawTables(spark, store.folder)
    reported_counts = report_df.groupBy().sum(*ingest.FUNNEL_COUNTS[:5]).first()
    assert [target_tables.table(table).count() for table in table_names] == list(
        reported_counts
    )


def test_funnel_load_error_identifies_failed_table(spark, raw, store, break_off, waits):
    break_off(
        TableStore,
        "append_once",
        times=3,
        when=lambda _, name, *__: name == "raw_checkouts",
    )
    with pytest.raises(ingest.AppendError) as exc_info:
        loading.hourly_funnel_load(spark, raw.dir, store.folder)
    assert exc_info.value.table == "raw_checkouts"
    assert not store.exists("raw_payment_attempts")


def test_rerun_after_partial_failure_loads_rows_exactly_once(
    spark, data_dir, store, break_off, waits
):
    source_dir = str(data_dir / "sf0.001")
    checkouts_path = store.path("raw_checkouts")
    break_off(
        HadoopPath,
        "move_files_into",
        times=3,
        when=lambda _, dest: dest == checkouts_path,
        after=True,
    )
    with pytest.raises(ingest.AppendError, match="raw_checkouts"):
        loading.hourly_funnel_load(spark, source_dir, store.folder)
    for _ in range(2):
        loading.hourly_funnel_load(spark, source_dir, store.folder)
    source_tables = RawTables(spark, source_dir)
    target_tables = RawTables(spark, store.folder)
    for table in (
        "raw_sessions",
        "raw_web_events",
        "raw_checkouts",
        "raw_payment_attempts",
    ):
        assert rows(target_tables.table(table), "id") == rows(
            source_tables.table(table), "id"
        )
    assert (
        target_tables.table("raw_records").count()
        == source_tables.records("cart").count()
    )


def test_each_feed_is_appended_exactly_once(spark, raw, store, tmp_path):
    next_raw = RawLayerBuilder(tmp_path / "later")
    raw.add("raw_landing", *FEED)
    next_raw.add("raw_landing", make_item_line(8, "i4", "o4"))
    for source in (raw, raw, next_raw):
        loading.order_feed_append(spark, source.dir, store.folder)
    assert rows(store.read("raw_items"), "id") == [("i1",), ("i2",), ("i4",)]
    assert store.read(ingest.FEED_QUARANTINE_TABLE).count() == 3
