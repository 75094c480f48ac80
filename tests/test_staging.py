from __future__ import annotations

from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq

from tests.support.compare import collect_by_key, rows
from tests.support.raw_data import arrow_schema, parse_ts
from tillworks import Settings, Warehouse
from tillworks.operators.summaries import count_rows
from tillworks.sources.schemas import REQUIRED_TABLE_SCHEMAS, AUXILIARY_SEED_TABLES
from tillworks.staging import Staging


def test_declared_schemas_match_sample_tables(spark, data_dir):
    for table in REQUIRED_TABLE_SCHEMAS:
        actual_schema = pq.read_schema(data_dir / "sf0.001" / f"{table}.parquet")
        assert actual_schema.equals(arrow_schema(table)), table


def test_each_row_and_array_element_appears_in_exactly_one_flattened_view(
    spark, data_dir
):
    def count_array_elements(value: object) -> int:
        if isinstance(value, dict):
            return sum(map(count_array_elements, value.values()))
        return len(value) if isinstance(value, list) else 0

    sample_dir = data_dir / "sf0.001"
    sources = [table for table in REQUIRED_TABLE_SCHEMAS if table != "raw_landing"]
    raw_rows = [
        row
        for t in sources
        for row in pq.read_table(sample_dir / f"{t}.parquet").to_pylist()
    ]

    views = {
        name: spark.table(name)
        for name in Warehouse(spark, str(sample_dir)).stg.publish()
    }
    assert not [
        dtype for view in views.values() for _, dtype in view.dtypes if "<" in dtype
    ]
    row_counts = collect_by_key(count_rows(views, "view", "rows"), "view", "rows")
    assert all(row_counts.values())
    acquisition_rows = [
        row for row in raw_rows if row.get("acquisition_channel") is not None
    ]
    assert row_counts.pop("stg_customer_acquisition") == len(acquisition_rows)
    for view, kind in (
        ("stg_customer_accounts", "account"),
        ("stg_inventory_levels", "stock_level"),
    ):
        extract_times = [
            row["extracted_at"] for row in raw_rows if row.get("kind") == kind
        ]
        assert row_counts.pop(view) == extract_times.count(max(extract_times))
    assert row_counts.pop("stg_product_brands") == row_counts["stg_products"]
    assert sum(row_counts.values()) == len(raw_rows) + sum(
        map(count_array_elements, raw_rows)
    )


def test_seed_table_overrides_auxiliary_source(spark, raw):
    raw.add(
        "raw_side_records", {"record_id": 7, "kind": "consent", "consent": {"id": "k0"}}
    )
    assert rows(
        Warehouse(spark, raw.dir).stg.customer_consent, "consent_id", "record_id"
    ) == [("k0", 7)]
    for table in AUXILIARY_SEED_TABLES.values():
        raw.add(table)
    raw.add(
        "raw_customer_consent",
        {"id": "k1"},
        {"id": "k2", "revoked_at": parse_ts("2025-01-01")},
    )
    raw.add("raw_supplier_products", {"id": "s1", "sku": "p1", "unit_cost_cents": 250})

    views = Warehouse(spark, raw.dir).stg.publish()
    assert len(views) == len(Staging.declared())
    assert rows(views["stg_customer_consent"], "consent_id", "is_active") == [
        ("k1", True),
        ("k2", False),
    ]
    assert rows(views["stg_supplier_products"], "product_id", "unit_cost") == [
        ("p1", Decimal("2.50"))
    ]


def test_timestamps_are_truncated_to_date_without_rounding_up(spark, raw):
    raw.add_lookups(
        "store",
        first={"opened_at": parse_ts("2016-09-01 00:00")},
        second={"opened_at": parse_ts("2079-10-27 23:59:59.9999")},
    )
    assert collect_by_key(
        Warehouse(spark, raw.dir).stg.locations, "location_id", "opened_date"
    ) == {
        "first": date(2016, 9, 1),
        "second": date(2079, 10, 27),
    }


def test_food_type_is_configurable(spark, raw):
    types_by_sku = {"a": "toast", "b": "food", "c": None}
    raw.add(
        "raw_products",
        *(
            {"sku": sku, "type": product_type}
            for sku, product_type in types_by_sku.items()
        ),
    )
    products = Warehouse(spark, raw.dir, Settings(food_type="toast")).stg.products
    assert collect_by_key(products, "product_id", "is_food_item") == {
        "a": True,
        "b": False,
        "c": False,
    }


def test_row_limit_applies_per_record_kind(spark, raw):
    raw.add_records("cart", c3={}, c1={}, c2={})
    raw.add_records("ticket", t2={}, t1={}, t3={})
    stg = Warehouse(spark, raw.dir, row_cap=2).stg
    assert rows(stg.carts, "cart_id") == [("c1",), ("c2",)]
    assert rows(stg.support_tickets, "ticket_id") == [("t1",), ("t2",)]
