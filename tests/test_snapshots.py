from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_matches_reference_sql, rows
from tests.support.plans import files_by_partition
from tests.support.raw_data import RawLayerBuilder
from tillworks.plans.snapshots import SNAPSHOTS
from tillworks.queries import runs
from tillworks.sources.store import TableStore


def month_start(month: int | None) -> datetime | None:
    return month and datetime(2025, month, 1)


def make_extract_row(kind: str, month: int, entity: str = "e1", **values) -> dict:
    key = {
        "entity_id": entity,
        "kind": kind,
        "warehouse_id": "",
        "extracted_at": month_start(month),
    }
    return key | values


@pytest.mark.parametrize("name", SNAPSHOTS)
def test_incremental_merges_produce_full_history(
    spark, data_dir, tmp_path, store, name
):
    sample_dir = data_dir / "sf0.001"
    extracts = pq.read_table(sample_dir / "raw_extracts.parquet").to_pylist()
    run_snapshot = getattr(runs, name)
    for i, extracted_at in enumerate(sorted({row["extracted_at"] for row in extracts})):
        batch = RawLayerBuilder(tmp_path / f"delivery{i}")
        batch.add(
            "raw_extracts",
            *(row for row in extracts if row["extracted_at"] == extracted_at),
        )
        history = run_snapshot(spark, batch.dir, store.folder)
    assert_matches_reference_sql(history, name, str(sample_dir))

    closed_partitions = files_by_partition(store.path(name))
    del closed_partitions["open"]
    assert_matches_reference_sql(
        run_snapshot(spark, str(sample_dir), store.folder), name, str(sample_dir)
    )
    assert (
        closed_partitions
        and closed_partitions.items() < files_by_partition(store.path(name)).items()
    )


def test_account_snapshot_adds_version_only_when_updated_at_increases(spark, raw):
    updates = [
        (1, 2, "first"),
        (2, 2, "tied"),
        (3, 1, "older"),
        (4, None, "none"),
        (5, 3, "first"),
    ]
    raw.add(
        "raw_extracts",
        *(
            make_extract_row("account", n, updated_at=month_start(u), account_status=s)
            for n, u, s in updates
        ),
    )
    history = runs.customer_accounts_snapshot(spark, raw.dir)
    assert rows(history, "valid_from", "valid_to", "account_status") == [
        (month_start(2), month_start(3), "first"),
        (month_start(3), None, "first"),
    ]


def test_product_snapshot_tracks_null_changes_and_keeps_missing_keys_open(spark, raw):
    names_by_month = {1: None, 2: None, 3: "Tea", 5: "Tea", 6: None}
    raw.add(
        "raw_extracts",
        *(
            make_extract_row("product", n, name=name)
            for n, name in names_by_month.items()
        ),
    )
    raw.add("raw_extracts", make_extract_row("product", 7, entity="other"))
    history = runs.products_snapshot(spark, raw.dir).filter("product_id = 'e1'")
    assert rows(history, "valid_from", "valid_to", "product_name") == [
        (month_start(1), month_start(3), None),
        (month_start(3), month_start(6), "Tea"),
        (month_start(6), None, None),
    ]


def test_restart_after_failure_does_not_lose_or_duplicate_versions(
    spark, tmp_path, store, break_off
):
    january = RawLayerBuilder(tmp_path / "january")
    february = RawLayerBuilder(tmp_path / "february")
    january.add(
        "raw_extracts",
        make_extract_row("product", 1, price=1),
        make_extract_row("product", 1, "e2"),
    )
    february.add("raw_extracts", make_extract_row("product", 2, price=2))
    runs.products_snapshot(spark, january.dir, store.folder)

    break_off(TableStore, "replace_partitions", after=True)
    with pytest.raises(OSError):
        runs.products_snapshot(spark, february.dir, store.folder)
    for file in Path(store.path("products_snapshot"), "versions=open").iterdir():
        file.unlink()

    history = runs.products_snapshot(spark, february.dir, store.folder)
    assert rows(history, "product_id", "valid_from", "valid_to") == [
        ("e1", month_start(1), month_start(2)),
        ("e1", month_start(2), None),
        ("e2", month_start(1), None),
    ]


def test_late_extract_inserts_new_keys_and_quarantines_superseded_rows(
    spark, raw, store, caplog
):
    def make_stock_row(month: int, warehouse_id: str, quantity: int) -> dict:
        return make_extract_row(
            "stock_level", month, warehouse_id=warehouse_id, quantity_on_hand=quantity
        )

    def run_snapshot() -> list[tuple]:
        versions = runs.inventory_levels_snapshot(spark, raw.dir, store.folder)
        return rows(
            versions, "warehouse_id", "valid_from", "valid_to", "quantity_on_hand"
        )

    raw.add(
        "raw_extracts",
        make_stock_row(1, "A", 1),
        make_stock_row(3, "A", 3),
        make_stock_row(1, "C", 1),
        make_stock_row(3, "C", 1),
    )
    run_snapshot()
    raw.add(
        "raw_extracts",
        make_stock_row(2, "A", 2),
        make_stock_row(2, "B", 2),
        make_stock_row(2, "C", 2),
    )
    for _ in range(2):
        assert run_snapshot() == [
            ("A", month_start(1), month_start(3), 1),
            ("A", month_start(3), None, 3),
            ("B", month_start(2), None, 2),
            ("C", month_start(1), month_start(2), 1),
            ("C", month_start(2), month_start(3), 2),
            ("C", month_start(3), None, 1),
        ]
    late_df = store.read("inventory_levels_snapshot_late")
    assert rows(late_df, "warehouse_id", "extracted_at") == [("A", month_start(2))]
    assert "1 rows came too late" in caplog.text
