"""SCD Type 2 snapshots and change detection rules for the three mutable sources."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillworks.operators.history import VersioningSpec, merge_versions


def customer_accounts_snapshot(
    open_versions: DataFrame | None, extracts: DataFrame
) -> DataFrame:
    """Snapshot accounts, creating a new version only when the source's ``updated_at`` advances."""
    return merge_versions(
        open_versions, extracts, VersioningSpec(("account_id",), "updated_at")
    )


def products_snapshot(
    open_versions: DataFrame | None, extracts: DataFrame
) -> DataFrame:
    """Snapshot products. With no update timestamp, any tracked column change creates a version."""
    tracked_cols = (
        "product_name",
        "product_type",
        "product_price_cents",
        "product_description",
    )
    return merge_versions(
        open_versions, extracts, VersioningSpec(("product_id",), watched=tracked_cols)
    )


def inventory_levels_snapshot(
    open_versions: DataFrame | None, extracts: DataFrame
) -> DataFrame:
    """Snapshot inventory levels, creating a version when the quantity or reorder point changes."""
    spec = VersioningSpec(
        ("warehouse_id", "product_id"), watched=("quantity_on_hand", "reorder_point")
    )
    return merge_versions(open_versions, extracts, spec)
