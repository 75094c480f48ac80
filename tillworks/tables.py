"""Registry of the tables published by the scheduled run, with their keys, in build order."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

from tillworks.sources.store import TableLayout


@dataclass(frozen=True)
class TableSpec:
    """Specification of a published table.

    Attributes:
        name: Table name in the store, which is also its attribute name on ``Warehouse``.
        key: Primary key columns. Empty for ledgers and other tables that allow duplicates.
        has_null_key: Whether records with an unknown key are aggregated into one null-key row.
        is_supporting: Whether this is an intermediate table, stored mainly for reuse by downstream
            tables. These are excluded from the run report.
        layout: Partitioning and clustering, if any.
        query: Name of the query that produces the table, if different from the table name. The run
            report uses this name.
    """

    name: str
    key: tuple[str, ...]
    has_null_key: bool = False
    is_supporting: bool = False
    layout: TableLayout | None = None
    query: str | None = None


# The full refresh, incremental merges and streaming job all write to this clickstream table.
CLICKSTREAM_TABLE = TableSpec(
    "fct_web_event",
    ("event_id",),
    layout=TableLayout(partition_by="event_date", cluster_by=("event_type",)),
    query="web_event_full_refresh",
)

SNAPSHOT_TABLES = (
    TableSpec("customer_accounts_snapshot", ("account_id", "valid_from")),
    TableSpec("products_snapshot", ("product_id", "valid_from")),
    TableSpec(
        "inventory_levels_snapshot", ("warehouse_id", "product_id", "valid_from")
    ),
)

# Each table depends only on staging views, snapshots and tables in earlier layers.
BUILD_LAYERS = (
    (
        CLICKSTREAM_TABLE,
        TableSpec("session_facts", ("session_id",)),
        TableSpec("store_orders", ("order_id",), is_supporting=True),
        TableSpec("store_items", ("order_item_id",), is_supporting=True),
        TableSpec("locations", ("location_id",), is_supporting=True),
        TableSpec("order_adjustment_summary", ("order_id",), has_null_key=True),
        TableSpec("retention_cohorts", ("cohort_month", "month_index")),
        TableSpec("customer_address_dedup", ("address_id",)),
        TableSpec("customer_dimension", ("account_id", "valid_from")),
        TableSpec("products", ("product_id",), is_supporting=True),
        TableSpec("brands", ("brand_id",), is_supporting=True),
        TableSpec("supply_dimension", ()),
        TableSpec("product_dimension", ("product_id", "valid_from")),
        TableSpec(
            "product_category_bridge", ("product_id", "category_id"), is_supporting=True
        ),
        TableSpec(
            "product_ratings", ("product_id",), has_null_key=True, is_supporting=True
        ),
        TableSpec(
            "stock_positions", ("warehouse_id", "product_id"), is_supporting=True
        ),
        TableSpec("purchase_line_fill", ("purchase_order_item_id",)),
        TableSpec("cart_facts", ("cart_id",)),
        TableSpec("checkout_facts", ("checkout_id",)),
        TableSpec(
            "coupon_redemptions",
            ("checkout_id", "redemption_number"),
            is_supporting=True,
        ),
        TableSpec("last_touch_attribution", ("checkout_id",)),
        TableSpec("payment_outcomes", ("payment_attempt_id",), is_supporting=True),
        TableSpec("payment_ledger", ()),
        TableSpec("transaction_fees", (), is_supporting=True),
        TableSpec("gift_card_balances", ("gift_card_id",)),
        TableSpec("loyalty_balances", ("loyalty_account_id",)),
        TableSpec("fulfillment_performance", ("fulfillment_order_id",)),
        TableSpec("shipments", ("shipment_id",), is_supporting=True),
        TableSpec("return_refunds", ("return_id",)),
        TableSpec("support_ticket_facts", ("ticket_id",)),
        TableSpec("latest_test_results", ("test_unique_id",), has_null_key=True),
        TableSpec("run_health", ("invocation_id",)),
        TableSpec("model_executions", ("model_execution_id",), is_supporting=True),
    ),
    (
        TableSpec("session_funnel", ("session_id",)),
        TableSpec("order_items_mart", ("order_item_id",)),
        TableSpec("sales_by_location", ("location_id",), has_null_key=True),
        TableSpec("order_status_current", ("order_id",)),
        TableSpec("date_dimension", ("date_day",)),
        TableSpec("customers_mart", ("customer_id",)),
        TableSpec("category_dimension", ("category_id",)),
        TableSpec("product_performance", ("product_id",), has_null_key=True),
        TableSpec("catalogue_health", ("product_id",)),
        TableSpec("inventory_position", ("warehouse_id", "product_id")),
        TableSpec("cart_line_price_drift", ("cart_id", "line_number")),
        TableSpec("checkout_tax", ("checkout_id",)),
        TableSpec("web_revenue", ("checkout_id",), is_supporting=True),
        TableSpec("coupon_discount_audit", ("checkout_id", "redemption_number")),
        TableSpec("payment_facts", ("payment_attempt_id",)),
        TableSpec("payout_reconciliation", ("payout_id",)),
        TableSpec("shipment_delivery", ("shipment_id",)),
        TableSpec("review_facts", ("review_id",)),
    ),
    (
        TableSpec("orders_mart", ("order_id",)),
        TableSpec("customer_360", ("customer_id",)),
        TableSpec("acquisition_channel_value", ("acquisition_channel",)),
        TableSpec("customer_segments", ("customer_id",)),
        TableSpec("checkout_revenue", ("checkout_id",)),
        TableSpec("monthly_profitability", ("month",), has_null_key=True),
        TableSpec("promotion_performance", ("promotion_id",), has_null_key=True),
        TableSpec("attributed_checkouts", ("checkout_id",), is_supporting=True),
    ),
    (
        TableSpec("store_sales_build", ("month",)),
        TableSpec("sales_by_category", ("category",)),
        TableSpec("campaign_performance", ("campaign_id",)),
    ),
    (TableSpec("executive_kpis", ("current_month",)),),
)

BUILT_TABLES = tuple(chain.from_iterable(BUILD_LAYERS))
ALL_TABLES = (*SNAPSHOT_TABLES, *BUILT_TABLES)
TABLES_BY_NAME = {table.name: table for table in ALL_TABLES}
