"""Store sales queries."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillworks.models.sales import join_point_in_time_versions
from tillworks.plans.build import publish, validate_keys
from tillworks.plans.snapshots import register_histories
from tillworks.reports import commerce
from tillworks.scratch import materialize
from tillworks.sources.store import TableStore
from tillworks.staging import Staging
from tillworks.warehouse import Warehouse


def store_sales_build(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the item, order and monthly tables, validate their keys and return monthly sales."""
    warehouse = Warehouse(spark, raw_dir)
    store = TableStore(spark, warehouse_dir)
    table_names = ("order_items_mart", "orders_mart", "store_sales_build")
    for name in ("store_orders", *table_names):
        publish(warehouse, store, name)
    validate_keys(warehouse, table_names)
    return warehouse.store_sales_build


def order_items_mart(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return each unit sold with its order date, product price, product type and supply cost."""
    return Warehouse(spark, raw_dir).order_items_mart.select(
        "order_item_id",
        "order_id",
        "product_id",
        "ordered_at",
        "product_name",
        "product_price",
        "is_food_item",
        "is_drink_item",
        "supply_cost",
    )


def point_in_time_sales(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Join each unit sold to the product price and customer account valid at order time.

    Uses the snapshot tables in ``warehouse_dir`` if they exist, falling back to the raw extracts.
    """
    warehouse = Warehouse(spark, raw_dir)
    if warehouse_dir:
        register_histories(warehouse, TableStore(spark, warehouse_dir))
    timestamped_orders = replace(Staging.orders, days=()).stage(
        warehouse.raw.table("raw_orders")
    )
    return join_point_in_time_versions(
        warehouse.store_items,
        timestamped_orders,
        warehouse.products,
        warehouse.products_snapshot,
        warehouse.customer_accounts_snapshot,
    )


def orders_mart(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return each store order with its item counts, cost and per-customer sequence number."""
    return Warehouse(spark, raw_dir).orders_mart.select(
        "order_id",
        "location_id",
        "customer_id",
        "ordered_at",
        "subtotal",
        "tax_paid",
        "order_total",
        "count_order_items",
        "count_food_items",
        "count_drink_items",
        "is_food_order",
        "is_drink_order",
        "order_items_subtotal",
        "order_cost",
        "customer_order_number",
    )


def sales_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return store order counts and revenue by category: food, drink, both or neither."""
    return Warehouse(spark, raw_dir).sales_by_category


def sales_by_location(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank stores by revenue. Also writes the store dimension ``locations``."""
    warehouse = Warehouse(spark, raw_dir)
    publish(warehouse, TableStore(spark, warehouse_dir), "locations")
    return warehouse.sales_by_location


def sales_overview(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the sales dashboard series: revenue by month, by category and for the top ten stores."""
    warehouse = Warehouse(spark, raw_dir)
    return commerce.sales_overview(
        warehouse.store_sales_build,
        warehouse.sales_by_category,
        warehouse.sales_by_location,
    )


def order_status_current(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the current status of each order that has a status history."""
    return Warehouse(spark, raw_dir).order_status_current


def order_adjustment_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Summarize post-sale credits and corrections per order."""
    return Warehouse(spark, raw_dir).order_adjustment_summary.select(
        "order_id",
        "adjustment_count",
        "total_adjustment_cents",
        "total_adjustment",
        "credit_count",
        "correction_count",
    )


def recent_orders_search(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    order_like: str | None = "A[0-9]",
    customer_like: str | None = "B",
    orders: int = 500,
) -> DataFrame:
    """Filter the most recent orders by regular expressions on order ID and customer ID.

    Also writes the unfiltered orders to ``recent_orders`` and their totals to
    ``recent_order_totals``.
    """
    warehouse = Warehouse(spark, raw_dir)
    store = TableStore(spark, warehouse_dir)
    order_headers = warehouse.store_orders.select(
        "order_id", "customer_id", "ordered_at", "order_total"
    )
    recent_df = materialize(commerce.get_recent_orders(order_headers, orders))
    with_counts_df = commerce.with_item_counts(recent_df, warehouse.stg.order_items)
    enriched_df = store.replace(
        "recent_orders",
        commerce.with_order_numbers(with_counts_df, warehouse.stg.orders),
    )
    store.replace("recent_order_totals", commerce.order_totals(enriched_df))
    return commerce.search_orders(enriched_df, order_like, customer_like)


def date_dimension(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the date dimension for 2000 through 2029, with daily store order counts."""
    return Warehouse(spark, raw_dir).date_dimension
