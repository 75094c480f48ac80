"""Inventory and purchasing models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.aggregates import sum_or_zero
from tillworks.functions.columns import coalesce_zero
from tillworks.functions.dates import truncate_to_hour
from tillworks.operators.joins import (
    broadcast_if_small,
    rollup_children,
    skew_safe_join,
)
from tillworks.operators.ranking import deduplicate
from tillworks.operators.running import with_floored_balance
from tillworks.operators.summaries import summarize

POSITION_KEYS = ("warehouse_id", "product_id")


def dim_inventory_level(level_history: DataFrame) -> DataFrame:
    """Return the SCD Type 2 history of on-hand quantity and reorder point per warehouse and product."""
    return level_history.select(
        *POSITION_KEYS,
        "quantity_on_hand",
        "reorder_point",
        "valid_from",
        "valid_to",
        "is_current",
    )


def get_latest_levels(stock_extracts: DataFrame) -> DataFrame:
    """Return the latest level per warehouse and product without building the full history."""
    return deduplicate(stock_extracts, POSITION_KEYS, [F.desc("extracted_at")])


def fct_inventory_position(
    levels: DataFrame, stg_stock_reservations: DataFrame
) -> DataFrame:
    """Compute current stock net of held reservations. The reorder flag uses on-hand quantity."""
    current_levels = levels.select(*POSITION_KEYS, "quantity_on_hand", "reorder_point")
    held = stg_stock_reservations.filter(F.col("status") == "held")
    on_hand = F.col("quantity_on_hand")
    positions = rollup_children(
        current_levels, held, POSITION_KEYS, {"held_quantity": F.sum("quantity")}
    )
    return positions.withColumns(
        {
            "available_quantity": on_hand - F.col("held_quantity"),
            "is_below_reorder_point": on_hand <= F.col("reorder_point"),
        }
    )


def with_warehouse(df: DataFrame, stg_warehouses: DataFrame) -> DataFrame:
    """Add the warehouse name and region, null for unknown warehouses."""
    return df.join(broadcast_if_small(stg_warehouses), "warehouse_id", "left")


def mart_inventory_health(
    positions: DataFrame, products: DataFrame, stg_warehouses: DataFrame
) -> DataFrame:
    """Enrich inventory positions with the product name and the warehouse name and region."""
    names = products.select("product_id", "product_name")
    return with_warehouse(positions.join(names, "product_id", "left"), stg_warehouses)


def stock_balance(stg_inventory_transactions: DataFrame) -> DataFrame:
    """Compute the running stock balance, floored at zero so shortfalls do not carry forward.

    Transactions are ordered by timestamp, then ID. Rows with a null warehouse, product or timestamp
    are excluded.
    """
    transactions = stg_inventory_transactions.dropna(
        subset=[*POSITION_KEYS, "occurred_at"]
    ).select(
        F.col("inventory_transaction_id").alias("move_id"),
        *POSITION_KEYS,
        "occurred_at",
        "quantity_delta",
    )
    return with_floored_balance(
        transactions,
        keys=POSITION_KEYS,
        order=["occurred_at", "move_id"],
        blocks=[truncate_to_hour("occurred_at")],
        delta="quantity_delta",
    )


def fct_purchase_order_item(
    stg_purchase_order_items: DataFrame, stg_goods_receipts: DataFrame
) -> DataFrame:
    """Reconcile each purchase order line with the goods received for its order and product.

    Receipts have no line ID, so lines for the same order and product each get the full receipt total.
    """
    join_keys = ["purchase_order_id", "product_id"]
    receipts = stg_goods_receipts.groupBy(*join_keys).agg(
        F.sum("quantity_received").alias("received"),
        F.count_if(F.col("condition") != "good").alias("issues"),
    )
    ordered = F.col("quantity_ordered")
    received = coalesce_zero("received")
    return skew_safe_join(stg_purchase_order_items, receipts, join_keys).select(
        "purchase_order_item_id",
        *join_keys,
        ordered,
        (ordered * F.col("unit_cost_cents")).alias("ordered_value_cents"),
        received.alias("quantity_received"),
        (ordered - received).alias("quantity_outstanding"),
        coalesce_zero("issues").alias("quality_issue_count"),
        F.try_divide(received, ordered).alias("fill_rate"),
    )


def mart_supplier_performance(
    stg_purchase_orders: DataFrame,
    stg_suppliers: DataFrame,
    purchase_lines: DataFrame,
    stg_goods_receipts: DataFrame,
) -> DataFrame:
    """Aggregate ordered value, fill rate, quality issues and late arrivals per supplier with orders.

    An order's arrival time is its earliest receipt. Lines and receipts are pre-aggregated per order
    before joining to orders, and orders are aggregated per supplier before joining to suppliers.
    """
    sum_cols = [
        "quantity_ordered",
        "quantity_received",
        "ordered_value_cents",
        "quality_issue_count",
    ]
    order_measures = {
        "line_count": F.count("*"),
        **{name: F.sum(name) for name in sum_cols},
    }
    join_keys = ["purchase_order_id"]
    orders = rollup_children(
        _deduplicate_records(stg_purchase_orders, *join_keys),
        purchase_lines,
        join_keys,
        order_measures,
    )
    arrivals = summarize(
        stg_goods_receipts, join_keys, {"arrived_at": F.min("received_at")}
    )
    measures = {
        "purchase_orders": F.count("*"),
        **{name: sum_or_zero(name) for name in order_measures},
        "fill_rate": F.try_divide(
            F.sum("quantity_received"), F.sum("quantity_ordered")
        ),
        "arrived_orders": F.count("arrived_at"),
        "late_orders": F.count_if(F.col("arrived_at") > F.col("expected_at")),
    }
    names = _deduplicate_records(stg_suppliers, "supplier_id").select(
        "supplier_id", "supplier_name"
    )
    return (
        summarize(orders.join(arrivals, join_keys, "left"), ["supplier_id"], measures)
        .join(broadcast_if_small(names), "supplier_id", "left")
        .select("supplier_id", "supplier_name", *measures)
    )


def _deduplicate_records(df: DataFrame, key: str) -> DataFrame:
    """Drop rows with a null ``key`` and keep the first record per key, ordered by ``record_id``."""
    return deduplicate(df.dropna(subset=key), [key], ["record_id"])
