"""Operations queries: inventory, purchasing, fulfillment, shipping and returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.models.inventory import stock_balance
from tillworks.reports import finance
from tillworks.reports import operations as reports
from tillworks.scratch import materialize
from tillworks.sources.store import TableStore
from tillworks.warehouse import Warehouse


def inventory_position(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return current stock per warehouse and product, net of held reservations, with reorder flags."""
    return Warehouse(spark, raw_dir).inventory_position.select(
        "warehouse_id",
        "product_id",
        "product_name",
        "warehouse_name",
        "region",
        "quantity_on_hand",
        "reorder_point",
        "held_quantity",
        "available_quantity",
        "is_below_reorder_point",
    )


def inventory_report(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    region: str | None = None,
) -> DataFrame:
    """Summarize stock per warehouse, optionally for one region. Also writes ``reorder_alerts``."""
    warehouse = Warehouse(spark, raw_dir)
    positions = materialize(
        reports.get_positions_in_region(
            warehouse.stock_positions, warehouse.stg.warehouses, region
        )
    )
    TableStore(spark, warehouse_dir).replace(
        "reorder_alerts", reports.reorder_alerts(positions)
    )
    return reports.inventory_report(positions)


def inventory_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Summarize all stock in one row: on hand, held, available and positions to reorder."""
    return reports.compute_inventory_totals(Warehouse(spark, raw_dir).stock_positions)


def stock_running_balance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute the running stock balance per warehouse and product, floored at zero."""
    transactions = Warehouse(spark, raw_dir).stg.inventory_transactions
    return stock_balance(transactions).drop("quantity_delta")


def purchase_line_fill(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compare ordered and received quantities for each purchase order line."""
    return Warehouse(spark, raw_dir).purchase_line_fill


def supplier_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return ordered value, fill rate, quality issues and late deliveries per supplier."""
    return Warehouse(spark, raw_dir).supplier_performance


def fulfillment_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the picking, packing and shipping times of each fulfillment order."""
    return Warehouse(spark, raw_dir).fulfillment_performance.select(
        "fulfillment_order_id",
        "warehouse_id",
        "warehouse_name",
        "status",
        "line_item_count",
        "total_quantity",
        "picking_minutes",
        "packing_minutes",
        "shipped_at",
        "hours_to_ship",
        "is_shipped",
        "is_cancelled",
    )


def fulfillment_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Summarize fulfillment rates and times overall, by warehouse and by status."""
    return reports.build_fulfillment_report(
        Warehouse(spark, raw_dir).fulfillment_performance
    )


def shipment_delivery(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the delivery time, attempt count and late flag of each shipment."""
    return Warehouse(spark, raw_dir).shipment_delivery.select(
        "shipment_id",
        "carrier_id",
        "carrier_name",
        "status",
        "line_item_count",
        "total_quantity",
        "delivery_attempt_count",
        "delivered_at",
        "is_delivered",
        "hours_to_deliver",
        "was_late",
    )


def carrier_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Summarize deliveries, lateness, delivery time and attempts overall, by carrier and by status."""
    return reports.build_carrier_report(Warehouse(spark, raw_dir).shipment_delivery)


def return_refunds(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List inspections and refunds per return. Also writes ``return_totals`` and ``return_counts``."""
    returns = Warehouse(spark, raw_dir).return_refunds
    TableStore(spark, warehouse_dir).replace_all(
        return_totals=finance.return_totals(returns),
        return_counts=finance.return_counts(returns),
    )
    return returns.select(
        "return_id",
        "shipment_id",
        "reason",
        "status",
        "line_item_count",
        "total_quantity",
        "inspection_count",
        "resellable_count",
        "has_unsellable_items",
        "refund_amount",
        "hours_to_refund",
        "is_refunded",
    )


def returns_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Summarize all returns in one row: refund rate, refund amount and time to refund."""
    return finance.return_totals(Warehouse(spark, raw_dir).return_refunds)


def unsellable_returns(spark: SparkSession, raw_dir: str) -> DataFrame:
    """List the returns that contain unsellable items."""
    return finance.get_unsellable_returns(Warehouse(spark, raw_dir).return_refunds)
