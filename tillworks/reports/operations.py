"""Queries for the inventory, fulfillment and shipping report pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.aggregates import true_fraction, sum_or_zero
from tillworks.models.inventory import with_warehouse
from tillworks.operators.summaries import summarize_by_dimensions


def get_positions_in_region(
    positions: DataFrame, stg_warehouses: DataFrame, region: str | None = None
) -> DataFrame:
    """Add warehouse name and region to stock positions, filtering by ``region`` if provided."""
    enriched = with_warehouse(positions, stg_warehouses)
    return enriched if region is None else enriched.filter(F.col("region") == region)


def inventory_report(positions: DataFrame) -> DataFrame:
    """Compute stock totals and reorder alert rate per warehouse, excluding unknown warehouses."""
    alert_count = F.count_if("is_below_reorder_point")
    return (
        positions.dropna(subset=["warehouse_name", "region"])
        .groupBy("warehouse_name", "region")
        .agg(
            F.count_distinct("product_id").alias("skus"),
            sum_or_zero("quantity_on_hand").alias("on_hand"),
            sum_or_zero("available_quantity").alias("available"),
            alert_count.alias("below_reorder"),
            (alert_count / F.count("*")).alias("alert_share"),
        )
    )


def compute_inventory_totals(positions: DataFrame) -> DataFrame:
    """Compute stock totals across all positions, including those in unknown warehouses."""
    return positions.agg(
        F.count("*").alias("positions"),
        sum_or_zero("quantity_on_hand").alias("on_hand"),
        sum_or_zero("held_quantity").alias("held"),
        sum_or_zero("available_quantity").alias("available"),
        F.count_if("is_below_reorder_point").alias("below_reorder"),
    )


def reorder_alerts(positions: DataFrame) -> DataFrame:
    """Return positions at or below their reorder point, lowest available quantity first."""
    return positions.filter("is_below_reorder_point").orderBy(
        "available_quantity", "warehouse_id", "product_id"
    )


def build_fulfillment_report(fulfillments: DataFrame) -> DataFrame:
    """Summarize fulfillment outcomes and step durations overall, by warehouse and by status."""
    measures = {
        "orders": F.count("*"),
        "shipped_rate": true_fraction("is_shipped"),
        "cancelled_rate": true_fraction("is_cancelled"),
        "avg_picking_minutes": F.avg("picking_minutes"),
        "avg_packing_minutes": F.avg("packing_minutes"),
        "avg_hours_to_ship": F.avg("hours_to_ship"),
    }
    return summarize_by_dimensions(
        fulfillments, {"warehouse": "warehouse_name", "status": "status"}, measures
    )


def on_time_rate() -> Column:
    """Return the on-time rate among delivered shipments that had a delivery estimate."""
    return true_fraction(F.when(F.col("is_delivered"), ~F.col("was_late")))


def build_carrier_report(shipments: DataFrame) -> DataFrame:
    """Summarize delivery counts, on-time rate, delivery time and delivery attempts.

    Metrics are computed overall, by carrier and by status.
    """
    measures = {
        "shipments": F.count("*"),
        "delivered": F.count_if("is_delivered"),
        "late": F.count_if("was_late"),
        "on_time_rate": on_time_rate(),
        "avg_hours_to_deliver": F.avg("hours_to_deliver"),
        "avg_delivery_attempts": F.avg("delivery_attempt_count"),
    }
    return summarize_by_dimensions(
        shipments, {"carrier": "carrier_name", "status": "status"}, measures
    )
