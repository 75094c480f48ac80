"""Fulfilment, shipping and returns models. Fact tables use row-level expressions (no shuffle)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import HOUR, MINUTE, elapsed_units
from tillworks.functions.lists import (
    first_event_at,
    line_counts,
    list_count,
    list_size,
    drop_list_columns,
)
from tillworks.models.inventory import with_warehouse
from tillworks.operators.joins import broadcast_if_small

WAREHOUSE_STEPS = (
    "picking_started",
    "picking_completed",
    "packing_started",
    "packing_completed",
)


def fct_fulfillment_order(stg_fulfillment_orders: DataFrame) -> DataFrame:
    """Compute line counts and warehouse step timestamps for each fulfilment order.

    The order's ``completed_at`` is used as its ``shipped_at``.
    """
    orders = stg_fulfillment_orders.withColumnRenamed(
        "completed_at", "shipped_at"
    ).withColumns(
        {
            **line_counts("line_items"),
            **{
                f"{step}_at": first_event_at("event_log", step)
                for step in WAREHOUSE_STEPS
            },
            "hours_to_ship": elapsed_units("created_at", "shipped_at", HOUR),
            "is_shipped": F.col("status") == "shipped",
            "is_cancelled": F.col("status") == "cancelled",
        }
    )
    return drop_list_columns(orders)


def mart_fulfillment_performance(
    fulfillments: DataFrame, stg_warehouses: DataFrame
) -> DataFrame:
    """Add warehouse details and picking and packing durations to each fulfilment order."""
    return with_warehouse(fulfillments, stg_warehouses).withColumns(
        {
            "picking_minutes": elapsed_units(
                "picking_started_at", "picking_completed_at", MINUTE
            ),
            "packing_minutes": elapsed_units(
                "packing_started_at", "packing_completed_at", MINUTE
            ),
        }
    )


def fct_shipment(stg_shipments: DataFrame) -> DataFrame:
    """Derive delivery metrics from tracking events. Undelivered shipments are not flagged late."""
    shipments = stg_shipments.withColumns(
        {
            **line_counts("line_items"),
            "delivery_attempt_count": list_size("delivery_attempts.attempt_number"),
            "delivered_at": first_event_at("event_log", "delivered"),
        }
    )
    delivered_at = F.col("delivered_at")
    return drop_list_columns(shipments).withColumns(
        {
            "is_delivered": delivered_at.isNotNull(),
            "hours_to_deliver": elapsed_units("shipped_at", delivered_at, HOUR),
            "was_late": delivered_at.isNotNull()
            & (delivered_at > F.col("estimated_delivery_at")),
        }
    )


def mart_shipping_delivery(
    fct_shipment: DataFrame, stg_carriers: DataFrame
) -> DataFrame:
    """Add the carrier name to each shipment."""
    return fct_shipment.join(broadcast_if_small(stg_carriers), "carrier_id", "left")


def fct_return(stg_returns: DataFrame) -> DataFrame:
    """Compute line counts, inspection counts and the refund flag for each return."""
    returns = stg_returns.withColumns(
        {
            **line_counts("line_items"),
            "inspection_count": list_size("inspections.inspection_result"),
            "resellable_count": list_count(
                "inspections.inspection_result", "resellable"
            ),
            "is_refunded": F.col("refund_status") == "completed",
        }
    )
    return drop_list_columns(returns)


def mart_refunds_returns(fct_return: DataFrame) -> DataFrame:
    """Add the time to refund and an unsellable-items flag to each return.

    An inspection with a null result counts as unsellable.
    """
    return fct_return.withColumns(
        {
            "has_unsellable_items": F.col("resellable_count")
            < F.col("inspection_count"),
            "hours_to_refund": elapsed_units("requested_at", "refunded_at", HOUR),
        }
    )
