"""Web analytics queries: sessions, carts and the purchase funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.reports import commerce
from tillworks.warehouse import Warehouse


def session_facts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the duration, event count and browsing activity flags of each session."""
    return Warehouse(spark, raw_dir).session_facts.select(
        "session_id",
        "customer_id",
        "device_id",
        "started_at",
        "referrer_source",
        "is_authenticated",
        "duration_seconds",
        "event_count",
        "has_product_view",
        "has_search",
        "has_add_to_cart",
    )


def session_funnel(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the funnel stages each session reached, from product view to payment."""
    return Warehouse(spark, raw_dir).session_funnel.select(
        "session_id",
        "referrer_source",
        "device_type",
        "has_product_view",
        "has_search",
        "has_add_to_cart",
        "has_cart",
        "has_checkout",
        "is_paid",
    )


def funnel_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Summarize sessions and conversion rates per funnel stage overall, by device and by channel."""
    return commerce.funnel_report(Warehouse(spark, raw_dir).session_funnel)


def cart_line_price_drift(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compare each cart line's price when added with the current catalog price."""
    return Warehouse(spark, raw_dir).cart_line_price_drift.drop(
        "added_at", "removed_at"
    )


def cart_facts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the size, value and abandonment status of each cart."""
    return Warehouse(spark, raw_dir).cart_facts.select(
        "cart_id",
        "customer_id",
        "session_id",
        "status",
        "line_item_count",
        "active_quantity",
        "cart_subtotal",
        "saved_for_later_count",
        "is_abandoned",
    )
