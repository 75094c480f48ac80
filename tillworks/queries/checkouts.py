"""Web checkout, promotion and marketing attribution queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.plans.build import publish
from tillworks.reports import commerce, marketing
from tillworks.settings import DEFAULT_SETTINGS, Settings
from tillworks.sources.store import TableStore
from tillworks.warehouse import Warehouse


def checkout_facts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the order value, step timestamps and failures for each checkout."""
    return Warehouse(spark, raw_dir).checkout_facts.select(
        "checkout_id",
        "cart_id",
        "customer_id",
        "status",
        "line_item_count",
        "total_quantity",
        "items_subtotal_cents",
        "order_total_cents",
        "address_entered_at",
        "shipping_selected_at",
        "failure_count",
        "last_failure_reason",
        "time_to_complete_seconds",
        "is_completed",
    )


def checkout_tax(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the sales tax for each checkout, based on its shipping region."""
    return Warehouse(spark, raw_dir).checkout_tax


def checkout_revenue(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return gross and net revenue per completed checkout, after discounts, refunds and fees."""
    return Warehouse(spark, raw_dir, settings).checkout_revenue.select(
        "checkout_id",
        "items_subtotal_cents",
        "tax_amount_cents",
        "shipping_cost_cents",
        "discount_amount_cents",
        "refunded_amount_cents",
        "processing_fee_cents",
        "gross_revenue_cents",
        "net_revenue_cents",
    )


def coupon_discount_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compare each coupon redemption's actual discount with that expected by its promotion rule."""
    return Warehouse(spark, raw_dir).coupon_discount_audit.select(
        "checkout_id",
        "redemption_number",
        "code",
        "promotion_id",
        "promotion_type",
        "discount_amount_cents",
        "rule_discount_cents",
        "difference_cents",
    )


def promotion_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return redemptions, customers, total discount and revenue per promotion."""
    return Warehouse(spark, raw_dir).promotion_performance


def promotion_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return one row with total redemptions, discount and revenue for all redeemed promotions."""
    return commerce.promotion_totals(Warehouse(spark, raw_dir).promotion_performance)


def last_touch_attribution(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Attribute each completed checkout to the customer's last marketing click in the prior week."""
    return Warehouse(spark, raw_dir, settings).last_touch_attribution.select(
        "checkout_id",
        "customer_id",
        "campaign_id",
        "channel",
        "touch_at",
        "checkout_started_at",
        "hours_to_convert",
    )


def attributed_checkouts(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each attributed checkout with its campaign, channel, time to convert and revenue."""
    return Warehouse(spark, raw_dir, settings).attributed_checkouts.select(
        "checkout_id",
        "campaign_id",
        "channel",
        "hours_to_convert",
        "attributed_revenue",
    )


def campaign_performance(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return attributed checkouts, revenue and return on ad spend (ROAS) per campaign."""
    return Warehouse(spark, raw_dir, settings).campaign_performance.select(
        "campaign_id",
        "campaign_name",
        "is_active",
        "budget",
        "attributed_checkouts",
        "attributed_customers",
        "attributed_revenue",
        "roas",
    )


def campaign_totals(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row with budget and revenue for all campaigns, and ROAS for active campaigns."""
    return marketing.compute_campaign_totals(
        Warehouse(spark, raw_dir, settings).campaign_performance
    )


def attribution_report(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return attributed revenue by channel and time to convert.

    Also writes ``attributed_checkouts``.
    """
    warehouse = Warehouse(spark, raw_dir, settings)
    publish(warehouse, TableStore(spark, warehouse_dir), "attributed_checkouts")
    return marketing.build_attribution_report(
        warehouse.attributed_checkouts, settings.attribution_window
    )
