"""Web checkout models: order value, tax, discounts and revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.aggregates import sum_or_zero
from tillworks.functions.columns import coalesce_zero
from tillworks.functions.dates import SECOND, elapsed_units, period_start
from tillworks.functions.lists import (
    first_event_at,
    line_amounts,
    line_counts,
    list_size,
    list_sum_or_zero,
    drop_list_columns,
)
from tillworks.functions.money import apply_rate, in_dollars, safe_ratio
from tillworks.operators.joins import broadcast_if_small, rollup_children
from tillworks.operators.summaries import summarize

# Discount granted by a free-shipping promotion when shipping is already free.
FREE_SHIPPING_FALLBACK_CENTS = 300


def fct_checkout(stg_checkouts: DataFrame) -> DataFrame:
    """Compute each checkout's value, discounts, step timestamps and failures without a shuffle.

    ``last_failure_reason`` is the lexicographic maximum, not the most recent reason.
    """
    checkouts = stg_checkouts.withColumns(
        {
            **line_counts("line_items"),
            "items_subtotal_cents": list_sum_or_zero(line_amounts("line_items")),
            "discount_amount_cents": list_sum_or_zero(
                "redemptions.discount_amount_cents"
            ),
            "address_entered_at": first_event_at("event_log", "address_entered"),
            "shipping_selected_at": first_event_at("event_log", "shipping_selected"),
            "failure_count": list_size("failures.failure_reason"),
            "last_failure_reason": F.array_max("failures.failure_reason"),
            "time_to_complete_seconds": elapsed_units(
                "started_at", "completed_at", SECOND
            ),
            "is_completed": F.col("status") == "completed",
        }
    )
    order_total = F.col("items_subtotal_cents") + F.col("shipping_cost_cents")
    return drop_list_columns(checkouts).withColumn("order_total_cents", order_total)


def with_tax(checkouts: DataFrame, stg_tax_rates: DataFrame) -> DataFrame:
    """Add sales tax on the item subtotal by shipping region. Unknown regions get zero tax."""
    rates = stg_tax_rates.select(
        F.col("region").alias("shipping_region"),
        F.col("tax_rate").try_cast("decimal(16,4)").alias("tax_rate"),
    )
    tax = coalesce_zero(apply_rate("items_subtotal_cents", F.col("tax_rate")))
    with_rates = checkouts.join(broadcast_if_small(rates), "shipping_region", "left")
    return with_rates.withColumn("tax_amount_cents", tax)


def fct_checkout_tax(fct_checkout: DataFrame, stg_tax_rates: DataFrame) -> DataFrame:
    """Return the tax rate and tax amount for every checkout, regardless of status."""
    return with_tax(fct_checkout, stg_tax_rates).select(
        "checkout_id",
        "shipping_region",
        "items_subtotal_cents",
        "tax_rate",
        "tax_amount_cents",
    )


def fct_revenue(fct_checkout: DataFrame, fct_payment: DataFrame) -> DataFrame:
    """Compute gross and net revenue per completed checkout, across all payment attempts.

    Gross is items plus shipping minus discounts and refunds, excluding tax. Net is gross minus fees.
    """
    completed = fct_checkout.filter("is_completed").select(
        "checkout_id",
        "customer_id",
        "completed_at",
        "shipping_region",
        "items_subtotal_cents",
        "shipping_cost_cents",
        "discount_amount_cents",
    )
    deductions = {
        name: F.sum(name) for name in ("refunded_amount_cents", "processing_fee_cents")
    }
    gross = (
        F.col("items_subtotal_cents")
        + F.col("shipping_cost_cents")
        - F.col("discount_amount_cents")
        - F.col("refunded_amount_cents")
    )
    return rollup_children(
        completed, fct_payment, ["checkout_id"], deductions
    ).withColumns(
        {
            "gross_revenue_cents": gross,
            "net_revenue_cents": gross - F.col("processing_fee_cents"),
        }
    )


def mart_revenue_profitability(fct_revenue: DataFrame) -> DataFrame:
    """Aggregate web subtotal, deductions, and gross and net revenue by completion month."""
    amount_cols = (
        "items_subtotal_cents",
        "discount_amount_cents",
        "refunded_amount_cents",
        "processing_fee_cents",
        "gross_revenue_cents",
        "net_revenue_cents",
    )
    monthly = summarize(
        fct_revenue,
        [period_start("completed_at", "month").alias("month")],
        {"checkout_count": F.count("*"), **{name: F.sum(name) for name in amount_cols}},
    )
    net_margin = safe_ratio("net_revenue", "gross_revenue")
    return in_dollars(monthly).withColumn("net_margin_pct", net_margin)


def fct_coupon_redemption(
    stg_coupon_redemptions: DataFrame, stg_coupons: DataFrame, stg_promotions: DataFrame
) -> DataFrame:
    """Enrich redemptions with the checkout total, coupon code and promotion. Duplicates are kept."""
    order_total = list_sum_or_zero(line_amounts("line_items")) + F.col(
        "shipping_cost_cents"
    )
    promotions = stg_promotions.withColumn("named_promotion_id", F.col("promotion_id"))
    coupons = stg_coupons.withColumnRenamed("promotion_id", "named_promotion_id")
    return (
        drop_list_columns(
            stg_coupon_redemptions.withColumn("order_total_cents", order_total)
        )
        .join(broadcast_if_small(coupons), "coupon_id", "left")
        .join(broadcast_if_small(promotions), "named_promotion_id", "left")
        .drop("named_promotion_id")
    )


def with_expected_discount(redemptions: DataFrame) -> DataFrame:
    """Add the expected discount under the promotion's rule and the actual discount's deviation.

    A promotion gives a percentage off the total, a fixed amount off, or otherwise free shipping,
    capped at its maximum discount. As in the checkout system, minimum order value is not enforced.
    """
    promotion_type = F.col("promotion_type")
    value = F.col("discount_value")
    is_percentage = promotion_type == "percentage_off"
    is_fixed = promotion_type == "fixed_amount_off"
    is_free_shipping = ~is_percentage & ~is_fixed
    uncapped = (
        F.when(is_percentage, F.expr("order_total_cents * discount_value div 100"))
        .when(is_fixed, value)
        .when(is_free_shipping, F.col("shipping_cost_cents"))
    )
    capped = F.when(uncapped.isNotNull(), F.least(uncapped, "max_discount_cents"))
    expected = F.when(
        is_free_shipping & (capped == 0), FREE_SHIPPING_FALLBACK_CENTS
    ).otherwise(capped)
    difference = F.col("discount_amount_cents") - F.col("rule_discount_cents")
    with_expected = redemptions.withColumn("rule_discount_cents", expected)
    return with_expected.withColumn("difference_cents", difference)


def mart_promotions(redemptions: DataFrame, fct_revenue: DataFrame) -> DataFrame:
    """Aggregate usage and revenue per redeemed promotion. Unknown promotions form one null row.

    A checkout's gross revenue is attributed once per redemption, so duplicates double-count it.
    """
    gross = fct_revenue.select("checkout_id", "gross_revenue_cents")
    return (
        redemptions.join(gross, "checkout_id", "left")
        .groupBy("promotion_id", "promotion_name", "promotion_type")
        .agg(
            F.count("*").alias("redemption_count"),
            F.count_distinct("customer_id").alias("redeeming_customers"),
            F.sum("discount_amount_cents").alias("total_discount_given_cents"),
            sum_or_zero("gross_revenue_cents").alias("attributed_revenue_cents"),
        )
        .transform(in_dollars)
    )
