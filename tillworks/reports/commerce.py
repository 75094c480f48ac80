"""Queries for the sales, orders, promotions and funnel report pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.aggregates import sum_dollars, sum_or_zero
from tillworks.functions.money import HALF_TO_EVEN, safe_ratio
from tillworks.functions.text import contains_pattern
from tillworks.models import sales
from tillworks.operators.joins import broadcast_if_small
from tillworks.operators.ranking import top_k
from tillworks.operators.summaries import (
    summarize_by_dimensions,
    summarize,
    union_tagged,
)

# Maps each funnel stage after the initial session to its boolean flag column.
FUNNEL_STAGES = {
    "product_views": "has_product_view",
    "carts": "has_cart",
    "checkouts": "has_checkout",
    "paid": "is_paid",
}


def sales_overview(
    monthly: DataFrame,
    by_category: DataFrame,
    by_location: DataFrame,
    top_stores: int = 10,
) -> DataFrame:
    """Return order count and revenue series by month, by category and for the top stores."""

    def to_series(mart: DataFrame, label_col: str) -> DataFrame:
        return mart.select(
            F.col(label_col).cast("string").alias("label"), "order_count", "revenue"
        )

    series = {
        "month": to_series(monthly, "month"),
        "category": to_series(by_category, "category"),
        "store": to_series(
            by_location.filter(F.col("revenue_rank") <= top_stores), "location_name"
        ),
    }
    return union_tagged(series, "series")


def get_recent_orders(orders: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` most recent orders, breaking same-day ties by ascending order ID."""
    return top_k(orders, [F.desc("ordered_at"), "order_id"], n)


def with_item_counts(
    selected_orders: DataFrame, stg_order_items: DataFrame
) -> DataFrame:
    """Add ``count_order_items``, filtering items to the selected orders before any shuffle."""
    order_ids = broadcast_if_small(selected_orders.select("order_id"))
    items = sales.store_items(stg_order_items.join(order_ids, "order_id", "left_semi"))
    counts = summarize(items, ["order_id"], {"count_order_items": F.count("*")})
    return selected_orders.join(counts, "order_id", "left")


def with_order_numbers(selected_orders: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Add ``customer_order_number``, computed only for the customers of the selected orders."""
    buyer_ids = broadcast_if_small(
        selected_orders.select(F.col("customer_id").alias("buyer"))
    )
    order_history = stg_orders.join(
        buyer_ids, F.expr("customer_id <=> buyer"), "left_semi"
    )
    numbered = sales.with_customer_order_number(sales.store_orders(order_history))
    return selected_orders.join(
        numbered.select("order_id", "customer_order_number"), "order_id"
    )


def search_orders(
    orders: DataFrame, order_like: str | None = None, customer_like: str | None = None
) -> DataFrame:
    """Filter to orders whose order and customer IDs contain the patterns, where provided."""
    for column, pattern in (("order_id", order_like), ("customer_id", customer_like)):
        if pattern:
            orders = orders.filter(contains_pattern(column, pattern))
    return orders


def order_totals(orders: DataFrame) -> DataFrame:
    """Compute order count, total value, average items per order and first-order count."""
    return orders.agg(
        F.count("*").alias("orders"),
        sum_dollars("order_total").alias("total_value"),
        F.avg("count_order_items").alias("avg_items"),
        F.count_if(F.col("customer_order_number") == 1).alias("first_orders"),
    )


def promotion_totals(promotions: DataFrame) -> DataFrame:
    """Count redeemed promotions and sum their redemptions, discounts and revenue."""
    return promotions.agg(
        F.count("*").alias("promotions"),
        sum_or_zero("redemption_count").alias("redemptions"),
        sum_dollars("total_discount_given").alias("discount_given"),
        sum_dollars("attributed_revenue").alias("promotion_revenue"),
    )


def funnel_report(session_funnel: DataFrame) -> DataFrame:
    """Compute session count and percentage per stage: overall, by device and by traffic channel."""
    stage_counts = {"sessions": F.count("*")}
    stage_counts |= {stage: F.count_if(flag) for stage, flag in FUNNEL_STAGES.items()}
    percentage = safe_ratio(
        F.col("session_count") * 100, "all_sessions", 1, HALF_TO_EVEN
    )
    group_cols = ["dimension", "dimension_value"]
    return (
        summarize_by_dimensions(
            session_funnel,
            {"device": "device_type", "channel": "referrer_source"},
            stage_counts,
        )
        .withColumn("all_sessions", F.col("sessions"))
        .unpivot(
            [*group_cols, "all_sessions"], list(stage_counts), "stage", "session_count"
        )
        .withColumn("pct_of_sessions", percentage.cast("decimal(4,1)"))
        .drop("all_sessions")
    )
