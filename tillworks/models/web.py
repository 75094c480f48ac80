"""Web shop clickstream models: events, sessions, carts and the purchase funnel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import coalesce_false, coalesce_zero
from tillworks.functions.dates import SECOND, truncate_to_day, elapsed_units
from tillworks.functions.lists import (
    line_amounts,
    list_count,
    list_size,
    list_sum_or_zero,
    mask_list_by_label,
    drop_list_columns,
)
from tillworks.functions.money import in_dollars, with_dollars
from tillworks.operators.joins import salted_join, skew_safe_join
from tillworks.operators.ranking import deduplicate_sparse
from tillworks.operators.summaries import summarize

# Deduplication keeps the row that sorts highest on these columns. Listing every column makes the
# result deterministic regardless of arrival order.
DEDUP_ORDER_COLUMNS = (
    "occurred_at",
    "loaded_at",
    "session_id",
    "product_sku",
    "event_type",
    "page_url",
    "search_query",
)
BROWSING_MILESTONES = ("product_view", "search", "add_to_cart")


def event_dedup_order() -> list[Column]:
    """Return the sort order for deduplicating events. The first row in this order is kept."""
    return [F.desc_nulls_last(name) for name in DEDUP_ORDER_COLUMNS]


def deduplicate_events(stg_web_events: DataFrame) -> DataFrame:
    """Deduplicate events by ``event_id`` and add ``event_date``."""
    events = deduplicate_sparse(stg_web_events, ["event_id"], event_dedup_order())
    return events.withColumn("event_date", truncate_to_day("occurred_at"))


def fct_web_event(stg_web_events: DataFrame, stg_sessions: DataFrame) -> DataFrame:
    """Return deduplicated clickstream events, with the customer from any matching session."""
    events = deduplicate_events(stg_web_events)
    sessions = stg_sessions.select("session_id", "customer_id", "is_authenticated")
    return salted_join(
        events, sessions, "session_id", "event_id", sample_from=stg_web_events
    )


def fct_session(stg_sessions: DataFrame, stg_web_events: DataFrame) -> DataFrame:
    """Compute each session's duration, event count (including duplicates) and milestone flags."""
    milestones = {
        f"has_{name}": F.bool_or(F.col("event_type") == name)
        for name in BROWSING_MILESTONES
    }
    aggregations = {"event_count": F.count("*"), **milestones}
    activity = summarize(stg_web_events, ["session_id"], aggregations)
    return stg_sessions.join(activity, "session_id", "left").withColumns(
        {
            "duration_seconds": elapsed_units("started_at", "ended_at", SECOND),
            "event_count": coalesce_zero("event_count"),
            **{flag: coalesce_false(flag) for flag in milestones},
        }
    )


def summarize_checkout_payments(stg_payment_attempts: DataFrame) -> DataFrame:
    """Count payment attempts per checkout and flag whether any was captured."""
    return stg_payment_attempts.groupBy("checkout_id").agg(
        F.count("*").alias("payment_attempts"),
        F.bool_or(F.col("status") == "captured").alias("is_paid"),
    )


def mart_session_funnel(
    fct_session: DataFrame,
    stg_customer_devices: DataFrame,
    carts: DataFrame,
    checkouts: DataFrame,
    stg_payment_attempts: DataFrame,
) -> DataFrame:
    """Flag the funnel stages that each session reached. No stage requires an earlier one.

    Payment attempts are rolled up to checkouts, then carts, then sessions, so the joins do not
    fan out and the result has one row per session.
    """
    checked_out_carts = (
        checkouts.join(
            summarize_checkout_payments(stg_payment_attempts), "checkout_id", "left"
        )
        .groupBy("cart_id")
        .agg(F.lit(True).alias("has_checkout"), F.bool_or("is_paid").alias("is_paid"))
    )
    funnel_flags = (
        carts.join(checked_out_carts, "cart_id", "left")
        .groupBy("session_id")
        .agg(
            F.lit(True).alias("has_cart"),
            F.bool_or("has_checkout").alias("has_checkout"),
            F.bool_or("is_paid").alias("is_paid"),
        )
    )
    devices = summarize(
        stg_customer_devices, ["device_id"], {"device_type": F.max("device_type")}
    )
    session_funnel = fct_session.join(funnel_flags, "session_id", "left")
    return skew_safe_join(session_funnel, devices, ["device_id"]).fillna(
        {
            "device_type": "unknown",
            "has_cart": False,
            "has_checkout": False,
            "is_paid": False,
        }
    )


def fct_cart_item(stg_cart_items: DataFrame, products: DataFrame) -> DataFrame:
    """Compare each cart line's price when it was added with the current catalogue price."""
    prices = products.select(
        "product_id", "product_price_cents", F.lit(True).alias("is_listed")
    )
    price_at_add = F.col("unit_price_cents")
    current_price = F.col("product_price_cents")
    lines = salted_join(stg_cart_items, prices, "product_id", "cart_id").select(
        "cart_id",
        "line_number",
        "product_id",
        "quantity",
        price_at_add.alias("unit_price_at_add_cents"),
        current_price.alias("current_unit_price_cents"),
        (current_price - price_at_add).alias("price_drift_cents"),
        (F.col("quantity") * price_at_add).alias("line_total_cents"),
        F.col("removed_at").isNotNull().alias("is_removed"),
        "is_saved_for_later",
        coalesce_false("is_listed").alias("is_still_in_catalogue"),
        "added_at",
        "removed_at",
    )
    return in_dollars(lines)


def fct_cart(stg_carts: DataFrame) -> DataFrame:
    """Compute line counts, active quantity and subtotal for each cart.

    The active quantity and subtotal exclude lines that were removed or saved for later.
    """
    is_active = F.zip_with(
        "line_items.removed_at",
        "line_items.is_saved_for_later",
        lambda removed_at, is_saved: removed_at.isNull() & ~is_saved,
    )
    active_amounts = mask_list_by_label(line_amounts("line_items"), is_active, True)
    carts = stg_carts.withColumns(
        {
            "line_item_count": list_size("line_items.quantity"),
            "active_quantity": list_sum_or_zero(
                mask_list_by_label("line_items.quantity", is_active, True)
            ),
            "cart_subtotal_cents": list_sum_or_zero(active_amounts),
            "saved_for_later_count": list_count("line_items.is_saved_for_later", True),
            "is_abandoned": F.col("status") == "abandoned",
        }
    )
    return with_dollars(drop_list_columns(carts))
