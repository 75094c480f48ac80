"""Data quality checks for every scheduled run, covering the most common source data issues.

Checks use ``WARN`` severity for known and tolerated issues, such as browser clock skew.
"""

from __future__ import annotations

from tillworks.quality.checks import (
    WARN,
    AcceptedValues,
    NotNull,
    Relationship,
    ExpressionCheck,
    Unique,
)
from tillworks.quality.vocabulary import ACCEPTED_VALUES

ITEM_ORDER_CHECK = Relationship(
    "item_order", "stg_order_items", "order_id", "stg_orders", row_id="order_item_id"
)
ORDER_CUSTOMER_CHECK = Relationship(
    "order_customer", "stg_orders", "customer_id", "stg_customers", row_id="order_id"
)
ORDER_TOTAL_CHECK = ExpressionCheck(
    "order_total_adds_up",
    "orders_mart",
    "order_total_cents = subtotal_cents + tax_paid_cents",
    row_id="order_id",
)

RELATIONSHIP_CHECKS = (
    ITEM_ORDER_CHECK,
    ORDER_CUSTOMER_CHECK,
    Relationship(
        "event_session",
        "stg_web_events",
        "session_id",
        "stg_sessions",
        row_id="event_id",
        severity=WARN,
    ),
    Relationship(
        "event_product",
        "stg_web_events",
        "product_id",
        "stg_products",
        row_id="event_id",
    ),
    Relationship(
        "session_customer",
        "stg_sessions",
        "customer_id",
        "stg_customers",
        row_id="session_id",
    ),
    Relationship(
        "checkout_cart", "stg_checkouts", "cart_id", "stg_carts", row_id="checkout_id"
    ),
    Relationship(
        "attempt_checkout",
        "stg_payment_attempts",
        "checkout_id",
        "stg_checkouts",
        row_id="payment_attempt_id",
        severity=WARN,
    ),
)

UNIQUE_KEY_CHECKS = (
    Unique("order_unique", "stg_orders", ("order_id",)),
    Unique("item_unique", "stg_order_items", ("order_item_id",)),
    Unique("event_unique", "stg_web_events", ("event_id",)),
    Unique("loyalty_customer_unique", "stg_loyalty_accounts", ("customer_id",)),
    Unique(
        "checkout_coupon_unique",
        "stg_coupon_redemptions",
        ("checkout_id", "coupon_id"),
        severity=WARN,
    ),
    Unique(
        "review_voter_unique",
        "stg_review_votes",
        ("review_id", "customer_id"),
        severity=WARN,
    ),
)

ACCEPTED_VALUES_CHECKS = tuple(
    AcceptedValues(name, table, column, ACCEPTED_VALUES[table, column])
    for name, table, column in (
        ("event_type_values", "stg_web_events", "event_type"),
        ("referrer_values", "stg_sessions", "referrer_source"),
        ("checkout_status_values", "stg_checkouts", "status"),
        ("attempt_status_values", "stg_payment_attempts", "status"),
        ("channel_values", "stg_marketing_events", "channel"),
        ("priority_values", "stg_support_tickets", "priority"),
    )
)

ROW_RULE_CHECKS = (
    ORDER_TOTAL_CHECK,
    ExpressionCheck(
        "order_items_match",
        "orders_mart",
        "subtotal_cents = order_items_subtotal_cents",
        row_id="order_id",
        severity=WARN,
    ),
    ExpressionCheck(
        "session_ends_after_start",
        "stg_sessions",
        "ended_at >= started_at",
        row_id="session_id",
        severity=WARN,
    ),
    ExpressionCheck(
        "checkout_completed_has_time",
        "stg_checkouts",
        "status <> 'completed' or completed_at is not null",
        row_id="checkout_id",
    ),
    ExpressionCheck(
        "refund_within_capture",
        "payment_outcomes",
        "refunded_amount_cents <= captured_amount_cents",
        row_id="payment_attempt_id",
    ),
    ExpressionCheck(
        "cart_quantity_positive",
        "stg_carts",
        "array_min(line_items.quantity) > 0",
        row_id="cart_id",
        severity=WARN,
    ),
    ExpressionCheck(
        "review_rating_range",
        "stg_reviews",
        "rating between 1 and 5",
        row_id="review_id",
    ),
    ExpressionCheck(
        "tax_rate_range",
        "stg_tax_rates",
        "tax_rate between 0 and 0.15",
        row_id="region",
    ),
)

NOT_NULL_CHECKS = (
    NotNull("event_session_filled", "stg_web_events", "session_id"),
    NotNull("checkout_cart_filled", "stg_checkouts", "cart_id"),
    NotNull("attempt_checkout_filled", "stg_payment_attempts", "checkout_id"),
)

ROUTINE_CHECKS = (
    *RELATIONSHIP_CHECKS,
    *UNIQUE_KEY_CHECKS,
    *ACCEPTED_VALUES_CHECKS,
    *ROW_RULE_CHECKS,
    *NOT_NULL_CHECKS,
)
