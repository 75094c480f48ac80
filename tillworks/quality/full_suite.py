"""The full data quality suite: expectations for every staging view, dimension, fact and mart.

Each table declares its column constraints, and ``TableExpectations`` generates the checks. A staging
view's primary key is checked by default, and a foreign key references the view whose key has the
same name. Columns listed in ``ACCEPTED_VALUES`` may contain only those values. A check on a column
that is missing from its source is skipped until the column becomes available.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import DataFrame

from tillworks.quality.checks import Check, NotNull, TableResolver, Unique
from tillworks.quality.expectations import TableExpectations
from tillworks.staging.views import VIEW_PREFIX, Staging
from tillworks.warehouse import Warehouse


def _require_timestamp_when(condition: str, timestamp_col: str) -> tuple[str]:
    return (f"not ({condition}) or {timestamp_col} is not null",)


def _line_item_expectations(
    key: str, foreign_key: str, tolerated: str = ""
) -> TableExpectations:
    """Build expectations for line items, which may reference products no longer in the catalogue."""
    return TableExpectations(
        key, belongs_to=f"{foreign_key} product_id", tolerated=f"product_id {tolerated}"
    )


STAGING_EXPECTATIONS = {
    # Store sales
    "orders": TableExpectations(
        rules=("order_total_cents = subtotal_cents + tax_paid_cents",)
    ),
    "order_items": TableExpectations(belongs_to="order_id"),
    "order_status_history": TableExpectations(
        belongs_to="order_id", tolerated="order_id"
    ),
    "order_adjustments": TableExpectations(belongs_to="order_id"),
    "order_addresses": TableExpectations(belongs_to="order_id"),
    # Customers
    "customer_acquisition": TableExpectations(
        one_per="customer_id", may_name="campaign_id"
    ),
    "customer_devices": TableExpectations(belongs_to="customer_id"),
    "customer_accounts": TableExpectations(
        "account_id", may_name="customer_id", tolerated="customer_id"
    ),
    "customer_addresses": TableExpectations(belongs_to="customer_id"),
    "customer_consent": TableExpectations(
        belongs_to="customer_id", filled="granted_at"
    ),
    "customer_preferences": TableExpectations(one_per="customer_id"),
    # Catalogue
    "product_attributes": TableExpectations("attribute_id", belongs_to="product_id"),
    "product_brands": TableExpectations(
        one_per="product_id", may_name="brand_id", tolerated="brand_id"
    ),
    "product_category_map": TableExpectations(
        belongs_to="product_id category_id", together="product_id category_id"
    ),
    "product_images": TableExpectations("image_id", belongs_to="product_id"),
    "product_tags": TableExpectations(
        belongs_to="product_id", together="product_id tag"
    ),
    "product_categories": TableExpectations(
        may_name="parent_category_id",
        parents={"parent_category_id": ("stg_product_categories", "category_id")},
        tolerated="parent_category_id",
    ),
    "supplies": TableExpectations("supply_uuid"),
    # Inventory and purchasing
    "inventory_levels": TableExpectations(
        "inventory_level_id",
        belongs_to="warehouse_id product_id",
        together="warehouse_id product_id",
        ranges={"quantity_on_hand": (0, None)},
    ),
    "inventory_transactions": TableExpectations(
        belongs_to="warehouse_id product_id",
        rules=("transaction_type <> 'adjustment' or adjustment_reason is not null",),
        rules_need="adjustment_reason",
        tolerated="product_id",
    ),
    "stock_reservations": TableExpectations(belongs_to="warehouse_id checkout_id"),
    "supplier_products": TableExpectations(belongs_to="supplier_id product_id"),
    "purchase_orders": TableExpectations(belongs_to="supplier_id warehouse_id"),
    "purchase_order_items": TableExpectations(
        belongs_to="purchase_order_id product_id"
    ),
    "goods_receipts": TableExpectations(belongs_to="purchase_order_id"),
    # Browsing and carts. Client clocks can be skewed, and events may arrive before their session.
    "sessions": TableExpectations(
        may_name="customer_id device_id",
        rules=("ended_at >= started_at",),
        tolerated="1",
    ),
    "web_events": TableExpectations(
        belongs_to="session_id",
        may_name="product_id",
        filled="occurred_at",
        tolerated="session_id",
    ),
    "carts": TableExpectations(belongs_to="session_id", may_name="customer_id"),
    "cart_items": replace(
        _line_item_expectations("cart_item_id", "cart_id", "1"), rules=("quantity > 0",)
    ),
    "cart_events": TableExpectations(belongs_to="cart_id"),
    # Checkouts and promotions
    "checkouts": TableExpectations(belongs_to="cart_id", may_name="customer_id"),
    "checkout_items": _line_item_expectations(
        "checkout_item_id", "checkout_id", tolerated="checkout_id"
    ),
    "checkout_events": TableExpectations(
        "checkout_event_id", belongs_to="checkout_id", tolerated="checkout_id"
    ),
    "checkout_failures": TableExpectations(
        "checkout_failure_id", belongs_to="checkout_id"
    ),
    "coupon_redemptions": TableExpectations(
        "redemption_id",
        belongs_to="coupon_id checkout_id",
        together="coupon_id checkout_id",
        tolerated="coupon_id,checkout_id",
    ),
    "coupons": TableExpectations("coupon_id code", belongs_to="promotion_id"),
    "promotions": TableExpectations(
        rules=("ends_at >= starts_at",), rules_need="starts_at ends_at", tolerated="1"
    ),
    "tax_rates": TableExpectations(
        "tax_rate_id region", ranges={"tax_rate": (0, 0.15)}
    ),
    # Payments
    "payment_methods": TableExpectations(belongs_to="customer_id"),
    "payment_attempts": TableExpectations(
        belongs_to="checkout_id",
        may_name="payment_method_id",
        tolerated="checkout_id payment_method_id",
    ),
    "authorizations": TableExpectations(one_per="payment_attempt_id"),
    "captures": TableExpectations(one_per="authorization_id"),
    "refunds": TableExpectations(
        belongs_to="capture_id",
        rules=_require_timestamp_when("status = 'completed'", "refunded_at"),
    ),
    "disputes": TableExpectations("dispute_id", belongs_to="payment_attempt_id"),
    "payouts": TableExpectations(rules=("period_end > period_start",)),
    # Gift cards and loyalty
    "gift_cards": TableExpectations(
        "gift_card_id code",
        may_name="purchased_by_customer_id",
        parents={"purchased_by_customer_id": ("stg_customers", "customer_id")},
        rules=("current_balance_cents between 0 and initial_balance_cents",),
    ),
    "gift_card_transactions": TableExpectations(
        belongs_to="gift_card_id",
        may_name="related_checkout_id",
        parents={"related_checkout_id": ("stg_checkouts", "checkout_id")},
    ),
    "loyalty_accounts": TableExpectations(one_per="customer_id", belongs_to="tier_id"),
    "loyalty_transactions": TableExpectations(
        belongs_to="loyalty_account_id",
        may_name="reward_id related_checkout_id",
        parents={"related_checkout_id": ("stg_checkouts", "checkout_id")},
        rules=("transaction_type <> 'redeem' or reward_id is not null",),
        rules_need="reward_id",
    ),
    # Marketing
    "campaign_channels": TableExpectations(
        belongs_to="campaign_id", together="campaign_id channel"
    ),
    "marketing_events": TableExpectations(belongs_to="campaign_id customer_id"),
    # Fulfillment, shipping and returns
    "fulfillment_orders": TableExpectations(
        one_per="checkout_id",
        belongs_to="warehouse_id",
        rules=_require_timestamp_when("status = 'shipped'", "completed_at"),
    ),
    "fulfillment_items": _line_item_expectations(
        "fulfillment_item_id", "fulfillment_order_id"
    ),
    "fulfillment_events": TableExpectations(
        "fulfillment_event_id", belongs_to="fulfillment_order_id"
    ),
    "shipments": TableExpectations(
        one_per="fulfillment_order_id", belongs_to="carrier_id"
    ),
    "shipment_items": _line_item_expectations("shipment_item_id", "shipment_id"),
    "tracking_events": TableExpectations("tracking_event_id", belongs_to="shipment_id"),
    "delivery_attempts": TableExpectations(
        "delivery_attempt_id",
        belongs_to="shipment_id",
        together="shipment_id attempt_number",
    ),
    "returns": TableExpectations(
        belongs_to="shipment_id customer_id",
        rules=_require_timestamp_when("refund_status = 'completed'", "refunded_at"),
    ),
    "return_items": _line_item_expectations("return_item_id", "return_id"),
    "return_inspections": TableExpectations(
        "return_inspection_id",
        one_per="return_item_id",
        parents={"return_item_id": ("stg_return_items", "return_item_id")},
    ),
    "return_events": TableExpectations(belongs_to="return_id"),
    # Reviews and support
    "reviews": TableExpectations(
        belongs_to="product_id customer_id", rules=("rating between 1 and 5",)
    ),
    "review_votes": TableExpectations(
        "review_vote_id",
        belongs_to="review_id",
        together="review_id customer_id",
        tolerated="review_id,customer_id",
    ),
    "review_moderation_actions": TableExpectations(
        "moderation_action_id", one_per="review_id"
    ),
    "review_responses": TableExpectations("review_response_id", belongs_to="review_id"),
    "support_tickets": TableExpectations(
        belongs_to="customer_id",
        may_name="agent_id related_return_id",
        parents={"related_return_id": ("stg_returns", "return_id")},
        rules=_require_timestamp_when(
            "status in ('resolved', 'closed')", "resolved_at"
        ),
    ),
    "support_messages": TableExpectations("support_message_id", belongs_to="ticket_id"),
    "ticket_events": TableExpectations("ticket_event_id", belongs_to="ticket_id"),
}

# Views that are not business sources: accumulated snapshot extracts and pipeline run metadata.
UNCHECKED_VIEWS = {
    *("account_extracts", "product_extracts", "stock_extracts"),
    *("models", "invocations", "run_results", "test_results"),
}

# Dimensions and facts, keyed by model name.
CORE_EXPECTATIONS = {
    "int_customer_addresses": TableExpectations(
        "address_id",
        filled="customer_id",
        together="customer_id address_type address_line1",
        built_as="customer_address_dedup",
    ),
    "int_product_attributes": TableExpectations(
        one_per="product_id", built_as="product_attributes"
    ),
    "bridge_product_category": TableExpectations(
        belongs_to="product_id category_id",
        together="product_id category_id",
        parents={"category_id": ("dim_category", "category_id")},
        built_as="category_links",
    ),
    "dim_brand": TableExpectations("brand_id", built_as="brands"),
    "dim_category": TableExpectations(
        "category_id",
        rules=("not (is_top_level and has_orphaned_parent)",),
        built_as="category_dimension",
    ),
    "dim_customer": TableExpectations(
        belongs_to="customer_id",
        filled="account_id valid_from",
        together="account_id valid_from",
        built_as="customer_dimension",
    ),
    "dim_date": TableExpectations("date_id date_day", built_as="date_dimension"),
    "dim_inventory_level": TableExpectations(
        filled="warehouse_id product_id valid_from",
        together="warehouse_id product_id valid_from",
        built_as="inventory_levels_snapshot",
    ),
    "dim_product": TableExpectations(
        belongs_to="product_id",
        filled="valid_from product_price",
        together="product_id valid_from",
        built_as="product_dimension",
    ),
    "dim_product_rating": TableExpectations(
        one_per="product_id",
        ranges={"average_rating": (1, 5)},
        built_as="product_ratings",
    ),
    "fct_order_adjustment_summary": TableExpectations(
        one_per="order_id", built_as="order_adjustment_summary"
    ),
    "fct_order_status": TableExpectations(
        one_per="order_id", built_as="order_status_current"
    ),
    "fct_inventory_position": TableExpectations(
        belongs_to="warehouse_id",
        filled="product_id",
        ranges={"available_quantity": (0, None)},
        built_as="stock_positions",
    ),
    "fct_purchase_order_item": TableExpectations(
        "purchase_order_item_id",
        belongs_to="purchase_order_id",
        ranges={"fill_rate": (0, 1)},
        built_as="purchase_line_fill",
    ),
    "fct_web_event": TableExpectations(
        "event_id",
        belongs_to="session_id",
        may_name="product_id",
        tolerated="session_id",
    ),
    "fct_session": TableExpectations(
        "session_id", may_name="customer_id", built_as="session_facts"
    ),
    "fct_cart": TableExpectations(
        "cart_id", may_name="customer_id", built_as="cart_facts"
    ),
    "fct_cart_item": TableExpectations(
        "cart_item_id", belongs_to="cart_id", built_as="cart_line_price_drift"
    ),
    "fct_checkout": TableExpectations(
        "checkout_id",
        belongs_to="cart_id",
        rules=(
            *_require_timestamp_when("status = 'completed'", "completed_at"),
            "order_total_cents = items_subtotal_cents + shipping_cost_cents",
        ),
        built_as="checkout_facts",
    ),
    "fct_checkout_tax": TableExpectations(
        one_per="checkout_id", built_as="checkout_tax"
    ),
    "fct_coupon_redemption": TableExpectations(
        "redemption_id", belongs_to="checkout_id", built_as="coupon_redemptions"
    ),
    "fct_revenue": TableExpectations(
        one_per="checkout_id",
        rules=("net_revenue_cents <= gross_revenue_cents",),
        built_as="checkout_revenue",
    ),
    "fct_campaign_attribution": TableExpectations(
        one_per="checkout_id",
        belongs_to="campaign_id",
        ranges={"hours_between_touch_and_checkout": (0, None)},
        built_as="last_touch_attribution",
    ),
    "fct_payment": TableExpectations(
        "payment_attempt_id",
        belongs_to="checkout_id",
        rules=("refunded_amount_cents <= captured_amount_cents",),
        tolerated="checkout_id",
        built_as="payment_outcomes",
    ),
    "fct_payment_transaction": TableExpectations(
        "payment_transaction_id",
        belongs_to="payment_attempt_id",
        built_as="payment_ledger",
    ),
    "fct_transaction_fee": TableExpectations(
        one_per="capture_id",
        ranges={"fee_cents": (0, None)},
        built_as="transaction_fees",
    ),
    "fct_payout_reconciliation": TableExpectations(
        one_per="payout_id",
        rules=("is_reconciled",),
        tolerated="1",
        built_as="payout_reconciliation",
    ),
    "fct_gift_card": TableExpectations(
        "gift_card_id code", rules=("is_balanced",), built_as="gift_card_balances"
    ),
    "fct_loyalty_account": TableExpectations(
        "loyalty_account_id",
        one_per="customer_id",
        rules=("is_balanced",),
        built_as="loyalty_balances",
    ),
    "fct_fulfillment_order": TableExpectations(
        "fulfillment_order_id",
        one_per="checkout_id",
        built_as="fulfillment_performance",
    ),
    "fct_shipment": TableExpectations(
        "shipment_id", one_per="fulfillment_order_id", built_as="shipments"
    ),
    "fct_return": TableExpectations(
        "return_id",
        belongs_to="shipment_id",
        rules=("not is_refunded or refund_amount_cents > 0",),
        built_as="return_refunds",
    ),
    "fct_review": TableExpectations(
        "review_id", belongs_to="product_id", built_as="review_facts"
    ),
    "fct_support_ticket": TableExpectations(
        "ticket_id", belongs_to="customer_id", built_as="support_ticket_facts"
    ),
}

MART_EXPECTATIONS = {
    "order_items": TableExpectations(
        "order_item_id",
        may_name="order_id",
        parents={"order_id": ("orders", "order_id")},
        built_as="order_items_mart",
    ),
    # Items are valued at current prices, so their sum may differ from the subtotal charged.
    "orders": TableExpectations(
        "order_id",
        may_name="customer_id",
        rules=("order_items_subtotal = subtotal", "order_total = subtotal + tax_paid"),
        tolerated="1",
        built_as="orders_mart",
    ),
    "customers": TableExpectations(
        "customer_id",
        rules=("lifetime_spend = lifetime_spend_pretax + lifetime_tax_paid",),
        built_as="customers_mart",
    ),
    "mart_sales_performance": TableExpectations(
        "month", filled="order_count revenue", built_as="store_sales_build"
    ),
    "mart_sales_by_category": TableExpectations(
        unique="category", built_as="sales_by_category"
    ),
    "mart_sales_by_location": TableExpectations(
        unique="location_id", built_as="sales_by_location"
    ),
    "mart_customer_360": TableExpectations("customer_id", built_as="customer_360"),
    "mart_customer_acquisition": TableExpectations(
        "acquisition_channel", built_as="acquisition_channel_value"
    ),
    "mart_customer_retention_cohorts": TableExpectations(
        filled="cohort_month month_index",
        rules=("retention_rate between 0 and 1",),
        built_as="retention_cohorts",
    ),
    "mart_customer_segments": TableExpectations(
        "customer_id", built_as="customer_segments"
    ),
    "mart_product_performance": TableExpectations(
        "product_id", built_as="product_performance"
    ),
    "mart_catalogue_health": TableExpectations(
        "product_id", built_as="catalogue_health"
    ),
    "mart_inventory_health": TableExpectations(
        filled="warehouse_id product_id", built_as="inventory_position"
    ),
    "mart_session_funnel": TableExpectations("session_id", built_as="session_funnel"),
    "mart_promotions": TableExpectations(
        "promotion_id", built_as="promotion_performance"
    ),
    "mart_attribution": TableExpectations(
        "checkout_id", built_as="attributed_checkouts"
    ),
    "mart_campaign_performance": TableExpectations(
        "campaign_id", built_as="campaign_performance"
    ),
    "mart_payments": TableExpectations("payment_attempt_id", built_as="payment_facts"),
    "mart_reconciliation": TableExpectations(
        "payout_id", built_as="payout_reconciliation"
    ),
    "mart_revenue_profitability": TableExpectations(
        "month", built_as="monthly_profitability"
    ),
    "mart_fulfillment_performance": TableExpectations(
        "fulfillment_order_id", built_as="fulfillment_performance"
    ),
    "mart_shipping_delivery": TableExpectations(
        "shipment_id", built_as="shipment_delivery"
    ),
    "mart_refunds_returns": TableExpectations("return_id", built_as="return_refunds"),
    "mart_reviews": TableExpectations("review_id", built_as="review_facts"),
    "mart_support": TableExpectations("ticket_id", built_as="support_ticket_facts"),
    "mart_data_quality": TableExpectations(
        "test_unique_id", built_as="latest_test_results"
    ),
    "mart_pipeline_health": TableExpectations("invocation_id", built_as="run_health"),
    "mart_model_performance": TableExpectations(
        "model_execution_id", built_as="model_executions"
    ),
    "mart_ecommerce_kpis": TableExpectations(
        filled="current_month",
        rules=("checkout_conversion_rate between 0 and 1",),
        built_as="executive_kpis",
    ),
}

# Published column name -> name used by the checks.
COLUMN_ALIASES = {"hours_to_convert": "hours_between_touch_and_checkout"}


def get_expectations() -> dict[str, TableExpectations]:
    """Return the expectations for every checked table, keyed by the table name its checks use."""
    staging_expectations = {}
    for view in Staging.declared():
        if view.name not in UNCHECKED_VIEWS:
            expectations = STAGING_EXPECTATIONS.get(view.name, TableExpectations())
            staging_expectations[VIEW_PREFIX + view.name] = replace(
                expectations, key=expectations.key or view.key or ""
            )
    return staging_expectations | CORE_EXPECTATIONS | MART_EXPECTATIONS


def build_declared_checks(*tables: str) -> list[Check]:
    """Build the checks for the given tables, or for all tables if none are given."""
    views_by_key = {
        view.key: VIEW_PREFIX + view.name
        for view in Staging.declared()
        if view.name not in UNCHECKED_VIEWS
    }
    expectations = get_expectations()
    return [
        check
        for name in tables or expectations
        for check in expectations[name].checks(name, views_by_key)
    ]


def get_table_resolver(warehouse: Warehouse) -> TableResolver:
    """Return a function that resolves the table names used by the checks to warehouse tables."""
    expectations = get_expectations()

    def resolve_table(name: str) -> DataFrame:
        return warehouse.table(expectations[name].built_as or name).withColumnsRenamed(
            COLUMN_ALIASES
        )

    return resolve_table


def build_key_checks(
    table: str, key_columns: tuple[str, ...], require_not_null: bool = True
) -> Iterator[Check]:
    """Yield uniqueness and, optionally, not-null checks for a table's key, if it has one."""
    if key_columns:
        yield Unique(f"{table}.key.unique", table, key_columns)
    if require_not_null:
        yield from (
            NotNull(f"{table}.{column}.filled", table, column) for column in key_columns
        )
