"""Explicit schemas for all raw sources. Schema inference is never used.

Monetary amounts are integer cents. Timestamps have no time zone and represent UTC.
"""

from __future__ import annotations

_LINE_ITEMS_TYPE = "array<struct<sku string, quantity bigint>>"
_EVENT_LOG_TYPE = "array<struct<event_type string, occurred_at timestamp_ntz>>"

# Back-office sources in raw_records, stored as one struct column per kind.
RECORD_SCHEMAS = {
    "address": """
        customer_id string, address_type string, line1 string, city string, region string,
        postal_code string, country_code string, is_default boolean""",
    "cart": """
        customer_id string, session_id string, status string,
        created_at timestamp_ntz, updated_at timestamp_ntz,
        line_items array<struct<
            sku string, quantity bigint, unit_price_cents bigint,
            added_at timestamp_ntz, removed_at timestamp_ntz, is_saved_for_later boolean>>""",
    "fulfillment": f"""
        checkout_id string, warehouse_id string, status string, created_at timestamp_ntz,
        completed_at timestamp_ntz, line_items {_LINE_ITEMS_TYPE}, event_log {_EVENT_LOG_TYPE}""",
    "gift_card": """
        purchased_by_customer_id string, initial_balance_cents bigint,
        current_balance_cents bigint, issued_at timestamp_ntz, expires_at timestamp_ntz""",
    "gift_card_entry": """
        gift_card_id string, transaction_type string, amount_cents bigint,
        occurred_at timestamp_ntz""",
    "goods_receipt": """
        purchase_order_id string, sku string, quantity_received bigint, condition string,
        received_at timestamp_ntz""",
    "invocation": "command string, target_name string, created_at timestamp_ntz",
    "loyalty_account": """
        customer_id string, status string, points_balance bigint, enrolled_at timestamp_ntz""",
    "loyalty_entry": """
        loyalty_account_id string, transaction_type string, points bigint,
        occurred_at timestamp_ntz""",
    "marketing_event": """
        campaign_id string, customer_id string, channel string, event_type string,
        occurred_at timestamp_ntz""",
    "order_adjustment": """
        order_id string, adjustment_type string, amount_cents bigint, applied_at timestamp_ntz""",
    "order_status": "order_id string, status string, occurred_at timestamp_ntz",
    "purchase_line": """
        purchase_order_id string, sku string, quantity_ordered bigint, unit_cost_cents bigint""",
    "reservation": """
        warehouse_id string, sku string, checkout_id string, status string, quantity bigint""",
    "return_request": f"""
        shipment_id string, customer_id string, reason string, status string,
        refund_status string, refund_amount_cents bigint, requested_at timestamp_ntz,
        refunded_at timestamp_ntz, line_items {_LINE_ITEMS_TYPE},
        inspections array<struct<inspection_result string, inspected_at timestamp_ntz>>""",
    "review": """
        product_id string, customer_id string, title string, body string, status string,
        rating bigint, created_at timestamp_ntz,
        votes array<struct<customer_id string, vote_type string>>,
        moderation array<struct<action string, reason string, moderated_at timestamp_ntz>>,
        responses array<struct<responder_role string, responded_at timestamp_ntz>>""",
    "run_result": """
        invocation_id string, unique_id string, name string, resource_type string, status string,
        execution_time double, rows_affected bigint, created_at timestamp_ntz""",
    "shipment": f"""
        fulfillment_order_id string, carrier_id string, status string, shipped_at timestamp_ntz,
        estimated_delivery_at timestamp_ntz, line_items {_LINE_ITEMS_TYPE}, event_log {_EVENT_LOG_TYPE},
        delivery_attempts array<struct<attempt_number bigint, outcome string>>""",
    "stock_move": """
        warehouse_id string, sku string, transaction_type string, quantity_delta bigint,
        occurred_at timestamp_ntz""",
    "test_result": """
        test_unique_id string, model_unique_id string, test_name string, test_type string,
        severity string, status string, failures bigint, created_at timestamp_ntz""",
    "ticket": f"""
        customer_id string, agent_id string, category string, status string, priority string,
        created_at timestamp_ntz, resolved_at timestamp_ntz,
        messages array<struct<sender_type string, sent_at timestamp_ntz>>,
        event_log {_EVENT_LOG_TYPE}""",
}

# Small lookup sources in raw_lookups, also stored as one struct column per kind.
LOOKUP_SCHEMAS = {
    "agent": "name string, team string",
    "brand": "name string, description string",
    "campaign": """
        name string, campaign_type string, budget_cents bigint, starts_at timestamp_ntz,
        ends_at timestamp_ntz, is_active boolean""",
    "carrier": "name string",
    "category": "name string, parent_category_id string",
    "coupon": "promotion_id string, code string",
    "model": "package_name string, schema_name string",
    "payout": """
        period_start timestamp_ntz, period_end timestamp_ntz, amount_cents bigint, status string""",
    "promotion": """
        name string, promotion_type string, discount_value bigint, min_order_value_cents bigint,
        max_discount_cents bigint""",
    "store": "name string, opened_at timestamp_ntz, tax_rate double",
    "tax_region": "tax_rate double",
    "warehouse": "name string, region string",
}

# Sources in raw_extracts share one flat schema. These are the columns that each kind populates.
EXTRACT_COLUMNS = {
    "account": ("customer_id", "email", "account_status", "account_type", "updated_at"),
    "product": ("name", "type", "description", "price"),
    "stock_level": ("warehouse_id", "quantity_on_hand", "reorder_point", "updated_at"),
}

# Auxiliary sources in raw_side_records. Their IDs may be null or duplicated, so they are not keys.
AUXILIARY_RECORD_SCHEMAS = {
    "cart_event": "id string, cart_id string, event_type string, occurred_at timestamp_ntz",
    "consent": """
        id string, customer_id string, consent_type string, consent_version string,
        granted_at timestamp_ntz, revoked_at timestamp_ntz""",
    "order_address": """
        id string, order_id string, address_type string, line1 string, city string, region string,
        postal_code string, country_code string""",
    "preference": """
        customer_id string, marketing_opt_in boolean, preferred_channel string,
        preferred_language string""",
    "product_tag": "sku string, tag string",
    "purchase_order": """
        id string, supplier_id string, warehouse_id string, status string,
        ordered_at timestamp_ntz, expected_at timestamp_ntz""",
    "return_event": "id string, return_id string, event_type string, occurred_at timestamp_ntz",
    "supplier_product": """
        id string, supplier_id string, sku string, supplier_sku string, unit_cost_cents bigint,
        lead_time_days bigint""",
}

# Small auxiliary lookup sources in raw_side_lookups, stored the same way as raw_side_records.
AUXILIARY_LOOKUP_SCHEMAS = {
    "campaign_channel": "id string, campaign_id string, channel string",
    "fee_config": """
        id string, provider string, percentage_fee double, fixed_fee_cents bigint,
        effective_from timestamp_ntz""",
    "loyalty_tier": "id string, name string, min_points_threshold bigint, perk_description string",
    "reward": "id string, name string, points_cost bigint, reward_type string",
    "supplier": "id string, name string, contact_email string, is_active boolean",
}


def _packed(schemas_by_kind: dict[str, str], key_ddl: str = "id string") -> str:
    structs = ", ".join(
        f"{kind} struct<{fields}>" for kind, fields in schemas_by_kind.items()
    )
    return f"{key_ddl}, kind string, {structs}"


REQUIRED_TABLE_SCHEMAS = {
    "raw_web_events": """
        id string, session_id string, product_sku string, event_type string, page_url string,
        search_query string, occurred_at timestamp_ntz, loaded_at timestamp_ntz""",
    "raw_sessions": """
        id string, customer_id string, device_id string, started_at timestamp_ntz,
        ended_at timestamp_ntz, landing_page string, referrer_source string,
        is_authenticated boolean""",
    "raw_checkouts": f"""
        id string, cart_id string, customer_id string, status string, shipping_method string,
        shipping_line1 string, shipping_city string, shipping_region string,
        shipping_postal_code string, shipping_country_code string, shipping_cost_cents bigint,
        started_at timestamp_ntz, completed_at timestamp_ntz,
        line_items array<struct<sku string, quantity bigint, unit_price_cents bigint>>,
        event_log {_EVENT_LOG_TYPE},
        failures array<struct<failure_reason string, occurred_at timestamp_ntz>>,
        redemptions array<struct<
            coupon_id string, redeemed_at timestamp_ntz, discount_amount_cents bigint>>""",
    "raw_payment_attempts": """
        id string, checkout_id string, payment_method_id string, status string,
        decline_reason string, amount_cents bigint, attempted_at timestamp_ntz,
        authorizations array<struct<id string, amount_cents bigint, authorized_at timestamp_ntz>>,
        captures array<struct<id string, amount_cents bigint, captured_at timestamp_ntz>>,
        refunds array<struct<
            id string, amount_cents bigint, status string,
            requested_at timestamp_ntz, refunded_at timestamp_ntz>>,
        disputes array<struct<status string, amount_cents bigint, opened_at timestamp_ntz>>""",
    "raw_orders": """
        id string, store_id string, customer string, subtotal bigint, tax_paid bigint,
        order_total bigint, ordered_at timestamp_ntz""",
    "raw_items": "id string, order_id string, sku string",
    "raw_customers": """
        id string, name string, acquisition_channel string, campaign_id string,
        acquired_at timestamp_ntz, devices array<struct<id string, device_type string>>,
        payment_methods array<struct<id string, method_type string, card_brand string>>""",
    "raw_products": """
        sku string, name string, type string, price bigint, description string, brand_id string,
        category_ids array<string>, image_urls array<string>,
        attributes array<struct<attribute_name string, attribute_value string>>,
        supplies array<struct<id string, name string, cost bigint, perishable boolean>>""",
    "raw_extracts": """
        entity_id string, kind string, warehouse_id string, extracted_at timestamp_ntz,
        updated_at timestamp_ntz, customer_id string, email string, account_status string,
        account_type string, name string, type string, price bigint, description string,
        quantity_on_hand bigint, reorder_point bigint""",
    "raw_records": _packed(RECORD_SCHEMAS),
    "raw_lookups": _packed(LOOKUP_SCHEMAS),
    "raw_side_records": _packed(AUXILIARY_RECORD_SCHEMAS, "record_id bigint"),
    "raw_side_lookups": _packed(AUXILIARY_LOOKUP_SCHEMAS, "record_id bigint"),
    "raw_landing": "line_id bigint, batch_id bigint, target string, line string",
}

# Optional flat seed table for each auxiliary source. If present, it overrides that source.
AUXILIARY_SEED_TABLES = {
    "cart_event": "raw_cart_events",
    "consent": "raw_customer_consent",
    "order_address": "raw_order_addresses",
    "preference": "raw_customer_preferences",
    "product_tag": "raw_product_tags",
    "purchase_order": "raw_purchase_orders",
    "return_event": "raw_return_events",
    "supplier_product": "raw_supplier_products",
    "campaign_channel": "raw_campaign_channels",
    "fee_config": "raw_processing_fee_config",
    "loyalty_tier": "raw_loyalty_tiers",
    "reward": "raw_rewards",
    "supplier": "raw_suppliers",
}

RAW_SCHEMAS = {
    **REQUIRED_TABLE_SCHEMAS,
    **{
        AUXILIARY_SEED_TABLES[k]: fields
        for k, fields in (AUXILIARY_RECORD_SCHEMAS | AUXILIARY_LOOKUP_SCHEMAS).items()
    },
    "raw_customer_addresses": f"id string, {RECORD_SCHEMAS['address']}",
}
