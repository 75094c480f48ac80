"""Accepted values for status and type columns."""

_CHANNELS = "email sms push social search display"
_ADDRESS_TYPES = "shipping billing"

# Values sent by the source systems, keyed by staging view and column.
_SOURCE_VALUES = {
    "authorizations.status": "approved",
    "campaign_channels.channel": _CHANNELS,
    "campaigns.campaign_type": "lifecycle promotional retargeting acquisition engagement retention",
    "cart_events.event_type": "created item_added item_removed abandoned converted",
    "carts.status": "active abandoned converted merged",
    "checkout_events.event_type": (
        "started address_entered shipping_selected completed abandoned payment_failed"
    ),
    "checkout_failures.failure_reason": (
        "card_declined insufficient_funds fraud_flag gateway_timeout address_invalid"
    ),
    "checkouts.shipping_method": "standard express pickup",
    "checkouts.status": "completed failed abandoned",
    "customer_accounts.account_status": "active inactive suspended closed",
    "customer_accounts.account_type": "standard vip",
    "customer_acquisition.acquisition_channel": (
        "organic paid_search paid_social email referral direct"
    ),
    "customer_addresses.address_type": _ADDRESS_TYPES,
    "customer_consent.consent_type": "marketing_email data_processing sms analytics_cookies",
    "customer_devices.device_type": "ios android web",
    "customer_preferences.preferred_channel": "email sms push none",
    "delivery_attempts.outcome": "delivered no_access refused",
    "disputes.reason": "fraudulent product_not_received product_unacceptable duplicate",
    "disputes.status": "open resolved_merchant_favor resolved_customer_favor chargeback",
    "fulfillment_events.event_type": (
        "created picking_started picking_completed packing_started packing_completed "
        "shipped cancelled"
    ),
    "fulfillment_orders.status": "pending picking packed shipped cancelled",
    "gift_card_transactions.transaction_type": "issue redeem refund_credit expire",
    "gift_cards.status": "active redeemed expired",
    "goods_receipts.condition": "good damaged short_shipped",
    "inventory_transactions.transaction_type": "receipt sale transfer_in transfer_out adjustment",
    "loyalty_accounts.status": "active inactive suspended",
    "loyalty_transactions.transaction_type": "earn redeem expire",
    "marketing_events.channel": _CHANNELS,
    "order_addresses.address_type": _ADDRESS_TYPES,
    "order_adjustments.adjustment_type": "discount goodwill_credit price_correction tax_correction",
    "order_status_history.status": "placed processing fulfilled delivered cancelled",
    "payment_attempts.status": "captured declined error",
    "payment_methods.method_type": "credit_card debit_card paypal apple_pay gift_card",
    "payouts.status": "paid pending",
    "promotions.promotion_type": "percentage_off fixed_amount_off free_shipping bogo",
    "purchase_orders.status": "received partially_received confirmed cancelled",
    "refunds.status": "completed pending rejected",
    "return_events.event_type": (
        "requested approved rejected item_received inspection_completed refund_issued"
    ),
    "return_inspections.inspection_result": "resellable damaged missing_parts not_as_described",
    "return_items.condition_reported": "opened unopened damaged",
    "returns.reason": "defective wrong_item no_longer_needed damaged_in_transit not_as_described",
    "returns.status": "closed inspected rejected",
    "review_moderation_actions.action": "approved rejected",
    "review_responses.responder_role": "merchant support",
    "review_votes.vote_type": "helpful not_helpful",
    "reviews.status": "published rejected pending",
    "rewards.reward_type": "discount_coupon free_shipping free_item",
    "sessions.referrer_source": "direct organic_search paid_search social email referral",
    "shipments.status": "delivered delayed lost in_transit",
    "stock_reservations.status": "held committed released expired",
    "support_agents.team": "billing shipping product general",
    "support_messages.sender_type": "customer agent",
    "support_tickets.category": "billing shipping product_question return_refund technical other",
    "support_tickets.priority": "low medium high urgent",
    "support_tickets.status": "open in_progress waiting_on_customer resolved closed",
    "ticket_events.event_type": "created assigned resolved reopened",
    "tracking_events.event_type": (
        "label_created picked_up in_transit out_for_delivery delivered exception"
    ),
    "web_events.event_type": "page_view product_view search add_to_cart",
}

# Values derived or passed through by the models, keyed by model and column.
_MODEL_VALUES = {
    "customers.customer_type": "new returning",
    "dim_customer.account_status": _SOURCE_VALUES["customer_accounts.account_status"],
    "fct_cart.status": _SOURCE_VALUES["carts.status"],
    "fct_checkout.status": _SOURCE_VALUES["checkouts.status"],
    "fct_coupon_redemption.promotion_type": _SOURCE_VALUES["promotions.promotion_type"],
    "fct_fulfillment_order.status": _SOURCE_VALUES["fulfillment_orders.status"],
    "fct_order_status.current_status": _SOURCE_VALUES["order_status_history.status"],
    "fct_payment.attempt_status": _SOURCE_VALUES["payment_attempts.status"],
    "fct_payment_transaction.transaction_type": "authorization capture refund",
    "fct_return.reason": _SOURCE_VALUES["returns.reason"],
    "fct_review.status": _SOURCE_VALUES["reviews.status"],
    "fct_shipment.status": _SOURCE_VALUES["shipments.status"],
    "fct_support_ticket.category": _SOURCE_VALUES["support_tickets.category"],
    "fct_web_event.event_type": _SOURCE_VALUES["web_events.event_type"],
    "mart_sales_by_category.category": "food_and_drink food_only drink_only other",
}
_SEGMENTS = (
    "Champions",
    "Loyal",
    "High Value",
    "New",
    "Occasional",
    "At Risk",
    "Churned",
)

ACCEPTED_VALUES = {
    tuple(f"{prefix}{column}".split(".")): tuple(values.split())
    for prefix, values_by_column in (("stg_", _SOURCE_VALUES), ("", _MODEL_VALUES))
    for column, values in values_by_column.items()
} | {("mart_customer_segments", "segment"): _SEGMENTS}
