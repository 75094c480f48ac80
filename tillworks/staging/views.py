"""Staging view definitions, grouped by business domain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.lists import drop_list_columns
from tillworks.functions.text import blank_to_null, surrogate_key
from tillworks.settings import DEFAULT_SETTINGS, Settings
from tillworks.sources.raw import RawTables
from tillworks.staging.rules import (
    StagingView,
    children,
    extracts,
    from_exploded_array,
    lookups,
    from_latest_extract,
    from_parent_columns,
    records,
    side,
    table,
)

VIEW_PREFIX = "stg_"

_ORDER_RENAMES = {
    "store_id": "location_id",
    "customer": "customer_id",
    "subtotal": "subtotal_cents",
    "tax_paid": "tax_paid_cents",
    "order_total": "order_total_cents",
}
_PRODUCT_RENAMES = {
    "type": "product_type",
    "description": "product_description",
    "price": "product_price_cents",
}
_ACQUISITION_COLUMNS = ("campaign_id", "acquisition_channel", "acquired_at")
_ADDRESS_RENAMES = {"line1": "address_line1"}
_SUPPLY_RENAMES = {"cost": "supply_cost_cents", "perishable": "is_perishable_supply"}


def _build_product_flags(settings: Settings) -> dict[str, Column]:
    product_type = F.col("product_type")
    return {
        "is_food_item": product_type.eqNullSafe(settings.food_type),
        "is_drink_item": product_type.eqNullSafe(settings.drink_type),
    }


class Staging:
    """Staging views over a raw layer, exposed as attributes.

    Parent views retain their nested arrays so that models can aggregate them within each row. Each
    array is also exposed as its own flattened view.
    """

    # Store sales
    orders = StagingView(
        table("raw_orders"), "order", _ORDER_RENAMES, days=("ordered_at",)
    )
    order_items = StagingView(table("raw_items"), "order_item")
    order_status_history = StagingView(records("order_status"), "order_status")
    order_adjustments = StagingView(records("order_adjustment"), "order_adjustment")
    order_addresses = StagingView(
        side("order_address"), "order_address", _ADDRESS_RENAMES
    )
    locations = StagingView(
        lookups("store"),
        "location",
        {"opened_at": "opened_date"},
        days=("opened_date",),
    )

    # Customers
    customers = StagingView(
        table("raw_customers"), "customer", optional=("campaign_id",)
    )
    customer_acquisition = StagingView(
        from_parent_columns(
            customers, *_ACQUISITION_COLUMNS, where="acquisition_channel is not null"
        )
    )
    customer_devices = StagingView(children(customers, "devices"), "device")
    account_extracts = StagingView(
        extracts("account"),
        "account",
        {"email": "account_email"},
        optional=("customer_id",),
    )
    customer_accounts = StagingView(from_latest_extract(account_extracts))
    customer_addresses = StagingView(
        records("address"), "address", _ADDRESS_RENAMES, optional=("postal_code",)
    )
    customer_consent = StagingView(
        side("consent"),
        "consent",
        derive=lambda _: {"is_active": F.isnull("revoked_at")},
    )
    customer_preferences = StagingView(
        side("preference"), rename={"marketing_opt_in": "is_marketing_opt_in"}
    )

    # Catalogue
    products = StagingView(
        table("raw_products"),
        "product",
        _PRODUCT_RENAMES,
        optional=("brand_id",),
        derive=_build_product_flags,
    )
    product_extracts = StagingView(
        extracts("product"), "product", _PRODUCT_RENAMES, derive=_build_product_flags
    )
    product_attributes = StagingView(children(products, "attributes"))
    product_brands = StagingView(from_parent_columns(products, "brand_id"))
    product_category_map = StagingView(
        from_exploded_array(products, "category_ids", "category_id")
    )
    product_images = StagingView(
        from_exploded_array(products, "image_urls", "image_url")
    )
    product_tags = StagingView(side("product_tag"))
    product_categories = StagingView(
        lookups("category"), "category", optional=("parent_category_id",)
    )
    brands = StagingView(
        lookups("brand"), "brand", {"description": "brand_description"}
    )
    supplies = StagingView(
        children(products, "supplies"),
        "supply",
        _SUPPLY_RENAMES,
        derive=lambda _: {"supply_uuid": surrogate_key("supply_id", "product_id")},
    )

    # Inventory and purchasing
    warehouses = StagingView(lookups("warehouse"), "warehouse")
    stock_extracts = StagingView(
        extracts("stock_level"), rename={"entity_id": "product_id"}
    )
    inventory_levels = StagingView(from_latest_extract(stock_extracts))
    inventory_transactions = StagingView(records("stock_move"), "inventory_transaction")
    stock_reservations = StagingView(records("reservation"), "reservation")
    suppliers = StagingView(side("supplier"), "supplier")
    supplier_products = StagingView(side("supplier_product"), "supplier_product")
    purchase_orders = StagingView(side("purchase_order"), "purchase_order")
    purchase_order_items = StagingView(records("purchase_line"), "purchase_order_item")
    goods_receipts = StagingView(records("goods_receipt"), "goods_receipt")

    # Clickstream and carts. Events retain the raw SKU as a tie-breaker for deduplication.
    sessions = StagingView(
        table("raw_sessions"), "session", optional=("customer_id", "device_id")
    )
    web_events = StagingView(
        table("raw_web_events"),
        "event",
        optional=("search_query",),
        derive=lambda _: {"product_id": blank_to_null("product_sku")},
    )
    carts = StagingView(records("cart"), "cart", optional=("customer_id",))
    cart_items = StagingView(children(carts, "line_items", "line_number"))
    cart_events = StagingView(side("cart_event"), "cart_event")

    # Checkouts and promotions
    checkouts = StagingView(
        table("raw_checkouts"), "checkout", optional=("customer_id",)
    )
    checkout_items = StagingView(children(checkouts, "line_items", "line_number"))
    checkout_events = StagingView(children(checkouts, "event_log"))
    checkout_failures = StagingView(children(checkouts, "failures"))
    coupon_redemptions = StagingView(
        children(
            checkouts,
            "redemptions",
            "redemption_number",
            inherit=("customer_id", "shipping_cost_cents", "line_items"),
        )
    )
    coupons = StagingView(lookups("coupon"), "coupon")
    promotions = StagingView(lookups("promotion"), "promotion")
    tax_rates = StagingView(
        lookups("tax_region"),
        "tax_rate",
        derive=lambda _: {"region": F.col("tax_rate_id")},
    )

    # Payments
    payment_methods = StagingView(
        children(customers, "payment_methods"),
        "payment_method",
        optional=("method_type", "card_brand"),
    )
    payment_attempts = StagingView(
        table("raw_payment_attempts"),
        "payment_attempt",
        optional=("payment_method_id", "decline_reason"),
    )
    authorizations = StagingView(
        children(payment_attempts, "authorizations", inherit=("checkout_id",)),
        "authorization",
    )
    captures = StagingView(
        children(payment_attempts, "captures", inherit=("checkout_id",)), "capture"
    )
    refunds = StagingView(
        children(payment_attempts, "refunds", inherit=("checkout_id",)), "refund"
    )
    disputes = StagingView(children(payment_attempts, "disputes"))
    payouts = StagingView(lookups("payout"), "payout")
    processing_fee_config = StagingView(side("fee_config"), "fee_config")

    # Gift cards and loyalty
    gift_cards = StagingView(
        records("gift_card"), "gift_card", optional=("purchased_by_customer_id",)
    )
    gift_card_transactions = StagingView(
        records("gift_card_entry"), "gift_card_transaction"
    )
    loyalty_accounts = StagingView(records("loyalty_account"), "loyalty_account")
    loyalty_transactions = StagingView(records("loyalty_entry"), "loyalty_transaction")
    loyalty_tiers = StagingView(side("loyalty_tier"), "tier")
    rewards = StagingView(side("reward"), "reward")

    # Marketing
    campaigns = StagingView(lookups("campaign"), "campaign")
    campaign_channels = StagingView(side("campaign_channel"), "campaign_channel")
    marketing_events = StagingView(records("marketing_event"), "marketing_event")

    # Fulfilment, shipping and returns
    fulfillment_orders = StagingView(records("fulfillment"), "fulfillment_order")
    fulfillment_items = StagingView(
        children(fulfillment_orders, "line_items", "line_number")
    )
    fulfillment_events = StagingView(children(fulfillment_orders, "event_log"))
    carriers = StagingView(lookups("carrier"), "carrier")
    shipments = StagingView(records("shipment"), "shipment")
    shipment_items = StagingView(children(shipments, "line_items", "line_number"))
    tracking_events = StagingView(children(shipments, "event_log"))
    delivery_attempts = StagingView(children(shipments, "delivery_attempts"))
    returns = StagingView(records("return_request"), "return")
    return_items = StagingView(children(returns, "line_items", "line_number"))
    return_inspections = StagingView(children(returns, "inspections"))
    return_events = StagingView(side("return_event"), "return_event")

    # Reviews and support
    reviews = StagingView(records("review"), "review")
    review_votes = StagingView(children(reviews, "votes"))
    review_moderation_actions = StagingView(
        children(reviews, "moderation"), optional=("reason",)
    )
    review_responses = StagingView(children(reviews, "responses"))
    support_agents = StagingView(lookups("agent"), "agent")
    support_tickets = StagingView(records("ticket"), "ticket", optional=("agent_id",))
    support_messages = StagingView(children(support_tickets, "messages"))
    ticket_events = StagingView(children(support_tickets, "event_log"))

    # Pipeline run metadata
    models = StagingView(lookups("model"), rename={"id": "model_unique_id"})
    invocations = StagingView(records("invocation"), "invocation")
    run_results = StagingView(
        records("run_result"), "run_result", {"name": "node_name"}
    )
    test_results = StagingView(records("test_result"), "test_result")

    def __init__(self, raw: RawTables, settings: Settings = DEFAULT_SETTINGS) -> None:
        self.raw = raw
        self.settings = settings

    @classmethod
    def declared(cls) -> list[StagingView]:
        """Return all staging views declared on this class."""
        return [view for view in vars(cls).values() if isinstance(view, StagingView)]

    def publish(self) -> dict[str, DataFrame]:
        """Register each view as the temp view ``stg_<name>``, without its array columns."""
        views = {
            VIEW_PREFIX + view.name: drop_list_columns(view.of(self))
            for view in self.declared()
        }
        for name, view in views.items():
            view.createOrReplaceTempView(name)
        return views
