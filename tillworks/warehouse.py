"""Warehouse lineage: each table and its upstream dependencies."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillworks.concurrency import run_concurrently
from tillworks.models import (
    calendar,
    catalogue,
    checkouts,
    customers,
    executive,
    experience,
    histories,
    inventory,
    logistics,
    marketing,
    observability,
    parameters,
    payments,
    sales,
    stored_value,
    web,
)
from tillworks.scratch import materialize
from tillworks.settings import DEFAULT_SETTINGS, FeeSchedule, Settings
from tillworks.sources.raw import RawTables
from tillworks.staging.views import VIEW_PREFIX, Staging


class Warehouse:
    """Warehouse tables, exposed as attributes under their published names.

    Each table is a lazy DataFrame over the raw tables in ``raw_dir`` and reads only the sources it
    needs. Once ``use`` registers a materialized copy, downstream tables read that copy instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw_dir: str,
        settings: Settings = DEFAULT_SETTINGS,
        row_cap: int | None = None,
    ) -> None:
        self.spark = spark
        self.settings = settings
        self.raw = RawTables(spark, raw_dir, row_cap)
        self.stg = Staging(self.raw, settings)
        self._stored: set[str] = set()

    def table(self, name: str) -> DataFrame:
        """Return a table or staging view by its published name."""
        if name.startswith(VIEW_PREFIX):
            return getattr(self.stg, name.removeprefix(VIEW_PREFIX))
        return getattr(self, name)

    def use(self, name: str, materialized_df: DataFrame) -> None:
        """Use ``materialized_df`` for all subsequent reads of the named table."""
        if not isinstance(getattr(Warehouse, name, None), cached_property):
            raise ValueError(f"the warehouse has no table {name!r}")
        setattr(self, name, materialized_df)
        self._stored.add(name)

    def compute_once(self, *names: str) -> None:
        """Materialize tables that a query reads several times, so Spark does not recompute them."""
        materialized_dfs = run_concurrently(
            self.spark, lambda name: materialize(self.table(name)), names
        )
        for name, df in zip(names, materialized_dfs):
            self.use(name, df)

    @cached_property
    def fees(self) -> FeeSchedule:
        if not self.settings.listed_terms:
            return self.settings.fees
        return parameters.get_fee_schedule(
            self.stg.processing_fee_config, self.settings.as_of
        )

    # SCD Type 2 snapshots. Rebuilt from all extracts unless a materialized copy is registered.

    @cached_property
    def customer_accounts_snapshot(self) -> DataFrame:
        return histories.customer_accounts_snapshot(None, self.stg.account_extracts)

    @cached_property
    def products_snapshot(self) -> DataFrame:
        return histories.products_snapshot(None, self.stg.product_extracts)

    @cached_property
    def inventory_levels_snapshot(self) -> DataFrame:
        return histories.inventory_levels_snapshot(None, self.stg.stock_extracts)

    # Store sales

    @cached_property
    def store_orders(self) -> DataFrame:
        return sales.store_orders(self.stg.orders)

    @cached_property
    def store_items(self) -> DataFrame:
        return sales.store_items(self.stg.order_items)

    @cached_property
    def locations(self) -> DataFrame:
        return sales.locations(self.stg.locations)

    @cached_property
    def order_items_mart(self) -> DataFrame:
        return sales.order_items(self.store_items, self.store_orders, self.products)

    @cached_property
    def orders_mart(self) -> DataFrame:
        if "order_items_mart" in self._stored:
            return sales.orders(self.store_orders, self.order_items_mart)
        priced_items = sales.with_product_pricing(self.store_items, self.products)
        return sales.orders(
            self.store_orders, priced_items, sales.get_first_orders(self.stg.orders)
        )

    @cached_property
    def daily_product_sales(self) -> DataFrame:
        return sales.daily_product_sales(
            self.store_items, self.store_orders, self.products
        )

    @cached_property
    def store_sales_build(self) -> DataFrame:
        return sales.mart_sales_performance(self.orders_mart)

    @cached_property
    def sales_by_category(self) -> DataFrame:
        return sales.mart_sales_by_category(self.orders_mart)

    @cached_property
    def sales_by_location(self) -> DataFrame:
        return sales.mart_sales_by_location(self.store_orders, self.locations)

    @cached_property
    def order_status_current(self) -> DataFrame:
        return sales.fct_order_status(self.stg.order_status_history, self.store_orders)

    @cached_property
    def order_adjustment_summary(self) -> DataFrame:
        return sales.fct_order_adjustment_summary(self.stg.order_adjustments)

    @cached_property
    def date_dimension(self) -> DataFrame:
        dates = calendar.dim_date(calendar.time_spine(self.spark))
        return calendar.with_order_counts(dates, self.store_orders)

    # Customers

    @cached_property
    def customers_mart(self) -> DataFrame:
        return customers.customers(self.stg.customers, self.store_orders)

    @cached_property
    def customer_address_dedup(self) -> DataFrame:
        return customers.int_customer_addresses(self.stg.customer_addresses)

    @cached_property
    def customer_dimension(self) -> DataFrame:
        return customers.dim_customer(
            self.stg.customers, self.customer_accounts_snapshot
        )

    @cached_property
    def customer_360(self) -> DataFrame:
        return customers.mart_customer_360(
            self.customers_mart,
            self.customer_accounts_snapshot,
            self.stg.support_tickets,
            self.stg.reviews,
            self.settings.as_of,
        )

    @cached_property
    def acquisition_channel_value(self) -> DataFrame:
        return customers.mart_customer_acquisition(self.customers_mart)

    @cached_property
    def retention_cohorts(self) -> DataFrame:
        return customers.mart_customer_retention_cohorts(self.stg.orders)

    @cached_property
    def customer_scores(self) -> DataFrame:
        return customers.customer_scores(self.customers_mart, self.settings.as_of)

    @cached_property
    def customer_segments(self) -> DataFrame:
        return customers.mart_customer_segments(self.customer_scores)

    # Catalogue

    @cached_property
    def products(self) -> DataFrame:
        return catalogue.products(self.stg.products)

    @cached_property
    def brands(self) -> DataFrame:
        return catalogue.dim_brand(self.stg.brands)

    @cached_property
    def supply_dimension(self) -> DataFrame:
        return catalogue.supplies(self.stg.supplies)

    @cached_property
    def product_attributes(self) -> DataFrame:
        return catalogue.int_product_attributes(self.stg.products)

    @cached_property
    def product_dimension(self) -> DataFrame:
        return catalogue.dim_product(self.products_snapshot, self.product_attributes)

    @cached_property
    def category_links(self) -> DataFrame:
        """Product-category pairs as listed in the source, including duplicate and empty links."""
        return self.stg.product_category_map.select("product_id", "category_id")

    @cached_property
    def product_category_bridge(self) -> DataFrame:
        return catalogue.bridge_product_category(self.stg.products)

    @cached_property
    def category_dimension(self) -> DataFrame:
        return catalogue.dim_category(
            self.stg.product_categories, self.product_category_bridge
        )

    @cached_property
    def product_sales(self) -> DataFrame:
        return catalogue.product_sales(self.store_items, self.products)

    @cached_property
    def product_ratings(self) -> DataFrame:
        return experience.dim_product_rating(self.stg.reviews)

    @cached_property
    def product_performance(self) -> DataFrame:
        return catalogue.mart_product_performance(
            self.product_sales, self.product_ratings
        )

    @cached_property
    def catalogue_health(self) -> DataFrame:
        return catalogue.mart_catalogue_health(self.stg.products, self.stock_positions)

    # Inventory and purchasing

    @cached_property
    def stock_positions(self) -> DataFrame:
        if "inventory_levels_snapshot" in self._stored:
            current_levels = self.inventory_levels_snapshot.filter("is_current")
        else:
            current_levels = inventory.get_latest_levels(self.stg.stock_extracts)
        return inventory.fct_inventory_position(
            current_levels, self.stg.stock_reservations
        )

    @cached_property
    def inventory_position(self) -> DataFrame:
        return inventory.mart_inventory_health(
            self.stock_positions, self.products, self.stg.warehouses
        )

    @cached_property
    def purchase_line_fill(self) -> DataFrame:
        return inventory.fct_purchase_order_item(
            self.stg.purchase_order_items, self.stg.goods_receipts
        )

    @cached_property
    def supplier_performance(self) -> DataFrame:
        stg = self.stg
        return inventory.mart_supplier_performance(
            stg.purchase_orders,
            stg.suppliers,
            self.purchase_line_fill,
            stg.goods_receipts,
        )

    # Clickstream and carts

    @cached_property
    def fct_web_event(self) -> DataFrame:
        return web.fct_web_event(self.stg.web_events, self.stg.sessions)

    @cached_property
    def session_facts(self) -> DataFrame:
        return web.fct_session(self.stg.sessions, self.stg.web_events)

    @cached_property
    def session_funnel(self) -> DataFrame:
        stg = self.stg
        return web.mart_session_funnel(
            self.session_facts,
            stg.customer_devices,
            stg.carts,
            stg.checkouts,
            stg.payment_attempts,
        )

    @cached_property
    def cart_line_price_drift(self) -> DataFrame:
        return web.fct_cart_item(self.stg.cart_items, self.products)

    @cached_property
    def cart_facts(self) -> DataFrame:
        return web.fct_cart(self.stg.carts)

    # Checkouts and promotions

    @cached_property
    def checkout_facts(self) -> DataFrame:
        return checkouts.fct_checkout(self.stg.checkouts)

    @cached_property
    def checkout_tax(self) -> DataFrame:
        return checkouts.fct_checkout_tax(self.checkout_facts, self.stg.tax_rates)

    @cached_property
    def web_revenue(self) -> DataFrame:
        return checkouts.fct_revenue(self.checkout_facts, self.payment_outcomes)

    @cached_property
    def checkout_revenue(self) -> DataFrame:
        return checkouts.with_tax(self.web_revenue, self.stg.tax_rates)

    @cached_property
    def monthly_profitability(self) -> DataFrame:
        return checkouts.mart_revenue_profitability(self.web_revenue)

    @cached_property
    def coupon_redemptions(self) -> DataFrame:
        return checkouts.fct_coupon_redemption(
            self.stg.coupon_redemptions, self.stg.coupons, self.stg.promotions
        )

    @cached_property
    def coupon_discount_audit(self) -> DataFrame:
        return checkouts.with_expected_discount(self.coupon_redemptions)

    @cached_property
    def promotion_performance(self) -> DataFrame:
        return checkouts.mart_promotions(self.coupon_redemptions, self.web_revenue)

    # Marketing

    @cached_property
    def last_touch_attribution(self) -> DataFrame:
        return marketing.fct_campaign_attribution(
            self.stg.marketing_events,
            self.stg.checkouts,
            self.settings.attribution_window,
        )

    @cached_property
    def attributed_checkouts(self) -> DataFrame:
        return marketing.mart_attribution(self.last_touch_attribution, self.web_revenue)

    @cached_property
    def campaign_performance(self) -> DataFrame:
        return marketing.mart_campaign_performance(
            self.stg.campaigns, self.attributed_checkouts
        )

    # Payments, gift cards and loyalty

    @cached_property
    def payment_outcomes(self) -> DataFrame:
        return payments.fct_payment(self.stg.payment_attempts, self.fees)

    @cached_property
    def payment_facts(self) -> DataFrame:
        return payments.mart_payments(self.payment_outcomes, self.stg.payment_methods)

    @cached_property
    def payment_ledger(self) -> DataFrame:
        return payments.fct_payment_transaction(
            self.stg.authorizations, self.stg.captures, self.stg.refunds
        )

    @cached_property
    def transaction_fees(self) -> DataFrame:
        return payments.fct_transaction_fee(self.stg.captures, self.fees)

    @cached_property
    def payout_reconciliation(self) -> DataFrame:
        reconciliation_cents = payments.fct_payout_reconciliation(
            self.stg.payouts, self.transaction_fees
        )
        return payments.mart_reconciliation(reconciliation_cents)

    @cached_property
    def gift_card_balances(self) -> DataFrame:
        return stored_value.fct_gift_card(
            self.stg.gift_cards, self.stg.gift_card_transactions
        )

    @cached_property
    def loyalty_balances(self) -> DataFrame:
        accounts = stored_value.fct_loyalty_account(
            self.stg.loyalty_accounts,
            self.stg.loyalty_transactions,
            self.settings.loyalty_tiers,
        )
        if not self.settings.listed_terms:
            return accounts
        return parameters.with_loyalty_tier(accounts, self.stg.loyalty_tiers)

    # Fulfilment, shipping and returns

    @cached_property
    def fulfillment_performance(self) -> DataFrame:
        fulfillments = logistics.fct_fulfillment_order(self.stg.fulfillment_orders)
        return logistics.mart_fulfillment_performance(fulfillments, self.stg.warehouses)

    @cached_property
    def shipments(self) -> DataFrame:
        return logistics.fct_shipment(self.stg.shipments)

    @cached_property
    def shipment_delivery(self) -> DataFrame:
        return logistics.mart_shipping_delivery(self.shipments, self.stg.carriers)

    @cached_property
    def return_refunds(self) -> DataFrame:
        return logistics.mart_refunds_returns(logistics.fct_return(self.stg.returns))

    # Reviews and support

    @cached_property
    def reviews(self) -> DataFrame:
        return experience.fct_review(self.stg.reviews)

    @cached_property
    def review_facts(self) -> DataFrame:
        return experience.mart_reviews(self.reviews, self.products)

    @cached_property
    def support_ticket_facts(self) -> DataFrame:
        tickets = experience.fct_support_ticket(self.stg.support_tickets)
        return experience.mart_support(tickets, self.stg.support_agents)

    # Pipeline observability

    @cached_property
    def latest_test_results(self) -> DataFrame:
        return observability.mart_data_quality(
            self.stg.test_results, self.stg.models, self.settings.package
        )

    @cached_property
    def run_health(self) -> DataFrame:
        return observability.mart_pipeline_health(
            self.stg.invocations, self.stg.run_results
        )

    @cached_property
    def model_executions(self) -> DataFrame:
        return observability.mart_model_performance(
            self.stg.run_results, self.stg.models, self.settings.package
        )

    # Cross-domain KPIs

    @cached_property
    def executive_kpis(self) -> DataFrame:
        return executive.mart_ecommerce_kpis(
            self.store_sales_build,
            self.checkout_facts,
            self.payment_outcomes,
            self.shipments,
            self.stock_positions,
            self.settings.as_of,
        )
