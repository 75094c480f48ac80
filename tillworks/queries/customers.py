"""Customer profile, acquisition, retention and segmentation queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.models.customers import mart_customer_segments
from tillworks.reports import customers as reports
from tillworks.scratch import materialize
from tillworks.settings import DEFAULT_SETTINGS, Settings
from tillworks.sources.store import TableStore
from tillworks.warehouse import Warehouse


def customers_mart(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return each customer's lifetime orders, order dates, spend and new or returning status."""
    return Warehouse(spark, raw_dir).customers_mart.select(
        "customer_id",
        "customer_name",
        "count_lifetime_orders",
        "first_ordered_at",
        "last_ordered_at",
        "lifetime_spend_pretax",
        "lifetime_tax_paid",
        "lifetime_spend",
        "customer_type",
    )


def customer_address_dedup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Deduplicate customer addresses, keeping the first occurrence of each."""
    return Warehouse(spark, raw_dir).customer_address_dedup


def customer_dimension(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the SCD Type 2 customer dimension, with one row per account version."""
    return Warehouse(spark, raw_dir).customer_dimension.select(
        "account_id",
        "customer_id",
        "customer_name",
        "account_email",
        "account_status",
        "account_type",
        "valid_from",
        "valid_to",
        "is_current",
    )


def customer_360(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per customer with account, acquisition, store order, support and review data."""
    return Warehouse(spark, raw_dir, settings).customer_360.select(
        "customer_id",
        "customer_name",
        "acquisition_channel",
        "account_status",
        "account_type",
        "count_lifetime_orders",
        "lifetime_spend",
        "avg_order_value",
        "days_since_last_order",
        "support_ticket_count",
        "review_count",
        "avg_rating_given",
    )


def acquisition_channel_value(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return customers, revenue and lifetime value per acquisition channel."""
    return Warehouse(spark, raw_dir).acquisition_channel_value


def acquisition_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return one row with customers, revenue and average lifetime value across all channels."""
    return reports.acquisition_totals(
        Warehouse(spark, raw_dir).acquisition_channel_value
    )


def retention_cohorts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count returning customers by first-order month cohort and subsequent order month."""
    return Warehouse(spark, raw_dir).retention_cohorts


def retention_matrix(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return a matrix of first-year retention by cohort.

    Also writes ``retention_cohorts`` and the ``retention_totals`` summary.
    """
    store = TableStore(spark, warehouse_dir)
    cohorts_df = store.replace(
        "retention_cohorts", Warehouse(spark, raw_dir).retention_cohorts
    )
    store.replace("retention_totals", reports.retention_totals(cohorts_df))
    return reports.retention_matrix(cohorts_df)


def customer_segments(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Segment customers by recency, frequency and spend (RFM), using approximate quartiles."""
    return _segments(spark, raw_dir, settings, exact=False).select(
        "customer_id",
        "frequency",
        "monetary",
        "recency_days",
        "frequency_p50",
        "frequency_p75",
        "monetary_p75",
        "segment",
    )


def segment_overview(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return size, repeat rate and average lifetime value per segment, using exact quartiles."""
    return reports.segment_overview(_segments(spark, raw_dir, settings, exact=True))


def customer_overview(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row with overall buyers, new customers, repeat rate and lifetime value."""
    return reports.customer_overview(_segments(spark, raw_dir, settings, exact=False))


def customer_value_matrix(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return buyer count and average lifetime value by segment and order count."""
    return reports.customer_value_matrix(
        _segments(spark, raw_dir, settings, exact=True)
    )


def customer_drilldown(
    spark: SparkSession, raw_dir: str, customer_id: str | None = None, orders: int = 50
) -> DataFrame:
    """Return one customer's totals and latest orders. Defaults to the highest-spending customer."""
    warehouse = Warehouse(spark, raw_dir)
    customer_df = reports.select_customer(warehouse.customers_mart, customer_id)
    stg = warehouse.stg
    return reports.customer_drilldown(customer_df, stg.orders, stg.order_items, orders)


def customer_lookup_profiles(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    customer_id: str | None = None,
) -> DataFrame:
    """Return all customers ranked by spend, with orders, segment, tickets, channel and account.

    Writes the result to ``customer_lookup``. Also writes the row for ``customer_id`` to
    ``customer_profile``, defaulting to the top-ranked customer.
    """
    warehouse = Warehouse(spark, raw_dir, settings)
    store = TableStore(spark, warehouse_dir)
    warehouse.compute_once("customers_mart")
    segments_df = mart_customer_segments(warehouse.customer_scores, exact=True)
    lookup_df = store.replace(
        "customer_lookup",
        reports.rank_customer_profiles(warehouse.customer_360, segments_df),
    )
    filter_column, filter_value = (
        ("lookup_rank", 1) if customer_id is None else ("customer_id", customer_id)
    )
    store.replace(
        "customer_profile", lookup_df.filter(F.col(filter_column) == filter_value)
    )
    return lookup_df


def _segments(
    spark: SparkSession, raw_dir: str, settings: Settings, exact: bool
) -> DataFrame:
    """Build customer segments, materializing the scores so that both passes reuse them."""
    scores_df = materialize(Warehouse(spark, raw_dir, settings).customer_scores)
    return mart_customer_segments(scores_df, exact)
