"""Metric queries: standard metrics by common dimensions and time grains, and saved exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks import metrics
from tillworks.functions.dates import period_start
from tillworks.metrics import PERIOD_COLUMN
from tillworks.operators.joins import broadcast_if_small
from tillworks.sources.store import TableStore
from tillworks.warehouse import Warehouse


def order_measures_by_grain(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute order metrics per store name at day, week, month, quarter and year grain."""
    warehouse = Warehouse(spark, raw_dir)
    group_cols = ["location_name"]
    stores = broadcast_if_small(warehouse.locations)
    orders = metrics.join_dimension_attributes(
        warehouse.orders_mart, stores, "location_id", group_cols
    )
    return metrics.order_measures_at_every_grain(orders, group_cols)


def order_measures_by_customer(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute monthly order metrics by customer type and first order month (lifetime attributes)."""
    warehouse = Warehouse(spark, raw_dir)
    group_cols = ["customer_type", "first_order_month"]
    first_month = period_start("first_ordered_at", "month")
    customers = warehouse.customers_mart.withColumn("first_order_month", first_month)
    monthly_df = metrics.order_measures_by_entity(
        warehouse.orders_mart, customers, "customer_id", group_cols
    )
    return monthly_df.withColumnRenamed(PERIOD_COLUMN, "month")


def revenue_mix_and_profit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute monthly item revenue, median item price, food and drink shares, and gross profit."""
    product_sales = Warehouse(spark, raw_dir).daily_product_sales
    monthly_df = metrics.item_measures_with_median(product_sales, grain="month")
    return (
        metrics.order_gross_profit(metrics.with_revenue_mix(monthly_df))
        .withColumnRenamed(PERIOD_COLUMN, "month")
        .select(
            "month",
            "revenue",
            "median_revenue",
            "food_revenue_pct",
            "drink_revenue_pct",
            "order_cost",
            "gross_profit",
        )
    )


def revenue_by_product_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute quarterly item revenue, supply cost and gross profit by product type."""
    product_sales = Warehouse(spark, raw_dir).daily_product_sales
    quarterly_df = metrics.order_gross_profit(
        metrics.item_measures(product_sales, ["product_type"], "quarter")
    )
    return quarterly_df.withColumnRenamed(PERIOD_COLUMN, "quarter").drop(
        "food_revenue", "drink_revenue"
    )


def revenue_growth_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute each store's item revenue growth over the previous calendar month."""
    orders = Warehouse(spark, raw_dir).orders_mart.filter("location_id is not null")
    return metrics.revenue_growth_mom(orders, ["location_id"]).withColumnRenamed(
        PERIOD_COLUMN, "month"
    )


def cumulative_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute all-time cumulative item revenue by day, forward-filling days without sales."""
    daily_df = metrics.cumulative_revenue(Warehouse(spark, raw_dir).orders_mart)
    return daily_df.withColumnRenamed(PERIOD_COLUMN, "metric_date")


def customer_measures(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute buyer counts, lifetime orders and lifetime spend by first order month."""
    buyers = Warehouse(spark, raw_dir).customers_mart.filter(
        "first_ordered_at is not null"
    )
    return metrics.customer_measures(buyers).withColumnRenamed(
        PERIOD_COLUMN, "first_order_month"
    )


def store_tax_rate_measure(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute the average store tax rate by opening year."""
    yearly_df = metrics.location_measures(Warehouse(spark, raw_dir).locations)
    return yearly_df.withColumnRenamed(PERIOD_COLUMN, "opened_year")


def order_metrics_export(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite ``order_metrics`` with daily order totals and counts (all, first, food, drink)."""
    export_df = metrics.order_metrics(Warehouse(spark, raw_dir).orders_mart)
    return TableStore(spark, warehouse_dir).replace("order_metrics", export_df)


def revenue_metrics_export(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite ``revenue_metrics`` with daily item revenue and its food and drink breakdown."""
    export_df = metrics.revenue_metrics(Warehouse(spark, raw_dir).orders_mart)
    return TableStore(spark, warehouse_dir).replace("revenue_metrics", export_df)


def customer_order_metrics_export(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite ``customer_order_metrics`` with order counts, pre-tax spend and order value."""
    export_df = metrics.customer_order_metrics(Warehouse(spark, raw_dir).customers_mart)
    return TableStore(spark, warehouse_dir).replace("customer_order_metrics", export_df)
