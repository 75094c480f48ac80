"""Queries for the customer, acquisition and retention report pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.aggregates import (
    sum_dollars,
    exact_mean,
    true_fraction,
    sum_or_zero,
)
from tillworks.functions.money import MAX_CENTS
from tillworks.functions.text import blank_to_null
from tillworks.models.sales import store_orders
from tillworks.operators.joins import broadcast_if_small
from tillworks.operators.ranking import top_k
from tillworks.operators.running import with_global_rank
from tillworks.operators.summaries import summarize_by_dimensions, summarize, union_all
from tillworks.reports.commerce import get_recent_orders, with_item_counts
from tillworks.scratch import materialize


def segment_overview(segments: DataFrame) -> DataFrame:
    """Compute size, buyer repeat rate and average lifetime value per segment and for ``all``."""
    # An all-null row does not affect the aggregates, but guarantees an ``all`` row on empty input.
    padded = union_all(
        [segments, segments.sparkSession.range(1, numPartitions=1).drop("id")]
    )
    overview = summarize_by_dimensions(
        padded, {"segment": "segment"}, _customer_measures()
    )
    return overview.drop("dimension").withColumnRenamed("dimension_value", "segment")


def customer_overview(segments: DataFrame) -> DataFrame:
    """Compute summary metrics across all customers, including the new customer count."""
    new_customers = {"new_customers": F.count_if(F.col("segment") == "New")}
    return summarize(segments, [], _customer_measures() | new_customers)


def customer_value_matrix(segments: DataFrame) -> DataFrame:
    """Compute buyer count and average lifetime value by segment and order frequency."""
    return (
        segments.dropna(subset="frequency")
        .groupBy("segment", "frequency")
        .agg(
            F.count("*").alias("buyers"),
            _avg_lifetime_value().alias("avg_lifetime_value"),
        )
    )


def select_customer(customers: DataFrame, customer_id: str | None = None) -> DataFrame:
    """Return the row for ``customer_id``, defaulting to the highest-spending buyer."""
    if customer_id is not None:
        return customers.filter(F.col("customer_id") == customer_id).limit(1)
    buyers = customers.filter(F.col("count_lifetime_orders").isNotNull())
    return top_k(buyers, [F.desc_nulls_last("lifetime_spend_cents"), "customer_id"], 1)


def rank_customer_profiles(customer_360: DataFrame, segments: DataFrame) -> DataFrame:
    """Rank customer profiles by lifetime spend. Customers with no orders rank last, by ID."""
    spend = F.col("lifetime_spend_cents")
    profiles = customer_360.join(
        segments.select("customer_id", "segment"), "customer_id"
    ).select(
        *("customer_id", "customer_name", "count_lifetime_orders", "lifetime_spend"),
        *("segment", "support_ticket_count"),
        F.coalesce(blank_to_null("acquisition_channel"), F.lit("unknown")).alias(
            "acquisition_channel"
        ),
        F.coalesce(blank_to_null("account_status"), F.lit("n/a")).alias(
            "account_status"
        ),
        F.coalesce(-spend, F.lit(MAX_CENTS + 1)).alias("sort_key"),
    )
    ranked = with_global_rank(profiles, ["sort_key", "customer_id"], "lookup_rank")
    return ranked.select("customer_id", "lookup_rank", *profiles.columns[1:-1])


def customer_drilldown(
    customer: DataFrame, stg_orders: DataFrame, stg_order_items: DataFrame, n: int
) -> DataFrame:
    """Return a customer's ``n`` most recent orders, joined to the customer's lifetime totals."""
    profile_cols = [
        "customer_id",
        "customer_name",
        "count_lifetime_orders",
        "lifetime_spend",
    ]
    output_cols = [*profile_cols, "order_id", "ordered_at", "order_total"]
    orders = stg_orders.join(
        broadcast_if_small(customer.select(*profile_cols)), "customer_id"
    )
    recent_orders = materialize(
        get_recent_orders(store_orders(orders).select(*output_cols), n)
    )
    return with_item_counts(recent_orders, stg_order_items).select(
        *output_cols, "count_order_items"
    )


def acquisition_totals(channels: DataFrame) -> DataFrame:
    """Compute total customers, total revenue and unweighted mean lifetime value across channels."""
    return channels.agg(
        F.count("*").alias("channels"),
        sum_or_zero("customer_count").alias("acquired_customers"),
        sum_dollars("total_revenue").alias("acquired_revenue"),
        exact_mean("avg_lifetime_value").alias("channel_lifetime_value"),
    )


def retention_matrix(cohorts: DataFrame, months: int = 12) -> DataFrame:
    """Pivot retention rates to one row per cohort and one column per subsequent month."""
    rates = {
        f"month_{index}": F.max(_retention_rate_for_month(index))
        for index in range(1, months + 1)
    }
    return summarize(cohorts, ["cohort_month", "cohort_size"], rates)


def retention_totals(cohorts: DataFrame) -> DataFrame:
    """Compute cohort and customer counts, and unweighted mean retention at months 1 and 3."""
    is_first_month = F.col("month_index") == 0
    return cohorts.agg(
        F.count_if(is_first_month).alias("cohorts"),
        sum_or_zero("cohort_size", is_first_month).alias("customers"),
        exact_mean(_retention_rate_for_month(1)).alias("avg_month_1_retention"),
        exact_mean(_retention_rate_for_month(3)).alias("avg_month_3_retention"),
    )


def _customer_measures() -> dict[str, Column]:
    return {
        "customers": F.count("customer_id"),
        "buyers": F.count("frequency"),
        "repeat_rate": true_fraction(F.col("frequency") > 1),
        "avg_lifetime_value": _avg_lifetime_value(),
    }


def _avg_lifetime_value() -> Column:
    return exact_mean("monetary_cents") / 100


def _retention_rate_for_month(month_index: int) -> Column:
    return F.when(F.col("month_index") == month_index, F.col("retention_rate"))
