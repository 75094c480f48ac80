"""Customer models: lifetime value, accounts, retention and segments. Spend is store spend only."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.columns import classify, coalesce_zero
from tillworks.functions.dates import days_before, calendar_months_between, period_start
from tillworks.functions.money import in_dollars, safe_ratio, with_dollars
from tillworks.operators.joins import rollup_children
from tillworks.operators.quantiles import exact_quantiles
from tillworks.operators.ranking import deduplicate
from tillworks.operators.summaries import attach_scalars, summarize

# Recency thresholds for segmentation, in days since the last order.
CHURNED_AFTER_DAYS = 180
AT_RISK_AFTER_DAYS = 90
CHAMPION_WITHIN_DAYS = 60
NEW_WITHIN_DAYS = 30

# Quantiles of the customer base used as segment thresholds: (measure, fraction).
SEGMENT_THRESHOLDS = {
    "frequency_p50": ("frequency", 0.5),
    "frequency_p75": ("frequency", 0.75),
    "monetary_p75_cents": ("monetary_cents", 0.75),
}


def customers(stg_customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute lifetime orders and spend per customer, null for customers with no orders."""
    lifetime_totals = orders.groupBy("customer_id").agg(
        F.count("*").alias("count_lifetime_orders"),
        F.min("ordered_at").alias("first_ordered_at"),
        F.max("ordered_at").alias("last_ordered_at"),
        F.sum("subtotal_cents").alias("lifetime_spend_pretax_cents"),
        F.sum("tax_paid_cents").alias("lifetime_tax_paid_cents"),
        F.sum("order_total_cents").alias("lifetime_spend_cents"),
    )
    customer_type = classify(
        {"returning": F.col("count_lifetime_orders") > 1}, default="new"
    )
    return (
        stg_customers.select("customer_id", "customer_name", "acquisition_channel")
        .join(lifetime_totals, "customer_id", "left")
        .withColumn("customer_type", customer_type)
        .transform(with_dollars)
    )


def int_customer_addresses(stg_customer_addresses: DataFrame) -> DataFrame:
    """Deduplicate addresses by customer, address type and first line, keeping the lowest ID."""
    dedup_keys = ["customer_id", "address_type", "address_line1"]
    return deduplicate(stg_customer_addresses, dedup_keys, ["address_id"])


def dim_customer(stg_customers: DataFrame, account_history: DataFrame) -> DataFrame:
    """Return one row per account version of a known customer, with the customer's current name."""
    names = stg_customers.select("customer_id", "customer_name")
    return account_history.drop("updated_at", "extracted_at").join(names, "customer_id")


def mart_customer_360(
    customers: DataFrame,
    account_history: DataFrame,
    tickets: DataFrame,
    reviews: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Build one profile per customer, using the current account with the lowest ID."""
    current_accounts = account_history.filter("is_current")
    accounts = deduplicate(current_accounts, ["customer_id"], ["account_id"]).select(
        "customer_id", "account_email", "account_status", "account_type"
    )
    ratings = reviews.groupBy("customer_id").agg(
        F.count("*").alias("review_count"),
        safe_ratio(F.sum("rating"), F.count("rating"), 2).alias("avg_rating_given"),
    )
    return (
        rollup_children(
            customers, tickets, ["customer_id"], {"support_ticket_count": F.count("*")}
        )
        .join(accounts, "customer_id", "left")
        .join(ratings, "customer_id", "left")
        .withColumns(
            {
                "review_count": coalesce_zero("review_count"),
                "avg_order_value": safe_ratio(
                    "lifetime_spend", "count_lifetime_orders", 2
                ),
                "days_since_last_order": days_before(as_of, "last_ordered_at"),
            }
        )
    )


def mart_customer_acquisition(customers: DataFrame) -> DataFrame:
    """Compute revenue and lifetime value per channel. Averages include customers with no orders."""
    return (
        customers.dropna(subset="acquisition_channel")
        .groupBy("acquisition_channel")
        .agg(
            F.count("*").alias("customer_count"),
            F.sum("lifetime_spend_cents").alias("total_revenue_cents"),
        )
        .transform(in_dollars)
        .withColumn(
            "avg_lifetime_value", safe_ratio("total_revenue", "customer_count", 2)
        )
    )


def mart_customer_retention_cohorts(orders: DataFrame) -> DataFrame:
    """Compute monthly retention by first-order cohort, omitting months with no active customers.

    Orders are first reduced to distinct customer-month pairs, which bounds the window partition
    size and prevents duplicate orders from affecting the counts.
    """
    active_months = (
        orders.dropna(subset="customer_id")
        .select("customer_id", period_start("ordered_at", "month").alias("month"))
        .distinct()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    # The whole cohort is active in its first month, so the maximum count is the cohort size.
    cohort_size = F.max("retained_customers").over(Window.partitionBy("cohort_month"))
    month_index = calendar_months_between("cohort_month", "month").alias("month_index")
    return (
        active_months.groupBy("cohort_month", month_index)
        .agg(F.count("*").alias("retained_customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention_rate", safe_ratio("retained_customers", "cohort_size"))
    )


def customer_scores(customers: DataFrame, as_of: datetime) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores, null for customers with no orders."""
    return customers.select(
        "customer_id",
        F.col("count_lifetime_orders").alias("frequency"),
        F.col("lifetime_spend_cents").alias("monetary_cents"),
        days_before(as_of, "last_ordered_at").alias("recency_days"),
    )


def mart_customer_segments(scores: DataFrame, exact: bool = False) -> DataFrame:
    """Segment customers by comparing their RFM scores with the quartiles of all buyers.

    The quartiles require a separate pass over the scores and are approximate unless ``exact`` is
    set. Customers with no orders are classified as ``Occasional``.
    """
    recency = F.col("recency_days")
    frequency = F.col("frequency")
    is_frequent = frequency >= F.col("frequency_p75")
    is_high_value = F.col("monetary_cents") >= F.col("monetary_p75_cents")
    segment = classify(
        {
            "Churned": recency > CHURNED_AFTER_DAYS,
            "At Risk": recency > AT_RISK_AFTER_DAYS,
            "New": (frequency == 1) & (recency <= NEW_WITHIN_DAYS),
            "Champions": is_frequent
            & is_high_value
            & (recency <= CHAMPION_WITHIN_DAYS),
            "Loyal": (frequency >= F.col("frequency_p50"))
            & (recency <= AT_RISK_AFTER_DAYS),
            "High Value": is_high_value,
        },
        default="Occasional",
    )
    thresholds = _exact_thresholds(scores) if exact else _approx_thresholds(scores)
    return with_dollars(
        attach_scalars(scores, thresholds).withColumn("segment", segment)
    )


def _approx_thresholds(scores: DataFrame) -> DataFrame:
    thresholds = {
        name: F.percentile_approx(*spec) for name, spec in SEGMENT_THRESHOLDS.items()
    }
    return summarize(scores, [], thresholds)


def _exact_thresholds(scores: DataFrame) -> DataFrame:
    measures, fractions = (
        sorted(set(values)) for values in zip(*SEGMENT_THRESHOLDS.values())
    )
    counts = (
        scores.unpivot([], measures, "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    thresholds = {
        name: F.max(
            F.when(
                (F.col("measure") == measure) & (F.col("fraction") == fraction),
                F.col("lower"),
            )
        )
        for name, (measure, fraction) in SEGMENT_THRESHOLDS.items()
    }
    return summarize(
        exact_quantiles(counts, ["measure"], "value", fractions), [], thresholds
    )
