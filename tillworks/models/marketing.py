"""Marketing attribution and campaign performance models."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import HOUR, elapsed_units
from tillworks.functions.money import safe_ratio, with_dollars
from tillworks.operators.joins import asof_join, rollup_children

# Advertising channels emit "click", while messaging channels emit "clicked".
TOUCH_EVENT_TYPES = ("click", "clicked")


def fct_campaign_attribution(
    stg_marketing_events: DataFrame, stg_checkouts: DataFrame, lookback: timedelta
) -> DataFrame:
    """Attribute each completed checkout to the customer's last click in the ``lookback`` window.

    Guest checkouts and checkouts with no qualifying click are excluded. Ties on click time are
    broken by the highest event id.
    """
    touches = stg_marketing_events.filter(
        F.col("event_type").isin(*TOUCH_EVENT_TYPES)
    ).select(
        "customer_id",
        F.col("occurred_at").alias("touch_at"),
        "marketing_event_id",
        "campaign_id",
        "channel",
    )
    conversions = stg_checkouts.filter(F.col("status") == "completed").select(
        "checkout_id", "customer_id", F.col("started_at").alias("checkout_started_at")
    )
    return asof_join(
        conversions,
        touches,
        ["customer_id"],
        "checkout_started_at",
        "touch_at",
        lookback,
    ).withColumn(
        "hours_to_convert", elapsed_units("touch_at", "checkout_started_at", HOUR)
    )


def mart_attribution(attribution: DataFrame, fct_revenue: DataFrame) -> DataFrame:
    """Add gross revenue to each attributed checkout, defaulting to 0 when it is missing."""
    revenue = fct_revenue.select(
        "checkout_id", F.col("gross_revenue_cents").alias("attributed_revenue_cents")
    )
    with_revenue = attribution.join(revenue, "checkout_id", "left")
    return with_dollars(with_revenue.fillna({"attributed_revenue_cents": 0}))


def mart_campaign_performance(
    stg_campaigns: DataFrame, mart_attribution: DataFrame
) -> DataFrame:
    """Compute attributed checkouts, revenue and return on ad spend (ROAS) for every campaign."""
    aggregations = {
        "attributed_checkouts": F.count("*"),
        "attributed_customers": F.count_distinct("customer_id"),
        "attributed_revenue_cents": F.sum("attributed_revenue_cents"),
    }
    return (
        rollup_children(stg_campaigns, mart_attribution, ["campaign_id"], aggregations)
        .transform(with_dollars)
        .withColumn("roas", safe_ratio("attributed_revenue", "budget"))
    )
