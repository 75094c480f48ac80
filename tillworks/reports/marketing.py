"""Queries for the campaign and attribution report pages."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.aggregates import sum_dollars, exact_mean
from tillworks.functions.dates import HOUR
from tillworks.functions.money import in_dollars
from tillworks.operators.summaries import summarize_by_dimensions


def compute_campaign_totals(campaigns: DataFrame) -> DataFrame:
    """Compute campaign counts, total budget and revenue, and average ROAS of active campaigns."""
    return campaigns.agg(
        F.count("*").alias("campaigns"),
        F.count_if("is_active").alias("active_campaigns"),
        sum_dollars("budget").alias("campaign_budget"),
        sum_dollars("attributed_revenue").alias("campaign_revenue"),
        exact_mean(F.when(F.col("is_active"), F.col("roas"))).alias("avg_active_roas"),
    )


def build_attribution_report(
    attribution: DataFrame, window: timedelta, bins: int = 20
) -> DataFrame:
    """Summarize attributed checkouts overall, by channel and by equal-width time-to-convert bin."""
    hours_bin = F.floor(F.col("hours_to_convert") * bins / (window / HOUR)) + 1
    dimensions = {"channel": "channel", "hours_bin": F.least(hours_bin, F.lit(bins))}
    measures = {
        "checkouts": F.count("*"),
        "attributed_revenue_cents": F.sum("attributed_revenue_cents"),
        "avg_hours": F.avg("hours_to_convert"),
    }
    return in_dollars(summarize_by_dimensions(attribution, dimensions, measures))
