"""Queries for the review and support report pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.aggregates import true_fraction
from tillworks.operators.summaries import summarize_by_dimensions, value_counts


def review_totals(reviews: DataFrame) -> DataFrame:
    """Compute total and negative counts, average rating and response rate across all statuses."""
    return reviews.agg(
        F.count("*").alias("reviews"),
        F.avg("rating").alias("avg_rating"),
        true_fraction("has_response").alias("response_rate"),
        F.count_if("is_negative").alias("negative_reviews"),
        F.count_if("needs_response").alias("unanswered_negative_reviews"),
    )


def review_counts(reviews: DataFrame) -> DataFrame:
    """Count reviews by rating and by status."""
    return value_counts(reviews, ["rating", "status"], "reviews")


def get_unanswered_negative_reviews(reviews: DataFrame) -> DataFrame:
    """Return the negative reviews that still need a response."""
    return reviews.filter("needs_response").select(
        "review_id", "product_name", "rating", "title", "body", "created_at"
    )


def support_report(tickets: DataFrame) -> DataFrame:
    """Summarize ticket volume, outcomes and resolution time.

    Metrics are computed overall, by team, by category and by priority.
    """
    measures = {
        "tickets": F.count("*"),
        "resolved_rate": true_fraction("is_resolved"),
        "reopen_rate": true_fraction("was_reopened"),
        "avg_hours_to_resolve": F.avg("hours_to_resolve"),
    }
    return summarize_by_dimensions(
        tickets, {name: name for name in ("team", "category", "priority")}, measures
    )
