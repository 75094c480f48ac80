"""Product review and customer support queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.reports import experience as reports
from tillworks.sources.store import TableStore
from tillworks.warehouse import Warehouse


def review_facts(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each review with its votes, moderation outcome, responses and ``needs_response`` flag.

    Also writes ``review_totals`` and ``review_counts``.
    """
    warehouse = Warehouse(spark, raw_dir)
    reviews_df = warehouse.reviews
    TableStore(spark, warehouse_dir).replace_all(
        review_totals=reports.review_totals(reviews_df),
        review_counts=reports.review_counts(reviews_df),
    )
    return warehouse.review_facts.select(
        "review_id",
        "product_id",
        "product_name",
        "status",
        "rating",
        "helpful_votes",
        "not_helpful_votes",
        "moderation_action",
        "moderation_reason",
        "response_count",
        "has_response",
        "is_negative",
        "needs_response",
    )


def review_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return one row with the overall average rating, response rate and negative review metrics."""
    return reports.review_totals(Warehouse(spark, raw_dir).reviews)


def unanswered_reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return negative reviews that have no response, including the review text."""
    return reports.get_unanswered_negative_reviews(
        Warehouse(spark, raw_dir).review_facts
    )


def support_ticket_facts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return message counts, reopen count, resolution time and agent for each support ticket."""
    return Warehouse(spark, raw_dir).support_ticket_facts.select(
        "ticket_id",
        "category",
        "priority",
        "status",
        "agent_id",
        "agent_name",
        "team",
        "message_count",
        "customer_message_count",
        "agent_message_count",
        "reopen_count",
        "hours_to_resolve",
        "is_assigned",
        "was_reopened",
        "is_resolved",
    )


def support_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return ticket volume, outcomes and resolution time overall and by team, category and priority."""
    return reports.support_report(Warehouse(spark, raw_dir).support_ticket_facts)
