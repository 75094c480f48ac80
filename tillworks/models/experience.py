"""Product review and support ticket models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import coalesce_false
from tillworks.functions.dates import HOUR, elapsed_units
from tillworks.functions.lists import list_count, list_size, drop_list_columns
from tillworks.functions.money import safe_ratio
from tillworks.functions.text import blank_to_null
from tillworks.operators.joins import broadcast_if_small, salted_join

MIN_POSITIVE_RATING = 4
MAX_NEGATIVE_RATING = 2


def fct_review(stg_reviews: DataFrame) -> DataFrame:
    """Compute each review's vote counts, response count and latest moderation decision.

    Duplicate votes are counted. Negative reviews with no response are flagged ``needs_response``.
    """
    is_negative = F.col("rating") <= MAX_NEGATIVE_RATING
    latest_decision = F.array_max(F.transform("moderation", _decision_sort_key))
    response_count = list_size("responses.responded_at")
    reviews = stg_reviews.withColumns(
        {
            "helpful_votes": list_count("votes.vote_type", "helpful"),
            "not_helpful_votes": list_count("votes.vote_type", "not_helpful"),
            "moderation_action": latest_decision["action"],
            "moderation_reason": blank_to_null(latest_decision["reason"]),
            "response_count": response_count,
            "has_response": response_count > 0,
            "is_negative": is_negative,
            "needs_response": coalesce_false(is_negative) & (response_count == 0),
        }
    )
    return drop_list_columns(reviews)


def mart_reviews(fct_review: DataFrame, products: DataFrame) -> DataFrame:
    """Enrich each review with its product name."""
    names = products.select("product_id", "product_name")
    return salted_join(fct_review, names, "product_id", "review_id")


def dim_product_rating(stg_reviews: DataFrame) -> DataFrame:
    """Aggregate published ratings per reviewed product, including products with no sales."""
    rating = F.col("rating")
    published = stg_reviews.filter(F.col("status") == "published")
    return published.groupBy("product_id").agg(
        F.count("*").alias("published_review_count"),
        safe_ratio(F.sum(rating), F.count(rating), 2).alias("average_rating"),
        F.count_if(rating >= MIN_POSITIVE_RATING).alias("positive_review_count"),
        F.count_if(rating <= MAX_NEGATIVE_RATING).alias("negative_review_count"),
    )


def fct_support_ticket(stg_support_tickets: DataFrame) -> DataFrame:
    """Compute each ticket's message counts, reopen count and time to resolution."""
    tickets = stg_support_tickets.withColumns(
        {
            "message_count": list_size("messages.sender_type"),
            "customer_message_count": list_count("messages.sender_type", "customer"),
            "agent_message_count": list_count("messages.sender_type", "agent"),
            "reopen_count": list_count("event_log.event_type", "reopened"),
            "hours_to_resolve": elapsed_units("created_at", "resolved_at", HOUR),
            "is_assigned": F.col("agent_id").isNotNull(),
            "is_resolved": F.col("status").isin("resolved", "closed"),
        }
    )
    return drop_list_columns(tickets)


def mart_support(
    fct_support_ticket: DataFrame, stg_support_agents: DataFrame
) -> DataFrame:
    """Enrich each ticket with its agent's name and team."""
    with_agents = fct_support_ticket.join(
        broadcast_if_small(stg_support_agents), "agent_id", "left"
    )
    return with_agents.withColumn("was_reopened", F.col("reopen_count") > 0)


def _decision_sort_key(decision: Column, position: Column) -> Column:
    """Convert a moderation decision to a struct that sorts by timestamp, then array index."""
    return F.struct(
        decision["moderated_at"].alias("moderated_at"),
        position.alias("position"),
        decision["action"].alias("action"),
        decision["reason"].alias("reason"),
    )
