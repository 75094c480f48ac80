"""Queries for the product performance and catalogue health report pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.aggregates import (
    sum_dollars,
    exact_mean,
    true_fraction,
    sum_or_zero,
)
from tillworks.functions.money import safe_ratio
from tillworks.models.catalogue import is_listing_complete
from tillworks.operators.ranking import top_k, with_rank
from tillworks.operators.summaries import attach_scalars


def product_totals(product_sales: DataFrame) -> DataFrame:
    """Compute count, total revenue, total units and unweighted mean margin of sold products."""
    return product_sales.agg(
        F.count("*").alias("products"),
        sum_dollars("revenue").alias("total_revenue"),
        sum_or_zero("units_sold").alias("total_units"),
        exact_mean("margin_pct").alias("avg_margin_pct"),
    )


def product_leaders(
    product_sales: DataFrame, product_totals: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` products by revenue, each with its share of total product revenue."""
    order_by = [F.desc("revenue"), "product_id"]
    top_products = top_k(
        product_sales.filter(F.col("revenue").isNotNull()), order_by, k
    )
    return attach_scalars(
        with_rank(top_products, order_by, "revenue_rank"), product_totals
    ).select(
        "revenue_rank",
        "product_id",
        "product_name",
        "units_sold",
        "revenue",
        safe_ratio("revenue", "total_revenue").alias("revenue_share"),
    )


def catalogue_coverage(catalogue_health: DataFrame) -> DataFrame:
    """Compute the completeness rate of each listing attribute and count products with issues."""
    attributes = ("description", "image", "brand", "category")
    return catalogue_health.agg(
        F.count("*").alias("products"),
        *(
            true_fraction(f"has_{attribute}").alias(f"{attribute}_rate")
            for attribute in attributes
        ),
        true_fraction(is_listing_complete()).alias("complete_listing_rate"),
        F.count_if("is_missing_price").alias("missing_price"),
        F.count_if("is_out_of_stock").alias("out_of_stock"),
        F.count_if("has_issue").alias("with_issues"),
    )
