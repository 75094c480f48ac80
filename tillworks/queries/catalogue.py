"""Product catalogue and product sales queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.models.catalogue import category_tree_sales
from tillworks.operators.hierarchy import find_ancestors
from tillworks.plans.build import publish
from tillworks.reports import products as reports
from tillworks.scratch import materialize
from tillworks.sources.store import TableStore
from tillworks.warehouse import Warehouse


def product_dimension(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return one row per product version, with the current brand and attributes as columns."""
    return Warehouse(spark, raw_dir).product_dimension.select(
        "product_id",
        "product_name",
        "product_price",
        "is_food_item",
        "is_drink_item",
        "brand_id",
        "spice_level",
        "allergens",
        "is_vegetarian",
        "calories",
        "valid_from",
        "valid_to",
        "is_current",
    )


def supply_dimension(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish and return ``supply_dimension``. Also writes ``products`` and ``brands``."""
    warehouse = Warehouse(spark, raw_dir)
    publish(
        warehouse,
        TableStore(spark, warehouse_dir),
        "supply_dimension",
        "products",
        "brands",
    )
    return warehouse.supply_dimension


def product_category_bridge(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the bridge table with one row per product-category pair."""
    return Warehouse(spark, raw_dir).product_category_bridge


def category_dimension(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each category's parent and product count. Also writes ``product_category_bridge``."""
    warehouse = Warehouse(spark, raw_dir)
    publish(warehouse, TableStore(spark, warehouse_dir), "product_category_bridge")
    return warehouse.category_dimension


def category_tree_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Roll up store sales through the category hierarchy, counting products once per category."""
    warehouse = Warehouse(spark, raw_dir)
    ancestors_df = find_ancestors(
        warehouse.stg.product_categories,
        "category_id",
        "parent_category_id",
        "ancestor_id",
    )
    return category_tree_sales(
        ancestors_df,
        warehouse.product_category_bridge,
        warehouse.products,
        warehouse.store_items,
    )


def product_ratings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the count, average and distribution of published ratings per product."""
    return Warehouse(spark, raw_dir).product_ratings


def product_performance(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return sales, margin and ratings for each product sold in stores.

    Also writes ``product_ratings``.
    """
    warehouse = Warehouse(spark, raw_dir)
    publish(warehouse, TableStore(spark, warehouse_dir), "product_ratings")
    return warehouse.product_performance


def product_leaders(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    products: int = 20,
) -> DataFrame:
    """Return the top products by store revenue. Also writes ``product_totals`` for all products."""
    sales_df = materialize(Warehouse(spark, raw_dir).product_sales.drop("order_count"))
    store = TableStore(spark, warehouse_dir)
    totals_df = store.replace("product_totals", reports.product_totals(sales_df))
    return reports.product_leaders(sales_df, totals_df, products)


def catalogue_health(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish and return ``catalogue_health``, which flags missing data for each product.

    Also writes ``catalogue_coverage``.
    """
    store = TableStore(spark, warehouse_dir)
    health_df = store.replace(
        "catalogue_health", Warehouse(spark, raw_dir).catalogue_health
    )
    store.replace("catalogue_coverage", reports.catalogue_coverage(health_df))
    return health_df


def catalogue_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return one row with catalogue completeness and the number of products needing attention."""
    return reports.catalogue_coverage(Warehouse(spark, raw_dir).catalogue_health)
