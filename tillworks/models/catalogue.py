"""Catalogue models: products, supplies, brands, categories and product sales performance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.lists import (
    list_size,
    list_sum,
    mask_list_by_label,
    drop_list_columns,
)
from tillworks.functions.money import in_dollars, safe_ratio, with_dollars
from tillworks.functions.text import blank_to_null, parse_unsigned_int
from tillworks.operators.joins import broadcast_if_few_rows, rollup_children


def products(stg_products: DataFrame) -> DataFrame:
    """Return current products with their per-unit supply cost."""
    with_cost = stg_products.withColumn("supply_cost_cents", list_sum("supplies.cost"))
    return with_dollars(drop_list_columns(with_cost))


def supplies(stg_supplies: DataFrame) -> DataFrame:
    """Return one row per supply and product, with a surrogate key hashed from both."""
    return stg_supplies.select(
        "supply_uuid",
        "supply_id",
        "product_id",
        "supply_name",
        "supply_cost",
        "is_perishable_supply",
    )


def dim_brand(stg_brands: DataFrame) -> DataFrame:
    """Build the brand dimension."""
    return stg_brands.select("brand_id", "brand_name", "brand_description")


def int_product_attributes(stg_products: DataFrame) -> DataFrame:
    """Return each product's brand, with its name-value attributes pivoted to typed columns.

    Conflicts resolve to the lexicographic maximum before casting, so '95' is chosen over '410'.
    """

    def get_attribute(name: str) -> Column:
        values = mask_list_by_label(
            "attributes.attribute_value", "attributes.attribute_name", name
        )
        return F.array_max(values)

    return stg_products.select(
        "product_id",
        "brand_id",
        get_attribute("spice_level").alias("spice_level"),
        get_attribute("allergens").alias("allergens"),
        (get_attribute("is_vegetarian") == "true").alias("is_vegetarian"),
        parse_unsigned_int(get_attribute("calories")).alias("calories"),
    )


def dim_product(product_history: DataFrame, product_attributes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 product dimension. Unversioned brand and attributes use current values."""
    return product_history.drop("extracted_at").join(
        product_attributes, "product_id", "left"
    )


def bridge_product_category(stg_products: DataFrame) -> DataFrame:
    """Build the bridge table of distinct product-category pairs."""
    categories = F.array_distinct(F.array_compact("category_ids"))
    return stg_products.select("product_id", F.explode(categories).alias("category_id"))


def dim_category(stg_product_categories: DataFrame, bridge: DataFrame) -> DataFrame:
    """Build the category dimension with the parent name and count of directly assigned products."""
    parents = stg_product_categories.select(
        F.col("category_id").alias("parent_category_id"),
        F.col("category_name").alias("parent_category_name"),
        F.lit(True).alias("is_parent_known"),
    )
    has_parent = F.col("parent_category_id").isNotNull()
    categories = stg_product_categories.join(
        parents, "parent_category_id", "left"
    ).select(
        "category_id",
        "category_name",
        "parent_category_id",
        "parent_category_name",
        (~has_parent).alias("is_top_level"),
        (has_parent & F.isnull("is_parent_known")).alias("has_orphaned_parent"),
    )
    return rollup_children(
        categories, bridge, ["category_id"], {"product_count": F.count("*")}
    )


def category_tree_sales(
    closure: DataFrame, bridge: DataFrame, products: DataFrame, items: DataFrame
) -> DataFrame:
    """Roll up product count, units and revenue for each category, including its descendants.

    ``closure`` is a closure table that pairs each ``category_id`` with itself and every
    ``ancestor_id``. Units are pre-aggregated per product, and each product counts once per subtree.
    """
    subtrees = closure.groupBy("ancestor_id").agg(
        F.count("*").alias("subtree_categories")
    )
    product_ancestors = bridge.join(broadcast_if_few_rows(closure), "category_id")
    subtree_products = product_ancestors.select("ancestor_id", "product_id").distinct()
    prices = products.select("product_id", "product_price_cents")
    sales = rollup_children(prices, items, ["product_id"], {"units": F.count("*")})
    measures = {
        "product_count": F.count("*"),
        "units_sold": F.sum("units"),
        "revenue_cents": F.sum(F.col("units") * F.col("product_price_cents")),
    }
    rolled_up = rollup_children(
        subtrees, subtree_products.join(sales, "product_id"), ["ancestor_id"], measures
    )
    return in_dollars(rolled_up).withColumnRenamed("ancestor_id", "category_id")


def product_sales(items: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate store units, revenue and margin per SKU sold, at current price and cost.

    Units are aggregated before the join to products, so best sellers do not cause join skew.
    """
    units = F.col("units_sold")
    return (
        items.groupBy("product_id")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            F.count("*").alias("units_sold"),
        )
        .join(products, "product_id", "left")
        .select(
            "product_id",
            "product_name",
            "order_count",
            units,
            (units * F.col("product_price_cents")).alias("revenue_cents"),
            (units * F.col("supply_cost_cents")).alias("total_supply_cost_cents"),
        )
        .transform(in_dollars)
        .withColumn(
            "margin_pct",
            safe_ratio(F.col("revenue") - F.col("total_supply_cost"), "revenue"),
        )
    )


def mart_product_performance(
    product_sales: DataFrame, dim_product_rating: DataFrame
) -> DataFrame:
    """Return sales and margin per sold product, with ratings if it has published reviews."""
    return product_sales.join(dim_product_rating, "product_id", "left")


def is_listing_complete() -> Column:
    """Check whether a catalogue health row has a description, image, brand and category."""
    return (
        F.col("has_description")
        & F.col("has_image")
        & F.col("has_brand")
        & F.col("has_category")
    )


def mart_catalogue_health(stg_products: DataFrame, positions: DataFrame) -> DataFrame:
    """Flag listing and stock issues. Products with no inventory position count as out of stock."""
    listings = stg_products.select(
        "product_id",
        "product_name",
        blank_to_null("product_description").isNotNull().alias("has_description"),
        (list_size("image_urls") > 0).alias("has_image"),
        F.col("brand_id").isNotNull().alias("has_brand"),
        (list_size("category_ids") > 0).alias("has_category"),
        F.col("product_price_cents").isNull().alias("is_missing_price"),
    )
    measures = {"available_quantity": F.sum("available_quantity")}
    has_issue = (
        ~is_listing_complete() | F.col("is_missing_price") | F.col("is_out_of_stock")
    )
    return (
        rollup_children(listings, positions, ["product_id"], measures)
        .withColumn("is_out_of_stock", F.col("available_quantity") <= 0)
        .withColumn("has_issue", has_issue)
    )
