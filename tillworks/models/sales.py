"""In-store sales models. Customers and products are shared with the web shop; sales are not."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.aggregates import sum_or_zero
from tillworks.functions.columns import classify
from tillworks.functions.dates import period_start
from tillworks.functions.money import in_dollars, safe_ratio, with_dollars
from tillworks.operators.joins import broadcast_if_small, salted_join, skew_safe_join
from tillworks.operators.ranking import deduplicate, with_rank
from tillworks.operators.running import with_sequence_number
from tillworks.operators.summaries import union_all

ORDER_SEQUENCE = ("ordered_at", "order_id")


def store_orders(stg_orders: DataFrame) -> DataFrame:
    """Deduplicate orders by id. Retried inserts produce identical rows, so any one can be kept."""
    return stg_orders.dropDuplicates(["order_id"])


def store_items(stg_order_items: DataFrame) -> DataFrame:
    """Deduplicate order items, leaving one row per unit sold."""
    return stg_order_items.distinct()


def locations(stg_locations: DataFrame) -> DataFrame:
    """Build the store dimension."""
    return stg_locations.select(
        "location_id", "location_name", "tax_rate", "opened_date"
    )


def with_product_pricing(items: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product name, type, current price and current supply cost to each order item."""
    catalogue = products.select(
        "product_id",
        "product_name",
        "product_type",
        "product_price_cents",
        "is_food_item",
        "is_drink_item",
        "supply_cost_cents",
    )
    return salted_join(items, catalogue, "product_id", "order_item_id")


def order_items(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per unit sold, with order date, store, and current price and supply cost."""
    order_headers = orders.select("order_id", "ordered_at", "location_id")
    return with_dollars(
        salted_join(
            with_product_pricing(items, products),
            order_headers,
            "order_id",
            "order_item_id",
            sample_from=items,
        )
    )


def daily_product_sales(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Count the ``units`` sold per product per day and attach per-unit pricing.

    Units are pre-aggregated before each join to limit skew: a very large order contributes one row
    per product to the order join, and a best-seller one row per day to the product join.
    """
    lines = items.groupBy("order_id", "product_id").agg(F.count("*").alias("units"))
    with_dates = skew_safe_join(
        lines, orders.select("order_id", "ordered_at"), ["order_id"], "inner"
    )
    daily_units = with_dates.groupBy("ordered_at", "product_id").agg(
        F.sum("units").alias("units")
    )
    return daily_units.join(products, "product_id", "left")


def join_point_in_time_versions(
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    product_history: DataFrame,
    account_history: DataFrame,
) -> DataFrame:
    """Join each order item to the product and customer account versions valid at order time.

    ``orders`` must have full timestamps and may contain duplicates. If several accounts match,
    the one with the lowest id is used.
    """
    ordered_at = F.col("ordered_at")
    start = F.col("valid_from")
    end = F.col("valid_to")
    is_valid = (start.isNull() | (start <= ordered_at)) & (
        end.isNull() | (ordered_at < end)
    )
    validity_cols = ["valid_from", "valid_to"]

    accounts = account_history.select(
        "customer_id", "account_id", "account_status", "account_type", *validity_cols
    )
    order_headers = orders.select("order_id", "customer_id", "ordered_at")
    with_accounts = salted_join(
        order_headers, accounts, "customer_id", "order_id", condition=is_valid
    )
    order_accounts = deduplicate(
        with_accounts.drop(*validity_cols), ["order_id"], ["account_id"]
    )
    sales = salted_join(items, order_accounts, "order_id", "order_item_id", "inner")

    # Add an interval for the time before each product's first version, so a single join can
    # look up both the historical and the current price.
    versions = product_history.select(
        "product_id", *validity_cols, F.col("product_price").alias("then")
    )
    leading_intervals = (
        union_all([versions, products.select("product_id")])
        .groupBy("product_id")
        .agg(F.min("valid_from").alias("valid_to"))
    )
    current_prices = products.select("product_id", F.col("product_price").alias("now"))
    intervals = union_all([versions, leading_intervals]).join(
        current_prices, "product_id", "left"
    )
    return salted_join(
        sales, intervals, "product_id", "order_item_id", "left", is_valid, items
    ).select(
        *("order_item_id", "order_id", "product_id", "customer_id", "ordered_at"),
        start.alias("product_valid_from"),
        F.col("then").alias("price_at_sale"),
        F.col("now").alias("current_price"),
        (F.col("now") - F.col("then")).cast("decimal(16,2)").alias("price_change"),
        *("account_id", "account_status", "account_type"),
    )


def get_first_orders(stg_orders: DataFrame) -> DataFrame:
    """Return each customer's first order id. This is much cheaper than numbering every order."""
    return (
        deduplicate(stg_orders, ["customer_id"], ORDER_SEQUENCE)
        .select("order_id")
        .distinct()
    )


def orders(
    store_orders: DataFrame,
    order_items: DataFrame,
    first_orders: DataFrame | None = None,
) -> DataFrame:
    """Return one row per order, with item totals and a per-customer sequence number.

    Item totals and flags are null for orders with no items. Spark prunes the numbering and joins
    when their columns are not selected. Passing ``first_orders`` lets queries that only need
    ``is_first_order`` skip the numbering too; omit it when writing all columns.
    """
    item_totals = order_items.groupBy("order_id").agg(
        F.count("*").alias("count_order_items"),
        F.count_if("is_food_item").alias("count_food_items"),
        F.count_if("is_drink_item").alias("count_drink_items"),
        (F.count_if("is_food_item") > 0).alias("is_food_order"),
        (F.count_if("is_drink_item") > 0).alias("is_drink_order"),
        F.sum("product_price_cents").alias("order_items_subtotal_cents"),
        sum_or_zero("product_price_cents", F.col("is_food_item")).alias(
            "food_subtotal_cents"
        ),
        sum_or_zero("product_price_cents", F.col("is_drink_item")).alias(
            "drink_subtotal_cents"
        ),
        F.sum("supply_cost_cents").alias("order_cost_cents"),
    )
    with_totals = store_orders.join(item_totals, "order_id", "left")
    if first_orders is None:
        is_first = F.col("customer_order_number") == 1
        return with_dollars(
            with_customer_order_number(with_totals).withColumn(
                "is_first_order", is_first
            )
        )
    flagged = with_totals.join(
        first_orders.withColumn("is_first_order", F.lit(True)), "order_id", "left"
    )
    return with_dollars(
        with_customer_order_number(flagged.fillna({"is_first_order": False}))
    )


def with_customer_order_number(orders: DataFrame) -> DataFrame:
    """Add ``customer_order_number``, a 1-based sequence per customer ordered by date and id.

    Orders with a null customer share one sequence, which can be very large. To limit skew,
    sequences are numbered in blocks: by day, then by order id prefix.
    """
    return with_sequence_number(
        orders,
        keys=["customer_id"],
        order=ORDER_SEQUENCE,
        blocks=["ordered_at", F.left("order_id", F.lit(1))],
        name="customer_order_number",
    )


def mart_sales_performance(orders: DataFrame) -> DataFrame:
    """Compute revenue (including tax), average order value and gross margin by order month."""
    monthly_totals = orders.groupBy(
        period_start("ordered_at", "month").alias("month")
    ).agg(
        F.count("*").alias("order_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        F.sum("order_total_cents").alias("revenue_cents"),
        F.sum("order_cost_cents").alias("total_supply_cost_cents"),
    )
    gross_profit = F.col("revenue") - F.col("total_supply_cost")
    return in_dollars(monthly_totals).select(
        "month",
        "order_count",
        "customer_count",
        "revenue",
        safe_ratio("revenue", "order_count", 2).alias("avg_order_value"),
        "total_supply_cost",
        safe_ratio(gross_profit, "revenue").alias("gross_margin_pct"),
    )


def mart_sales_by_category(orders: DataFrame) -> DataFrame:
    """Aggregate order count and revenue by category: food, drink, both or neither."""
    has_food = F.col("is_food_order")
    has_drink = F.col("is_drink_order")
    category = classify(
        {
            "food_and_drink": has_food & has_drink,
            "food_only": has_food,
            "drink_only": has_drink,
        },
        default="other",
    )
    categories = orders.groupBy(category.alias("category")).agg(
        F.count("*").alias("order_count"),
        F.sum("order_total_cents").alias("revenue_cents"),
    )
    total_revenue = F.sum("revenue").over(Window.partitionBy())
    return in_dollars(categories).withColumn(
        "revenue_share", safe_ratio("revenue", total_revenue)
    )


def mart_sales_by_location(orders: DataFrame, locations: DataFrame) -> DataFrame:
    """Rank stores by revenue. Orders with no matching store share a row with null id and name."""
    stores = locations.selectExpr(
        "location_id as store_id", "location_id", "location_name"
    )
    totals = (
        orders.withColumnRenamed("location_id", "store_id")
        .join(broadcast_if_small(stores), "store_id", "left")
        .groupBy("location_id", "location_name")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("order_total_cents").alias("revenue_cents"),
        )
        .transform(in_dollars)
        .withColumn("avg_order_value", safe_ratio("revenue", "order_count", 2))
    )
    rank_order = [F.desc_nulls_last("revenue"), F.asc_nulls_last("location_id")]
    return with_rank(totals, rank_order, "revenue_rank")


def fct_order_status(
    stg_order_status_history: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return the latest status of each order present in ``orders``.

    Timestamp ties are broken by the highest ``order_status_id``.
    """
    latest = F.max(F.struct("occurred_at", "order_status_id", "status"))
    return (
        stg_order_status_history.groupBy("order_id")
        .agg(
            latest["status"].alias("current_status"),
            F.count("*").alias("status_change_count"),
            F.min("occurred_at").alias("first_status_at"),
            F.max("occurred_at").alias("last_status_at"),
        )
        .join(orders, "order_id", "left_semi")
        .withColumn("is_cancelled", F.col("current_status") == "cancelled")
    )


def fct_order_adjustment_summary(stg_order_adjustments: DataFrame) -> DataFrame:
    """Sum signed credits and corrections per order id, including ids with no matching order."""
    adjustment_type = F.col("adjustment_type")
    return (
        stg_order_adjustments.groupBy("order_id")
        .agg(
            F.count("*").alias("adjustment_count"),
            F.sum("amount_cents").alias("total_adjustment_cents"),
            F.count_if(adjustment_type.isin("discount", "goodwill_credit")).alias(
                "credit_count"
            ),
            F.count_if(
                adjustment_type.isin("price_correction", "tax_correction")
            ).alias("correction_count"),
        )
        .transform(with_dollars)
    )
