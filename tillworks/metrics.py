"""Standard business metrics, aggregated by any time grain and dimensions.

Each function takes a mart, the dimension columns to group ``by``, and a ``grain`` (day, week,
month, quarter or year, or None for all time). The period is returned as ``period_start``. Use
``join_dimension_attributes`` to group by the attributes of a related store, customer or product.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.aggregates import sum_or_zero
from tillworks.functions.dates import GRAINS, period_start
from tillworks.functions.money import in_dollars, safe_ratio
from tillworks.operators.quantiles import exact_median
from tillworks.operators.summaries import summarize, union_all
from tillworks.scratch import materialize

PERIOD_COLUMN = "period_start"
LARGE_ORDER_CENTS = 2000

_PERIOD_LENGTHS = {
    "day": "1 day",
    "week": "7 days",
    "month": "1 month",
    "quarter": "3 months",
    "year": "1 year",
}


def join_dimension_attributes(
    fact: DataFrame, dimension: DataFrame, key: str, by: Sequence[str]
) -> DataFrame:
    """Left join the dimension attributes ``by`` to a fact table. Unmatched rows get nulls.

    Unless the dimension is a small lookup table, pre-aggregate the facts by key and period to avoid
    join skew.
    """
    return fact.join(dimension.select(key, *by), key, "left")


def order_measures(
    orders: DataFrame, by: Sequence[str] = (), grain: str | None = "day"
) -> DataFrame:
    """Aggregate order counts (all, first, large, food, drink), order totals, tax and cost."""
    return in_dollars(_aggregate_orders(orders, by, grain))


def order_measures_by_entity(
    orders: DataFrame,
    dimension: DataFrame,
    key: str,
    by: Sequence[str],
    grain: str = "month",
) -> DataFrame:
    """Compute ``order_measures`` by the attributes of a large dimension, such as customers."""
    per_entity = _aggregate_orders(orders, [key], grain)
    sums = {
        name: F.sum(name)
        for name in per_entity.columns
        if name not in (PERIOD_COLUMN, key)
    }
    enriched = join_dimension_attributes(per_entity, dimension, key, by)
    return in_dollars(summarize(enriched, [PERIOD_COLUMN, *by], sums))


def order_measures_at_every_grain(
    orders: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``order_measures`` at all five grains, identified by the ``grain`` column.

    The measures are additive, so orders are scanned once and daily totals roll up to other grains.
    """
    daily = _aggregate_orders(orders, by, "day")
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            period_start(PERIOD_COLUMN, grain).alias(PERIOD_COLUMN),
        )
        for grain in GRAINS
    ]
    measures = [name for name in daily.columns if name not in {PERIOD_COLUMN, *by}]
    exploded = daily.select(F.inline(F.array(*periods)), *by, *measures)
    sums = {name: F.sum(name) for name in measures}
    return in_dollars(summarize(exploded, ["grain", PERIOD_COLUMN, *by], sums))


def item_measures(
    order_items: DataFrame, by: Sequence[str] = (), grain: str | None = "day"
) -> DataFrame:
    """Aggregate pre-tax item revenue (total, food and drink) and supply cost.

    Items are valued at current prices. Items of unknown orders have no date and are excluded. Each
    row counts as one item unless it has a ``units`` column, as in ``Warehouse.daily_product_sales``.
    """
    group_cols = _grouping_columns("ordered_at", by, grain)
    return in_dollars(
        summarize(_prepare_order_items(order_items), group_cols, _item_measures())
    )


def basket_measures(
    orders: DataFrame, by: Sequence[str] = (), grain: str | None = "day"
) -> DataFrame:
    """Compute ``item_measures`` from order-level totals. Cheaper, but cannot group by product."""
    measures = {
        "revenue_cents": F.sum("order_items_subtotal_cents"),
        "food_revenue_cents": sum_or_zero("food_subtotal_cents"),
        "drink_revenue_cents": sum_or_zero("drink_subtotal_cents"),
        "order_cost_cents": F.sum("order_cost_cents"),
    }
    with_items = orders.dropna(subset="count_order_items")
    return in_dollars(
        summarize(with_items, _grouping_columns("ordered_at", by, grain), measures)
    )


def item_measures_with_median(
    order_items: DataFrame, by: Sequence[str] = (), grain: str | None = "day"
) -> DataFrame:
    """Compute ``item_measures`` plus ``median_revenue``, the exact median price of items sold.

    Items are scanned once into a materialized aggregate with one row per group and price.
    """
    keys = [*by] if grain is None else [PERIOD_COLUMN, *by]
    sums = _item_measures()
    by_price = [*_grouping_columns("ordered_at", by, grain), "product_price_cents"]
    price_totals = materialize(
        summarize(
            _prepare_order_items(order_items),
            by_price,
            {"count": F.sum("units"), **sums},
        )
    )
    medians = exact_median(price_totals, keys, "product_price_cents", "median")
    measures = {name: F.sum(name) for name in sums} | {
        "median_revenue": F.max("median") / 100
    }
    return in_dollars(summarize(union_all([price_totals, medians]), keys, measures))


def with_revenue_mix(item_measures: DataFrame) -> DataFrame:
    """Add food and drink revenue as fractions of total revenue."""
    return item_measures.withColumns(
        {
            "food_revenue_pct": safe_ratio("food_revenue", "revenue"),
            "drink_revenue_pct": safe_ratio("drink_revenue", "revenue"),
        }
    )


def order_gross_profit(item_measures: DataFrame) -> DataFrame:
    """Add ``gross_profit``: item revenue minus supply cost."""
    profit = F.col("revenue") - F.col("order_cost")
    return item_measures.withColumn("gross_profit", profit.cast("decimal(16,2)"))


def revenue_growth_mom(orders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute month-over-month item revenue growth, null if the prior calendar month is missing."""
    window = Window.partitionBy(*by).orderBy(PERIOD_COLUMN)
    is_adjacent = F.lag(PERIOD_COLUMN).over(window) == F.add_months(PERIOD_COLUMN, -1)
    previous = F.col("previous_revenue")
    change = ((F.col("revenue") - previous) * 100).cast("double")
    return (
        basket_measures(orders, by, "month")
        .select(*by, PERIOD_COLUMN, "revenue")
        .withColumn(
            "previous_revenue", F.when(is_adjacent, F.lag("revenue").over(window))
        )
        .withColumn("growth_pct", F.try_divide(change, previous.cast("double")))
    )


def cumulative_revenue(
    orders: DataFrame, by: Sequence[str] = (), grain: str = "day"
) -> DataFrame:
    """Compute cumulative item revenue for every period from a group's first order to its last.

    The running sum is computed over one row per period with orders, then forward-filled across
    periods with no orders.
    """
    revenue = {"revenue_cents": sum_or_zero("order_items_subtotal_cents")}
    window = Window.partitionBy(*by).orderBy(PERIOD_COLUMN)
    fill_end = F.coalesce(
        F.date_sub(F.lead(PERIOD_COLUMN).over(window), 1), PERIOD_COLUMN
    )
    periods = summarize(
        orders, _grouping_columns("ordered_at", by, grain), revenue
    ).withColumns(
        {
            "since": F.col(PERIOD_COLUMN),
            "until": fill_end,
            "so_far": F.sum("revenue_cents").over(window),
        }
    )
    step = F.expr(f"interval {_PERIOD_LENGTHS[grain]}")
    period_revenue = F.when(
        F.col(PERIOD_COLUMN) == F.col("since"), F.col("revenue_cents")
    ).otherwise(0)
    filled = periods.withColumn(
        PERIOD_COLUMN, F.explode(F.sequence("since", "until", step))
    ).select(
        PERIOD_COLUMN,
        *by,
        period_revenue.alias("revenue_cents"),
        F.col("so_far").alias("cumulative_revenue_cents"),
    )
    return in_dollars(filled)


def customer_measures(
    customers: DataFrame, by: Sequence[str] = (), grain: str | None = "month"
) -> DataFrame:
    """Aggregate customer count, lifetime orders and lifetime spend by first order date.

    The average order value is before tax.
    """
    sum_cols = (
        "count_lifetime_orders",
        "lifetime_spend_pretax_cents",
        "lifetime_spend_cents",
    )
    measures = {"customers": F.count("*"), **{name: F.sum(name) for name in sum_cols}}
    totals = in_dollars(
        summarize(customers, _grouping_columns("first_ordered_at", by, grain), measures)
    )
    return totals.withColumn("average_order_value", _average_order_value())


def location_measures(
    locations: DataFrame, by: Sequence[str] = (), grain: str | None = "year"
) -> DataFrame:
    """Aggregate store count and unweighted mean tax rate by opening date."""
    measures = {"stores": F.count("*"), "average_tax_rate": F.avg("tax_rate")}
    return summarize(locations, _grouping_columns("opened_date", by, grain), measures)


def order_metrics(orders: DataFrame) -> DataFrame:
    """Build the daily order metrics export."""
    return order_measures(orders).select(
        F.col(PERIOD_COLUMN).alias("metric_date"),
        "orders",
        "new_customer_orders",
        "order_total",
        "food_orders",
        "drink_orders",
    )


def revenue_metrics(orders: DataFrame) -> DataFrame:
    """Build the daily item revenue export."""
    return basket_measures(orders).select(
        F.col(PERIOD_COLUMN).alias("metric_date"),
        "revenue",
        "food_revenue",
        "drink_revenue",
    )


def customer_order_metrics(customers: DataFrame) -> DataFrame:
    """Build the per-customer export of order count, spend and average order value."""
    return customers.select(
        "customer_id",
        "count_lifetime_orders",
        "lifetime_spend_pretax",
        _average_order_value().alias("average_order_value"),
    )


def _aggregate_orders(
    orders: DataFrame, by: Sequence[str], grain: str | None
) -> DataFrame:
    measures = {
        "orders": F.count("*"),
        "new_customer_orders": F.count_if("is_first_order"),
        "large_orders": F.count_if(F.col("order_total_cents") >= LARGE_ORDER_CENTS),
        "food_orders": F.count_if("is_food_order"),
        "drink_orders": F.count_if("is_drink_order"),
        "order_total_cents": F.sum("order_total_cents"),
        "tax_paid_cents": F.sum("tax_paid_cents"),
        "order_cost_cents": F.sum("order_cost_cents"),
    }
    return summarize(orders, _grouping_columns("ordered_at", by, grain), measures)


def _item_measures() -> dict[str, Column]:
    revenue = F.col("units") * F.col("product_price_cents")
    return {
        "revenue_cents": F.sum(revenue),
        "food_revenue_cents": sum_or_zero(revenue, F.col("is_food_item")),
        "drink_revenue_cents": sum_or_zero(revenue, F.col("is_drink_item")),
        "order_cost_cents": F.sum(F.col("units") * F.col("supply_cost_cents")),
    }


def _average_order_value() -> Column:
    return safe_ratio("lifetime_spend_pretax", "count_lifetime_orders", 2)


def _prepare_order_items(order_items: DataFrame) -> DataFrame:
    dated_items = order_items.filter(F.col("ordered_at").isNotNull())
    return (
        dated_items
        if "units" in dated_items.columns
        else dated_items.withColumn("units", F.lit(1))
    )


def _grouping_columns(
    time_col: str, by: Sequence[str], grain: str | None
) -> list[Column | str]:
    return (
        [*by]
        if grain is None
        else [period_start(time_col, grain).alias(PERIOD_COLUMN), *by]
    )
