"""Streaming aggregation of daily sales per store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import period_start
from tillworks.functions.money import in_dollars
from tillworks.models.sales import store_orders
from tillworks.sources.incremental import IncrementalTable, get_partition_values
from tillworks.sources.raw import RawTables
from tillworks.sources.store import TableLayout, TableStore
from tillworks.staging import Staging
from tillworks.streaming.runner import DEFAULT_STREAM_OPTIONS, StreamOptions, run_stream

COUNTED_ORDERS_TABLE = "counted_orders"
DAILY_SALES_TABLE = "daily_store_sales"

_ORDER_LEDGER_LAYOUT = TableLayout("order_month", cluster_by=("order_date",))


def aggregate_daily_store_sales(orders: DataFrame) -> DataFrame:
    """Aggregate deduplicated orders into order count and revenue by date and store."""
    daily_totals = orders.groupBy("order_date", "location_id").agg(
        F.count("*").alias("order_count"),
        F.sum("order_total_cents").alias("revenue_cents"),
    )
    return in_dollars(daily_totals)


def stream_daily_sales(
    raw: RawTables, store: TableStore, options: StreamOptions = DEFAULT_STREAM_OPTIONS
) -> DataFrame:
    """Update daily store sales, counting each incoming order exactly once under its order date.

    New orders are appended to a narrow ledger table, from which the totals for the batch's dates
    are recomputed. Both steps are idempotent. Duplicates of an order have the same date, so each
    batch reads only its own dates from the ledger.
    """
    sales_table = IncrementalTable(
        store, DAILY_SALES_TABLE, TableLayout("order_year", gather=False)
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        daily_totals = aggregate_daily_store_sales(_append_new_orders(batch_df, store))
        sales_table.upsert(
            daily_totals.withColumn("order_year", F.year("order_date")), ["order_date"]
        )

    stream = Staging.orders.stage(
        raw.stream("raw_orders", options.files_per_batch)
    ).select(
        "order_id",
        "location_id",
        "order_total_cents",
        F.col("ordered_at").alias("order_date"),
        period_start("ordered_at", "month").alias("order_month"),
    )
    return run_stream(stream, process_batch, sales_table, options).drop("order_year")


def _append_new_orders(batch_df: DataFrame, store: TableStore) -> DataFrame:
    """Append new orders to the ledger and return all ledger rows for the batch's dates."""
    if not store.exists(COUNTED_ORDERS_TABLE):
        return store.replace(
            COUNTED_ORDERS_TABLE, store_orders(batch_df), _ORDER_LEDGER_LAYOUT
        )
    date_predicate = _build_date_predicate(get_partition_values(batch_df, "order_date"))
    existing_orders = store.read(COUNTED_ORDERS_TABLE).filter(date_predicate)
    new_orders = store_orders(batch_df).join(existing_orders, "order_id", "left_anti")
    store.append(COUNTED_ORDERS_TABLE, new_orders, _ORDER_LEDGER_LAYOUT)
    return store.read(COUNTED_ORDERS_TABLE).filter(date_predicate)


def _build_date_predicate(dates: set[str]) -> str:
    """Build a predicate of date literals that prunes the ledger's month partitions and row groups."""
    if not dates:
        return "false"
    date_literals = ", ".join(f"date '{day}'" for day in dates)
    month_literals = ", ".join(
        f"date '{month}-01'" for month in {day[:-3] for day in dates}
    )
    return f"order_month in ({month_literals}) and order_date in ({date_literals})"
