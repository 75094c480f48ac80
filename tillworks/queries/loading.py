"""Ingestion queries: seeds, feeds, staging and clickstream loads."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.money import in_dollars
from tillworks.models import web
from tillworks.operators.summaries import union_tagged
from tillworks.plans import clickstream, ingest
from tillworks.sources.raw import RawTables
from tillworks.sources.store import TableStore
from tillworks.streaming import order_feed, store_sales
from tillworks.streaming.clickstream import stream_web_events
from tillworks.streaming.runner import DEFAULT_STREAM_OPTIONS, StreamOptions
from tillworks.warehouse import Warehouse

# Staging view name -> (column to check for nulls, amount column to sum).
CONTROL_TOTAL_VIEWS = {
    "stg_orders": ("customer_id", "order_total_cents"),
    "stg_order_items": ("product_id", None),
    "stg_products": ("brand_id", "product_price_cents"),
    "stg_customers": ("campaign_id", None),
    "stg_sessions": ("customer_id", None),
    "stg_web_events": ("product_id", None),
    "stg_checkouts": ("customer_id", "shipping_cost_cents"),
    "stg_payment_attempts": ("payment_method_id", "amount_cents"),
}

# Cutoffs for the monthly clickstream loads. Each load reads events that arrived before its cutoff.
MONTHLY_LOAD_CUTOFFS = (
    datetime(2025, 4, 1),
    datetime(2025, 5, 1),
    datetime(2025, 6, 1),
    None,
)

# The slim clickstream table's fixed columns, and its loads as (cutoff, detail columns) pairs.
SLIM_KEY_COLUMNS = ("event_id", "session_id", "event_type")
SLIM_TIME_COLUMNS = ("occurred_at", "event_date")
SLIM_LOADS = ((datetime(2025, 5, 1), ("page_url",)), (None, ("search_query",)))


def seed_csv_load(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the landed address CSV lines into a typed raw table, quarantining invalid lines.

    Overwrites ``raw_customer_addresses`` and ``raw_customer_addresses_rejects``.
    """
    landing = RawTables(spark, raw_dir).table("raw_landing")
    lines = landing.filter(F.col("target") == "customer_addresses")
    return ingest.load_csv(
        lines, "raw_customer_addresses", TableStore(spark, warehouse_dir)
    )


def order_feed_append(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append the landed order feed to the raw tables and report the outcome of each line.

    Appends to ``raw_items``, ``raw_orders``, ``order_feed_set_aside`` and ``order_feed_report``.
    """
    landing = RawTables(spark, raw_dir).table("raw_landing")
    return ingest.append_order_feed(landing, TableStore(spark, warehouse_dir))


def hourly_funnel_load(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append web shop records to five raw tables and summarize each hourly batch."""
    warehouse = Warehouse(spark, raw_dir)
    ingest.append_funnel(warehouse.raw, TableStore(spark, warehouse_dir))
    return ingest.funnel_batch_report(warehouse.stg)


def staging_views_publish(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Register all staging views in the session and return control totals for the main ones."""
    Warehouse(spark, raw_dir).stg.publish()
    totals = {
        name: spark.table(name).agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(null_check_col)).alias("missing_count"),
            (F.sum(amount_col) if amount_col else F.lit(None)).alias(
                "dollar_total_cents"
            ),
        )
        for name, (null_check_col, amount_col) in CONTROL_TOTAL_VIEWS.items()
    }
    return in_dollars(union_tagged(totals, "view_name"))


def web_event_full_refresh(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the clickstream fact table ``fct_web_event`` from all events."""
    table = clickstream.get_fact_table(TableStore(spark, warehouse_dir))
    fact_df = table.replace(Warehouse(spark, raw_dir).fct_web_event)
    return fact_df.select(*clickstream.FACT_COLUMNS)


def web_event_incremental_merge(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    loads: Sequence[datetime | None] = (),
    lookback: timedelta = timedelta(0),
) -> DataFrame:
    """Merge events past the table's high-water mark into ``fct_web_event``, once per load.

    Each load reads the events that arrived before its cutoff, or all events if the cutoff is None.
    By default, a new table is bootstrapped from the monthly loads and an existing table gets a
    single merge. ``lookback`` extends the window to include late-arriving events.
    """
    stg = Warehouse(spark, raw_dir).stg
    table = clickstream.get_fact_table(TableStore(spark, warehouse_dir))
    transform_events = partial(clickstream.batch_rows, stg_sessions=stg.sessions)
    for cutoff in loads or (
        [None] if table.store.exists(table.name) else MONTHLY_LOAD_CUTOFFS
    ):
        events = clickstream.filter_loaded_before(stg.web_events, cutoff)
        clickstream.incremental_merge(table, events, transform_events, lookback)
    return table.read().select(*clickstream.FACT_COLUMNS)


def web_event_schema_sync(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    loads: Sequence[tuple[datetime | None, Sequence[str]]] = SLIM_LOADS,
) -> DataFrame:
    """Load ``slim_web_event`` incrementally, evolving its schema without a full refresh.

    Each load specifies a cutoff and the table's detail columns from that load onward. An existing
    table resumes at the first load that matches its schema.
    """

    def transform_events(detail_cols: Sequence[str], events: DataFrame) -> DataFrame:
        return web.deduplicate_events(events).select(
            *SLIM_KEY_COLUMNS, *detail_cols, *SLIM_TIME_COLUMNS
        )

    stg = Warehouse(spark, raw_dir).stg
    table = clickstream.get_fact_table(
        TableStore(spark, warehouse_dir), "slim_web_event"
    )
    existing_df = table.open()
    existing_cols = (
        set()
        if existing_df is None
        else set(existing_df.columns) - {*SLIM_KEY_COLUMNS, *SLIM_TIME_COLUMNS}
    )
    start_index = next(
        (
            i
            for i, (_, detail_cols) in enumerate(loads)
            if existing_cols and existing_cols == set(detail_cols)
        ),
        0,
    )
    for cutoff, detail_cols in loads[start_index:]:
        events = clickstream.filter_loaded_before(stg.web_events, cutoff)
        clickstream.incremental_merge(
            table, events, partial(transform_events, detail_cols)
        )
    return table.read()


def web_event_late_backfill(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill the events in ``fct_web_event`` that the incremental merge missed or left stale.

    Returns the backfilled rows. Runs the incremental merge first if the table does not exist.
    """
    store = TableStore(spark, warehouse_dir)
    table = clickstream.get_fact_table(store)
    if not store.exists(table.name):
        web_event_incremental_merge(spark, raw_dir, store.folder)
    backfilled_df = clickstream.backfill(table, Warehouse(spark, raw_dir).fct_web_event)
    return backfilled_df.select(
        "event_id", "problem", "stored_occurred_at", "occurred_at", "event_date"
    )


def web_event_stream_upsert(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Upsert the event stream into ``fct_web_event``. The result matches a full refresh."""
    fact_df = stream_web_events(
        RawTables(spark, raw_dir), TableStore(spark, warehouse_dir), pace
    )
    return fact_df.select(*clickstream.FACT_COLUMNS)


def order_feed_stream(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Stream the order feed into the staging table ``feed_orders``, quarantining invalid lines."""
    store = TableStore(spark, warehouse_dir)
    return order_feed.stream_ingest(RawTables(spark, raw_dir), store, pace).select(
        "order_id",
        "location_id",
        "customer_id",
        "subtotal",
        "tax_paid",
        "order_total",
        "ordered_at",
    )


def order_item_match_stream(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Update ``order_matches`` from the order feed, flagging incomplete or unreconciled orders."""
    store = TableStore(spark, warehouse_dir)
    return order_feed.stream_order_matches(RawTables(spark, raw_dir), store, pace)


def daily_store_sales_stream(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Update ``daily_store_sales`` from the order stream, handling retried and late orders."""
    store = TableStore(spark, warehouse_dir)
    return store_sales.stream_daily_sales(RawTables(spark, raw_dir), store, pace)
