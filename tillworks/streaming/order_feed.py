"""Streaming jobs for the order feed. Deduplication keeps the first line sent for each record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.aggregates import sum_or_zero
from tillworks.functions.columns import classify
from tillworks.functions.money import exceeds_dollars
from tillworks.operators.joins import bloom_semi_join
from tillworks.operators.ranking import deduplicate
from tillworks.plans.ingest import parse_feed
from tillworks.scratch import cached, materialize
from tillworks.sources.incremental import IncrementalTable, get_partition_values
from tillworks.sources.lines import (
    get_accepted_records,
    get_rejected_lines,
    drop_accepted_line_text,
)
from tillworks.sources.raw import RawTables
from tillworks.sources.store import TableLayout, TableStore
from tillworks.staging import Staging
from tillworks.streaming.runner import DEFAULT_STREAM_OPTIONS, StreamOptions, run_stream

STAGED_ORDERS_TABLE = "feed_orders"
REJECTED_LINES_TABLE = "feed_orders_rejects"
SEEN_RECORDS_TABLE = "feed_records"
ORDER_MATCHES_TABLE = "order_matches"

# Items have no date, so the matching tables are partitioned by arrival, with this many
# micro-batches per partition. Older partitions are rewritten only for late-arriving records.
BATCHES_PER_PARTITION = 32

_ARRIVAL_LAYOUT = TableLayout("arrival", gather=False)
_MICRO_BATCH_LAYOUT = TableLayout("micro_batch", gather=False)
_RECORD_KEY = ["target", "record_id"]
_BATCH_DEDUP_ORDER = ["line_id"]
_STORED_DEDUP_ORDER = ["line_id", "arrival"]


def stream_ingest(
    raw: RawTables, store: TableStore, options: StreamOptions = DEFAULT_STREAM_OPTIONS
) -> DataFrame:
    """Stage incoming orders into a date-partitioned table and quarantine invalid lines."""
    orders_table = IncrementalTable(
        store, STAGED_ORDERS_TABLE, TableLayout("ordered_at")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(drop_accepted_line_text(batch_df)) as lines:
            rejected_lines = get_rejected_lines(lines).withColumn(
                "micro_batch", F.lit(batch_id).cast("bigint")
            )
            store.replace_partitions(
                REJECTED_LINES_TABLE, rejected_lines, _MICRO_BATCH_LAYOUT
            )

            staged_orders = Staging.orders.stage(get_accepted_records(lines, "line_id"))
            deduped_orders = deduplicate(
                staged_orders, ["order_id"], _BATCH_DEDUP_ORDER
            )
            orders_table.upsert(deduped_orders, ["order_id"], prefer=_BATCH_DEDUP_ORDER)

    stream = parse_feed(raw.stream("raw_landing", options.files_per_batch), "orders")
    return run_stream(
        _reject_out_of_range_amounts(stream), process_batch, orders_table, options
    )


def stream_order_matches(
    raw: RawTables, store: TableStore, options: StreamOptions = DEFAULT_STREAM_OPTIONS
) -> DataFrame:
    """Incrementally match orders with their items, regardless of arrival order or delay.

    Each micro-batch probes the stored records once. A match is stored in the partition of its
    earliest record, so the same probe identifies the affected partitions of both tables.
    """
    seen_table = IncrementalTable(store, SEEN_RECORDS_TABLE, _ARRIVAL_LAYOUT)
    matches_table = IncrementalTable(store, ORDER_MATCHES_TABLE, _ARRIVAL_LAYOUT)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        arrival_partition = batch_id // BATCHES_PER_PARTITION
        records = _extract_valid_records(batch_df, Staging(raw.relisted()).products)
        records = records.withColumn("arrival", F.lit(arrival_partition).cast("bigint"))
        with store.working_folder() as temp_dir:
            incoming_records = materialize(records, f"{temp_dir}/incoming")
            related_records = _get_related_records(
                seen_table.open(), incoming_records, temp_dir
            )
            affected_partitions = {
                str(arrival_partition),
                *get_partition_values(related_records, "arrival"),
            }
            # Write the matches first: until the records are stored, a replay recomputes the same updates.
            updated_matches = _recompute_matches(
                incoming_records.unionByName(related_records)
            )
            matches_table.upsert(
                updated_matches,
                ["order_id"],
                delete_where=F.isnull("state"),
                within=affected_partitions,
            )
            seen_table.upsert(
                incoming_records,
                _RECORD_KEY,
                prefer=_STORED_DEDUP_ORDER,
                within=affected_partitions,
            )

    stream = _parse_feed_lines(raw.stream("raw_landing", options.files_per_batch))
    return run_stream(stream, process_batch, matches_table, options).drop("arrival")


def match_orders(records: DataFrame) -> DataFrame:
    """Reconcile each order's subtotal against the sum of its item prices."""
    is_order = F.col("target") == "orders"
    item_count = F.count_if(~is_order)
    items_cents = sum_or_zero("cents", ~is_order)
    subtotal = F.max(F.when(is_order, F.col("cents")))
    state = classify(
        {
            "without_order": ~F.bool_or(is_order),
            "without_items": item_count == 0,
            "matched": items_cents == subtotal,
        },
        default="mismatch",
    )
    return (
        records.dropna(subset="order_id")
        .groupBy("order_id")
        .agg(
            item_count.alias("item_count"),
            items_cents.alias("items_cents"),
            subtotal.alias("subtotal_cents"),
            state.alias("state"),
            F.min("arrival").alias("arrival"),
        )
    )


def _get_related_records(
    stored_records: DataFrame | None, incoming_records: DataFrame, temp_dir: str
) -> DataFrame:
    """Return stored duplicates of incoming records, plus all stored records of either's orders."""
    if stored_records is None:
        return incoming_records.limit(0)
    join_key = F.explode(
        F.array(F.concat_ws(" ", *_RECORD_KEY), F.concat(F.lit("of "), "order_id"))
    )
    matched_records = bloom_semi_join(
        stored_records.withColumn("key", join_key),
        incoming_records.withColumn("key", join_key),
        ["key"],
    )
    related_records = materialize(matched_records.drop("key"), f"{temp_dir}/related")
    # A second lookup is needed only when a record was resent with a different order ID.
    other_order_ids = (
        related_records.select("order_id")
        .dropna()
        .join(incoming_records, "order_id", "left_anti")
    )
    if other_order_ids.isEmpty():
        return related_records
    additional_records = materialize(
        bloom_semi_join(stored_records, other_order_ids, ["order_id"]),
        f"{temp_dir}/more",
    )
    return related_records.unionByName(additional_records)


def _recompute_matches(candidates: DataFrame) -> DataFrame:
    """Recompute the match for each order in ``candidates``. Orders with no records left get a null state."""
    affected_order_ids = candidates.select("order_id").dropna().distinct()
    deduped_records = deduplicate(candidates, _RECORD_KEY, _STORED_DEDUP_ORDER)
    return affected_order_ids.join(match_orders(deduped_records), "order_id", "left")


def _reject_out_of_range_amounts(lines: DataFrame) -> DataFrame:
    """Reject orders whose amounts overflow when converted to dollars, so they cannot fail the stream."""
    amount_columns = (
        f"record.{name}" for name in ("subtotal", "tax_paid", "order_total")
    )
    is_out_of_range = F.array_contains(
        F.array(*map(exceeds_dollars, amount_columns)), True
    )
    return lines.withColumn(
        "reason", F.coalesce("reason", F.when(is_out_of_range, "amount too large"))
    )


def _parse_feed_lines(landing: DataFrame) -> DataFrame:
    """Parse and union order and item lines, selecting only the columns needed for matching."""
    common_columns = ("line_id", "target", "reason", "record.id as record_id")
    orders = parse_feed(landing, "orders").selectExpr(
        *common_columns, "record.id as order_id", "record.subtotal"
    )
    items = parse_feed(landing, "items").selectExpr(
        *common_columns, "record.order_id", "record.sku as product_id"
    )
    return orders.unionByName(items, allowMissingColumns=True)


def _extract_valid_records(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return deduplicated valid records, with ``cents`` set to the order subtotal or item price."""
    prices = products.select("product_id", "product_price_cents")
    cents = F.coalesce("subtotal", "product_price_cents").alias("cents")
    deduped_records = deduplicate(
        lines.filter(F.isnull("reason")), _RECORD_KEY, _BATCH_DEDUP_ORDER
    )
    return deduped_records.join(prices, "product_id", "left").select(
        *_RECORD_KEY, "line_id", "order_id", cents
    )
