"""Ingest CSV seeds, the order feed and the web shop's hourly batches into raw tables.

Loads are idempotent: each delivery is identified by a content fingerprint and appended at most once
per table, so a partially failed load can safely be rerun.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.aggregates import sum_or_zero
from tillworks.functions.columns import classify
from tillworks.functions.dates import truncate_to_hour
from tillworks.models.web import summarize_checkout_payments
from tillworks.operators.joins import skew_safe_join
from tillworks.operators.summaries import count_rows, summarize, union_all
from tillworks.plans.retry import with_retries
from tillworks.scratch import materialize
from tillworks.sources.csv_lines import parse_csv_lines
from tillworks.sources.json_lines import parse_json_lines
from tillworks.sources.lines import (
    get_accepted_records,
    get_rejected_lines,
    drop_accepted_line_text,
)
from tillworks.sources.raw import RawTables
from tillworks.sources.schemas import RAW_SCHEMAS
from tillworks.sources.store import TableStore
from tillworks.staging import Staging

log = logging.getLogger(__name__)

FEED_QUARANTINE_TABLE = "order_feed_set_aside"
FEED_REPORT_TABLE = "order_feed_report"
HELD_REASON = "an item of its batch was rejected"
FUNNEL_COUNTS = (
    "sessions",
    "web_events",
    "carts",
    "checkouts",
    "payment_attempts",
    "paid_checkouts",
)


class AppendError(RuntimeError):
    """Raised when rows cannot be appended to a raw table."""

    def __init__(self, table: str, appended: list[str]) -> None:
        super().__init__(
            f"could not append to {table}; appended: {', '.join(appended) or 'none'}"
        )
        self.table = table


def load_csv(lines: DataFrame, table: str, store: TableStore) -> DataFrame:
    """Overwrite a raw table with the valid CSV lines, and ``<table>_rejects`` with the invalid ones."""
    parsed = _materialize_parsed(parse_csv_lines(lines, RAW_SCHEMAS[table]))
    store.replace(f"{table}_rejects", get_rejected_lines(parsed))
    return store.replace(table, get_accepted_records(parsed))


def append_json(lines: DataFrame, table: str, store: TableStore) -> DataFrame:
    """Append the valid JSON lines to a raw table and the invalid ones to ``<table>_rejects``.

    Returns the rejected lines.
    """
    parsed = _materialize_parsed(parse_json_lines(lines, RAW_SCHEMAS[table]))
    batches = {
        table: get_accepted_records(parsed),
        f"{table}_rejects": get_rejected_lines(parsed),
    }
    append_in_order(store, batches, compute_fingerprint(lines))
    return get_rejected_lines(parsed)


def compute_fingerprint(*dfs: DataFrame) -> str:
    """Return a content-based delivery ID that is independent of row order and file layout."""
    row_hashes = union_all(
        df.select(F.xxhash64(F.lit(index), *df.columns).alias("hash"))
        for index, df in enumerate(dfs)
    )
    count, checksum = row_hashes.agg(
        F.count("*"), sum_or_zero(F.col("hash").cast("decimal(38,0)"))
    ).first()
    return f"{count}-{int(checksum) % 2**64:016x}"


def append_in_order(
    store: TableStore, batches: Mapping[str, DataFrame], delivery_id: str
) -> None:
    """Append to tables sequentially, with up to three attempts each. Stop at the first that fails."""
    appended: list[str] = []
    for table, df in batches.items():
        try:
            with_retries(
                f"Appending to {table}",
                partial(store.append_once, table, df, delivery_id),
            )
        except Exception as error:
            append_error = AppendError(table, appended)
            log.error("Load failed: %s", append_error)
            raise append_error from error
        appended.append(table)
    log.info("Load succeeded: appended to %s", ", ".join(appended))


def parse_feed(landing: DataFrame, target: str) -> DataFrame:
    """Parse the order feed's ``orders`` or ``items`` lines using the target table's schema."""
    return parse_json_lines(
        landing.filter(F.col("target") == target), RAW_SCHEMAS[f"raw_{target}"]
    )


def append_order_feed(landing: DataFrame, store: TableStore) -> DataFrame:
    """Append the feed's valid items and then its orders, and return the outcome of every line.

    Readers must never see an order without its items. A rejected item line cannot be traced to
    its order, so all orders in its batch are quarantined.
    """
    items = _materialize_parsed(parse_feed(landing, "items"))
    batches_with_rejects = (
        items.filter(F.isnotnull("reason")).select("batch_id").distinct()
    )
    held_batches = batches_with_rejects.withColumn("hold", F.lit(HELD_REASON))
    orders = _materialize_parsed(
        skew_safe_join(parse_feed(landing, "orders"), held_batches, ["batch_id"])
        .withColumn("reason", F.coalesce("reason", "hold"))
        .drop("hold")
    )
    accepted_by_table = {
        "raw_items": get_accepted_records(items),
        "raw_orders": get_accepted_records(orders),
    }
    delivery_id = compute_fingerprint(
        landing.filter(F.col("target").isin("items", "orders"))
    )
    append_in_order(store, accepted_by_table, delivery_id)

    outcomes = union_all(_with_outcome(lines) for lines in (items, orders))
    store.append_once(
        FEED_QUARANTINE_TABLE, outcomes.filter(F.isnotnull("reason")), delivery_id
    )
    report = count_rows(accepted_by_table, "table_name", "rows_appended")
    store.append_once(
        FEED_REPORT_TABLE, report.withColumn("appended_at", F.now()), delivery_id
    )
    return outcomes.drop("line", "reason")


def append_funnel(raw: RawTables, store: TableStore) -> None:
    """Append the web shop's rows in funnel order, so parent rows are written before their children."""
    carts = (
        raw.table("raw_records")
        .filter(F.col("kind") == "cart")
        .select("id", "kind", "cart")
    )
    batches = {
        "raw_sessions": raw.table("raw_sessions"),
        "raw_web_events": raw.table("raw_web_events"),
        "raw_records": carts,
        "raw_checkouts": raw.table("raw_checkouts"),
        "raw_payment_attempts": raw.table("raw_payment_attempts"),
    }
    append_in_order(store, batches, compute_fingerprint(*batches.values()))


def funnel_batch_report(stg: Staging) -> DataFrame:
    """Report funnel row counts and conversion rate by session start hour.

    Counts are rolled up from payment attempts to sessions, so only one row per parent is ever
    joined. Orphaned rows are reported under a null ``batch_hour``.
    """
    checkouts = _with_unit_count(stg.checkouts, "checkouts", "checkout_id", "cart_id")
    paid_count = F.when(F.col("is_paid"), F.col("checkouts"))
    by_checkout = checkouts.join(
        summarize_checkout_payments(stg.payment_attempts), "checkout_id", "full"
    )
    by_cart = _sum_counts_by_parent(
        by_checkout.withColumn("paid_checkouts", paid_count), "cart_id"
    )

    carts = _with_unit_count(stg.carts, "carts", "cart_id", "session_id").join(
        by_cart, "cart_id", "full"
    )
    events = _with_unit_count(stg.web_events, "web_events", "session_id")
    by_session = _sum_counts_by_parent(union_all([carts, events]), "session_id")

    batch_hour = truncate_to_hour("started_at").alias("batch_hour")
    sessions = _with_unit_count(stg.sessions, "sessions", "session_id", batch_hour)
    by_hour = _sum_counts_by_parent(
        sessions.join(by_session, "session_id", "full"), "batch_hour"
    )
    conversion_pct = F.try_divide(F.col("paid_checkouts") * 100, "checkouts")
    return by_hour.withColumn("conversion_pct", conversion_pct)


def _with_unit_count(
    df: DataFrame, count_col: str, *columns: Column | str
) -> DataFrame:
    return df.select(*columns, F.lit(1).alias(count_col))


def _sum_counts_by_parent(df: DataFrame, parent_key: str) -> DataFrame:
    count_cols = [name for name in FUNNEL_COUNTS if name in df.columns]
    return summarize(df, [parent_key], {name: sum_or_zero(name) for name in count_cols})


def _materialize_parsed(parsed: DataFrame) -> DataFrame:
    """Materialize parsed lines so that subsequent writes do not parse them again."""
    return materialize(drop_accepted_line_text(parsed))


def _with_outcome(parsed: DataFrame) -> DataFrame:
    reason = F.col("reason")
    outcome = classify(
        {"appended": reason.isNull(), "held": reason == HELD_REASON}, "rejected"
    )
    return parsed.select(
        "line_id",
        "batch_id",
        "target",
        outcome.alias("outcome"),
        F.when(outcome != "rejected", F.col("record.id")).alias("record_id"),
        "line",
        "reason",
    )
