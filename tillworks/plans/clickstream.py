"""Incremental loading of the clickstream fact table, which is too large to rebuild on every run."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import classify
from tillworks.functions.dates import timestamp_ntz_lit
from tillworks.functions.digests import compute_digest
from tillworks.models import web
from tillworks.operators.joins import (
    is_broadcastable,
    key_hash,
    bloom_prefilter,
    split_by_bloom_filter,
)
from tillworks.scratch import intermediates
from tillworks.sources.incremental import IncrementalTable
from tillworks.sources.store import TableStore
from tillworks.tables import CLICKSTREAM_TABLE

FACT_TABLE = CLICKSTREAM_TABLE.name
REPAIRS_TABLE = "web_event_repairs"
EVENT_KEY = CLICKSTREAM_TABLE.key

# Columns used by consumers. The table also stores the tie-breaker columns for deduplicating events.
FACT_COLUMNS = (
    "event_id",
    "session_id",
    "customer_id",
    "product_id",
    "event_type",
    "page_url",
    "search_query",
    "occurred_at",
    "event_date",
    "is_authenticated",
)


def get_fact_table(store: TableStore, name: str = FACT_TABLE) -> IncrementalTable:
    """Return the fact table, partitioned by event date and clustered by event type."""
    return IncrementalTable(store, name, CLICKSTREAM_TABLE.layout)


def filter_loaded_before(
    stg_web_events: DataFrame, cutoff: datetime | None
) -> DataFrame:
    """Return the events loaded before ``cutoff``, or all events if it is None."""
    if cutoff is None:
        return stg_web_events
    return stg_web_events.filter(F.col("loaded_at") < timestamp_ntz_lit(cutoff))


def get_high_water_mark(table: IncrementalTable) -> datetime | None:
    """Return the latest stored event time, read from the most recent non-empty partition."""
    stored = table.open()
    for partition in [] if stored is None else reversed(table.partitions()):
        if (
            high_water_mark := stored.filter(table.is_in([partition]))
            .agg(F.max("occurred_at"))
            .first()[0]
        ):
            return high_water_mark
    return None


def filter_after_high_water_mark(
    events: DataFrame, high_water_mark: datetime | None, lookback: timedelta
) -> DataFrame:
    """Return events strictly after ``high_water_mark - lookback``. The scan skips older row groups."""
    return (
        events
        if high_water_mark is None
        else events.filter(
            F.col("occurred_at") > timestamp_ntz_lit(high_water_mark - lookback)
        )
    )


def batch_rows(events: DataFrame, stg_sessions: DataFrame) -> DataFrame:
    """Build fact rows for a batch of events, avoiding a shuffle of unreferenced sessions."""
    if not is_broadcastable(stg_sessions):
        stg_sessions = bloom_prefilter(stg_sessions, events, ["session_id"])
    return web.fct_web_event(events, stg_sessions)


def incremental_merge(
    table: IncrementalTable,
    events: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    lookback: timedelta = timedelta(0),
) -> None:
    """Upsert the events that occurred after the table's high-water mark minus ``lookback``.

    Late-arriving events outside the lookback window are skipped; use ``backfill`` to load them.
    ``transform`` must return one row per event, and its output defines the table's schema.
    """
    table.upsert(
        transform(
            filter_after_high_water_mark(events, get_high_water_mark(table), lookback)
        ),
        ["event_id"],
    )


def find_repairs(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Return the expected rows that are absent from ``stored`` (``missing``) or differ (``stale``)."""
    fact_values = F.struct(*FACT_COLUMNS[1:])
    joined = expected.join(
        stored.select("event_id", fact_values.alias("stored")), "event_id", "left"
    )
    return joined.filter(~fact_values.eqNullSafe(F.col("stored"))).select(
        *expected.columns,
        classify({"missing": F.isnull("stored")}, default="stale").alias("problem"),
        F.col("stored.occurred_at").alias("stored_occurred_at"),
    )


def backfill(table: IncrementalTable, expected: DataFrame) -> DataFrame:
    """Upsert missing and stale ``expected`` rows, rewriting only the affected date partitions.

    All rows are compared by digest, and only those that differ are shuffled in full.
    """
    stored = table.open()
    with intermediates(table.store.spark) as save:
        changed_keys = save(_find_changed_keys(stored, expected))
        stored_subset, expected_subset = (
            split_by_bloom_filter(df, changed_keys, EVENT_KEY)[0]
            for df in (stored, expected)
        )
        repairs = table.store.replace(
            REPAIRS_TABLE, find_repairs(stored_subset, expected_subset)
        )
    table.upsert(repairs.select(*expected.columns), EVENT_KEY)
    return repairs


def _find_changed_keys(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Return the ``key_hash`` of each expected row that is missing or stale in ``stored``."""
    digest = F.struct(*compute_digest(*FACT_COLUMNS))
    stored_digests = stored.select(key_hash(EVENT_KEY), digest.alias("held"))
    expected_digests = expected.select(key_hash(EVENT_KEY), digest.alias("wanted"))
    return (
        expected_digests.join(stored_digests, "key_hash", "left")
        .filter("not wanted <=> held")
        .select("key_hash")
    )
