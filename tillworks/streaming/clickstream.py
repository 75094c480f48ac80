"""Streaming upserts into the clickstream fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillworks.models import web
from tillworks.plans.clickstream import get_fact_table
from tillworks.sources.raw import RawTables
from tillworks.sources.store import TableStore
from tillworks.staging import Staging
from tillworks.streaming.runner import DEFAULT_STREAM_OPTIONS, StreamOptions, run_stream


def stream_web_events(
    raw: RawTables, store: TableStore, options: StreamOptions = DEFAULT_STREAM_OPTIONS
) -> DataFrame:
    """Upsert incoming events. A duplicate replaces the stored row only if it takes precedence."""
    fact_table = get_fact_table(store)

    def process_batch(events: DataFrame, _: int) -> None:
        sessions = Staging(raw.relisted()).sessions
        fact_table.upsert(
            web.fct_web_event(events, sessions), ["event_id"], web.event_dedup_order()
        )

    stream = Staging.web_events.stage(
        raw.stream("raw_web_events", options.files_per_batch)
    )
    return run_stream(stream, process_batch, fact_table, options)
