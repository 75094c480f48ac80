"""Source freshness: how recently each monitored source was loaded."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import SECOND, elapsed_units, timestamp_ntz_lit
from tillworks.operators.summaries import union_tagged
from tillworks.sources.raw import RawTables


def get_monitored_sources(raw: RawTables) -> dict[str, tuple[DataFrame, str]]:
    """Return each monitored source's raw DataFrame and the timestamp column that tracks its loads."""
    extracts_df = raw.table("raw_extracts")
    kind = F.col("kind")
    return {
        "orders": (raw.table("raw_orders"), "ordered_at"),
        "sessions": (raw.table("raw_sessions"), "started_at"),
        "web_events": (raw.table("raw_web_events"), "occurred_at"),
        "checkouts": (raw.table("raw_checkouts"), "started_at"),
        "customer_accounts": (extracts_df.filter(kind == "account"), "updated_at"),
        "inventory_levels": (extracts_df.filter(kind == "stock_level"), "updated_at"),
        "carts": (raw.records("cart"), "updated_at"),
        "fulfillment_orders": (raw.records("fulfillment"), "created_at"),
        "stores": (raw.lookups("store"), "opened_at"),
    }


def source_freshness(
    sources: Mapping[str, tuple[DataFrame, str]], as_of: datetime
) -> DataFrame:
    """Return each source's latest timestamp and its age at ``as_of``. Both are null if it has none."""
    latest_by_source = {
        name: df.agg(F.max(column).alias("newest_at"))
        for name, (df, column) in sources.items()
    }
    age_seconds = elapsed_units("newest_at", timestamp_ntz_lit(as_of), SECOND)
    return union_tagged(latest_by_source, "source_name").withColumn(
        "age_seconds", age_seconds
    )
