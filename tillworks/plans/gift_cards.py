"""Batch job that writes off expired gift cards."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tillworks.models import stored_value
from tillworks.sources.store import TableStore

EXPIRY_ENTRIES_TABLE = "gift_card_expire_entries"
CARD_STATUS_TABLE = "gift_card_status"


def expire_gift_cards(
    cards: DataFrame, ledger: DataFrame, store: TableStore, as_of: datetime
) -> DataFrame:
    """Append one expiry entry for each card due to expire, and return the status of all cards.

    The job is idempotent: entries from earlier runs are included in the ledger, so a rerun adds none.
    """
    if store.exists(EXPIRY_ENTRIES_TABLE):
        ledger = ledger.unionByName(
            store.read(EXPIRY_ENTRIES_TABLE), allowMissingColumns=True
        )
    status = store.replace(
        CARD_STATUS_TABLE, stored_value.gift_card_status(cards, ledger, as_of)
    )
    store.append(EXPIRY_ENTRIES_TABLE, stored_value.build_expiry_entries(status))
    return status
