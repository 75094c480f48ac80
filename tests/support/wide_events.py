"""Web events with URLs long enough to dominate a job's shuffle size."""

from __future__ import annotations

import random
from datetime import datetime

URL_BYTES = 4_000


def make_wide_events(
    event_numbers: range, event_time: datetime, **fields
) -> list[dict]:
    # The URLs are synthetic, and random so that they do not compress.
    return [
        {
            "id": f"e{n}",
            "session_id": f"s{n % 50}",
            "page_url": random.Random(n).randbytes(URL_BYTES // 2).hex(),
            "occurred_at": event_time,
            "loaded_at": event_time,
            **fields,
        }
        for n in event_numbers
    ]
