"""Retry logic for transient failures, such as a storage outage."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from time import sleep
from typing import TypeVar

log = logging.getLogger(__name__)

# Seconds to wait before the second and third attempts.
RETRY_DELAYS = (5, 10)

Result = TypeVar("Result")


def with_retries(
    description: str,
    action: Callable[[], Result],
    delays: Sequence[float] = RETRY_DELAYS,
) -> Result:
    """Run an action, retrying after each delay if it raises. The final attempt's error propagates."""
    for delay in delays:
        try:
            return action()
        except Exception:
            log.warning(
                "%s broke off; trying again in %s s", description, delay, exc_info=True
            )
            sleep(delay)
    return action()
