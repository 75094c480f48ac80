"""Business parameters shared by multiple tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from decimal import Decimal


@dataclass(frozen=True)
class FeeSchedule:
    """The payment provider's processing fee per capture."""

    rate: Decimal = Decimal("0.029")
    fixed_cents: int = 30


@dataclass(frozen=True)
class Settings:
    """Configuration for a warehouse build.

    Attributes:
        as_of: Reference timestamp (UTC) for recency, expiry and freshness. No table reads the
            system clock, so builds are reproducible. The CLI passes today's date.
        fees: Processing fee schedule for payment captures.
        loyalty_tiers: Minimum balance for each loyalty tier.
        attribution_window: Maximum time between a marketing click and a checkout attributed to it.
        package: Package whose run and test records are included in the platform reports.
        food_type: Product type classified as food.
        drink_type: Product type classified as drink.
        listed_terms: Whether to read fees and loyalty tiers from their staging sources instead of
            these settings.
    """

    as_of: datetime = datetime(2025, 6, 16)
    fees: FeeSchedule = FeeSchedule()
    loyalty_tiers: Mapping[str, int] = field(
        default_factory=lambda: {
            "bronze": 0,
            "silver": 500,
            "gold": 2000,
            "platinum": 5000,
        }
    )
    attribution_window: timedelta = timedelta(days=7)
    package: str = "shop"
    food_type: str = "food"
    drink_type: str = "beverage"
    listed_terms: bool = False


DEFAULT_SETTINGS = Settings()
