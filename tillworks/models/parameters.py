"""Business parameters that a deployment can load from source tables instead of settings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import coalesce_false
from tillworks.functions.dates import timestamp_ntz_lit
from tillworks.operators.joins import band_join
from tillworks.settings import FeeSchedule

FEE_PROVIDER = "platform"


def get_fee_schedule(
    stg_processing_fee_config: DataFrame, as_of: datetime
) -> FeeSchedule:
    """Return the provider's fee schedule, requiring exactly one distinct fee up to ``as_of``.

    The fee applies to every capture, so picking the latest of several would restate historical
    captures and break the reconciliation of past payouts.
    """
    is_future = coalesce_false(F.col("effective_from") > timestamp_ntz_lit(as_of))
    fee_rows = (
        stg_processing_fee_config.filter(
            (F.col("provider") == FEE_PROVIDER) & ~is_future
        )
        .select(F.col("percentage_fee").cast("decimal(9,6)"), "fixed_fee_cents")
        .dropna()
        .distinct()
        .take(2)
    )
    if len(fee_rows) != 1:
        raise ValueError(
            f"the provider {FEE_PROVIDER!r} needs exactly one fee up to {as_of}"
        )
    return FeeSchedule(*fee_rows[0])


def with_loyalty_tier(accounts: DataFrame, stg_loyalty_tiers: DataFrame) -> DataFrame:
    """Set ``tier`` to the highest tier each account qualifies for, defaulting to the lowest."""
    tiers = stg_loyalty_tiers.select("min_points_threshold", "tier_name").dropna()
    lowest_tier = tiers.select(F.min(F.struct(*tiers.columns)).tier_name).scalar()
    joined = band_join(accounts, tiers, "points_balance", "min_points_threshold")
    return joined.withColumn("tier", F.coalesce("tier_name", lowest_tier)).select(
        *accounts.columns
    )
