"""Gift card and loyalty point balances, reconciled against their signed ledgers."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.aggregates import sum_or_zero
from tillworks.functions.columns import ColumnOrName, as_column, classify, coalesce_zero
from tillworks.functions.dates import timestamp_ntz_lit
from tillworks.functions.text import surrogate_key
from tillworks.operators.joins import rollup_children
from tillworks.operators.summaries import union_tagged

ENROLMENT_POINTS = 100
CENTS_PER_POINT = 100


def fct_gift_card(stg_gift_cards: DataFrame, ledger: DataFrame) -> DataFrame:
    """Total each card's ledger by transaction type and reconcile it with the stored balance."""
    ledger_aggs = {
        "issued_cents": sum_or_zero("amount_cents", _is_transaction_type("issue")),
        "redeemed_cents": -sum_or_zero("amount_cents", _is_transaction_type("redeem")),
        "credited_cents": sum_or_zero(
            "amount_cents", _is_transaction_type("refund_credit")
        ),
        "expired_cents": -sum_or_zero("amount_cents", _is_transaction_type("expire")),
        "redemption_count": F.count_if(_is_transaction_type("redeem")),
    }
    inflows = F.col("issued_cents") + F.col("credited_cents")
    outflows = F.col("redeemed_cents") + F.col("expired_cents")
    cards = rollup_children(stg_gift_cards, ledger, ["gift_card_id"], ledger_aggs)
    return cards.withColumn(
        "is_balanced", F.col("current_balance_cents") == inflows - outflows
    )


def gift_card_status(
    stg_gift_cards: DataFrame, ledger: DataFrame, as_of: datetime
) -> DataFrame:
    """Derive each card's status from its ledger, with a write-off for any expired balance."""
    ledger_aggs = {
        "ledger_cents": F.sum("amount_cents"),
        "expiries": F.count_if(_is_transaction_type("expire")),
    }
    ledger_balance = F.col("ledger_cents")
    needs_write_off = (F.col("expires_at") < timestamp_ntz_lit(as_of)) & (
        ledger_balance > 0
    )
    write_off = F.when(needs_write_off, -ledger_balance)
    has_expired = needs_write_off | (F.col("expiries") > 0)
    status = classify(
        {"expired": has_expired, "redeemed": ledger_balance == 0}, default="active"
    )
    return rollup_children(
        stg_gift_cards, ledger, ["gift_card_id"], ledger_aggs
    ).select(
        "gift_card_id",
        ledger_balance,
        write_off.alias("expire_entry_cents"),
        F.when(needs_write_off, F.col("expires_at")).alias("expire_entry_at"),
        (ledger_balance + coalesce_zero(write_off)).alias("balance_cents"),
        status.alias("status"),
    )


def build_expiry_entries(gift_card_status: DataFrame) -> DataFrame:
    """Build the ledger entries that write off the remaining balance of expired cards."""
    entry_id = surrogate_key(F.lit("expire"), "gift_card_id", "ledger_cents")
    return gift_card_status.dropna(subset="expire_entry_cents").select(
        entry_id.alias("gift_card_transaction_id"),
        "gift_card_id",
        F.lit("expire").alias("transaction_type"),
        F.col("expire_entry_cents").alias("amount_cents"),
        F.col("expire_entry_at").alias("occurred_at"),
    )


def loyalty_tier(points: ColumnOrName, tiers: Mapping[str, int]) -> Column:
    """Return the highest tier that a points balance qualifies for, defaulting to the lowest."""
    *higher, lowest = sorted(tiers, key=tiers.get, reverse=True)
    if not higher:
        return F.lit(lowest)
    return classify(
        {name: as_column(points) >= tiers[name] for name in higher}, default=lowest
    )


def fct_loyalty_account(
    stg_loyalty_accounts: DataFrame, ledger: DataFrame, tiers: Mapping[str, int]
) -> DataFrame:
    """Total each account's lifetime points, reconcile its stored balance and assign its tier."""
    ledger_aggs = {
        "earn_count": F.count_if(_is_transaction_type("earn")),
        "redemption_count": F.count_if(_is_transaction_type("redeem")),
        "lifetime_points_earned": sum_or_zero("points", _is_transaction_type("earn")),
        "lifetime_points_redeemed": -sum_or_zero(
            "points", _is_transaction_type("redeem")
        ),
        "lifetime_points_expired": -sum_or_zero(
            "points", _is_transaction_type("expire")
        ),
    }
    outflows = F.col("lifetime_points_redeemed") + F.col("lifetime_points_expired")
    accounts = rollup_children(
        stg_loyalty_accounts, ledger, ["loyalty_account_id"], ledger_aggs
    )
    return accounts.withColumns(
        {
            "is_balanced": F.col("points_balance")
            == F.col("lifetime_points_earned") - outflows,
            "tier": loyalty_tier("points_balance", tiers),
        }
    )


def loyalty_accrual(
    stg_loyalty_accounts: DataFrame, fct_checkout: DataFrame
) -> DataFrame:
    """Compute points earned: an enrolment bonus, plus one per whole dollar of item subtotal.

    Every completed checkout earns at least one point on each of the customer's accounts.
    """
    enrolments = stg_loyalty_accounts.select(
        "loyalty_account_id",
        F.lit(ENROLMENT_POINTS).alias("points"),
        F.col("enrolled_at").alias("occurred_at"),
    )
    points = F.greatest(F.expr(f"items_subtotal_cents div {CENTS_PER_POINT}"), F.lit(1))
    purchases = (
        fct_checkout.filter("is_completed")
        .select(
            "customer_id",
            "checkout_id",
            points.alias("points"),
            F.col("started_at").alias("occurred_at"),
        )
        .join(
            stg_loyalty_accounts.select("customer_id", "loyalty_account_id"),
            "customer_id",
        )
    )
    return union_tagged(
        {"enrolment": enrolments, "checkout": purchases}, "reason"
    ).select("loyalty_account_id", "reason", "checkout_id", "points", "occurred_at")


def _is_transaction_type(transaction_type: str) -> Column:
    return F.col("transaction_type") == transaction_type
