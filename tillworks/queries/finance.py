"""Finance queries: payments, payouts, profitability, gift cards and loyalty points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.models import payments, stored_value
from tillworks.plans.build import publish
from tillworks.plans.gift_cards import expire_gift_cards
from tillworks.reports import finance as reports
from tillworks.settings import DEFAULT_SETTINGS, Settings
from tillworks.sources.store import TableStore
from tillworks.warehouse import Warehouse


def payment_facts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return each payment attempt with its method, captured and refunded amounts, and disputes."""
    return Warehouse(spark, raw_dir).payment_facts.select(
        "payment_attempt_id",
        "checkout_id",
        "attempt_status",
        "decline_reason",
        "method_type",
        "card_brand",
        "attempted_amount",
        "captured_amount",
        "refunded_amount",
        "net_amount",
        "dispute_count",
        "latest_dispute_status",
        "has_chargeback",
        "is_successful",
        "is_declined",
    )


def payment_ledger(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return a ledger of all authorizations, captures and completed refunds, with signed amounts."""
    return Warehouse(spark, raw_dir).payment_ledger


def payment_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Summarize success, amounts and chargebacks overall and by method, status and decline reason."""
    return reports.build_payment_report(Warehouse(spark, raw_dir).payment_facts)


def transaction_fees(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the processing fee and net amount of each capture."""
    return Warehouse(spark, raw_dir, settings).transaction_fees


def payout_batches(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group captures into weekly payouts, net of processing fees."""
    warehouse = Warehouse(spark, raw_dir, settings)
    return payments.payout_batches(
        warehouse.stg.captures, warehouse.fees, settings.as_of
    )


def payout_reconciliation(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Reconcile each bank payout with its period's net captures. Also writes ``transaction_fees``."""
    warehouse = Warehouse(spark, raw_dir, settings)
    publish(warehouse, TableStore(spark, warehouse_dir), "transaction_fees")
    return warehouse.payout_reconciliation


def reconciliation_report(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize all payouts in one row: amount paid, reconciliation rate and open discrepancies."""
    return reports.compute_reconciliation_totals(
        Warehouse(spark, raw_dir, settings).payout_reconciliation
    )


def payout_exceptions(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return payouts that differ from their captures by more than one cent."""
    return reports.get_unreconciled_payouts(
        Warehouse(spark, raw_dir, settings).payout_reconciliation
    )


def monthly_profitability(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the monthly web revenue breakdown from subtotal to net revenue, with net margin."""
    return Warehouse(spark, raw_dir, settings).monthly_profitability


def profitability_report(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return net web revenue, margin, fees and refunds for the latest month."""
    return reports.get_latest_profitability(
        Warehouse(spark, raw_dir, settings).monthly_profitability
    )


def revenue_deductions(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return discounts, refunds and processing fees by month."""
    return reports.compute_revenue_deductions(
        Warehouse(spark, raw_dir, settings).monthly_profitability
    )


def gift_card_balances(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Aggregate each gift card's ledger and reconcile it with the stored balance."""
    return Warehouse(spark, raw_dir).gift_card_balances.select(
        "gift_card_id",
        "current_balance_cents",
        "issued_cents",
        "redeemed_cents",
        "credited_cents",
        "expired_cents",
        "redemption_count",
        "is_balanced",
    )


def gift_card_expiry(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write off the remaining balance of expired gift cards and return every card's status.

    Appends to ``gift_card_expire_entries`` and overwrites ``gift_card_status``.
    """
    stg = Warehouse(spark, raw_dir).stg
    store = TableStore(spark, warehouse_dir)
    return expire_gift_cards(
        stg.gift_cards, stg.gift_card_transactions, store, settings.as_of
    )


def loyalty_balances(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return each loyalty account's tier and ledger totals, reconciled with the stored balance."""
    return Warehouse(spark, raw_dir).loyalty_balances.drop("status", "enrolled_at")


def loyalty_accrual(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute the loyalty points accrued from enrollment and completed checkouts."""
    warehouse = Warehouse(spark, raw_dir)
    return stored_value.loyalty_accrual(
        warehouse.stg.loyalty_accounts, warehouse.checkout_facts
    )
