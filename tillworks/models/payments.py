"""Payment, processing fee and bank payout models."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import ColumnOrName, classify, coalesce_false
from tillworks.functions.dates import (
    WEEK,
    truncate_to_day,
    elapsed_units,
    timestamp_ntz_lit,
)
from tillworks.functions.lists import list_size, list_sum_or_zero, mask_list_by_label
from tillworks.functions.money import (
    HALF_AWAY_FROM_ZERO,
    HALF_TO_EVEN,
    Rounding,
    apply_rate,
    in_dollars,
    with_dollars,
)
from tillworks.functions.text import surrogate_key
from tillworks.operators.joins import range_join, rollup_children, skew_safe_join
from tillworks.operators.summaries import attach_scalars, union_tagged
from tillworks.settings import FeeSchedule

PAYOUT_DELAY = timedelta(days=2)


def processing_fee(
    cents: ColumnOrName, fees: FeeSchedule, rounding: Rounding = HALF_AWAY_FROM_ZERO
) -> Column:
    """Compute the processing fee, in cents, for a captured amount."""
    return apply_rate(cents, fees.rate, rounding) + fees.fixed_cents


def fct_payment(stg_payment_attempts: DataFrame, fees: FeeSchedule) -> DataFrame:
    """Compute capture, refund and fee totals and dispute details for each payment attempt.

    ``latest_dispute_status`` is the lexicographic maximum, not the most recent status.
    """
    completed_refunds = mask_list_by_label(
        "refunds.amount_cents", "refunds.status", "completed"
    )
    capture_fees = F.transform(
        "captures.amount_cents", lambda cents: processing_fee(cents, fees)
    )
    payments = stg_payment_attempts.select(
        "payment_attempt_id",
        "checkout_id",
        "payment_method_id",
        "attempted_at",
        F.col("status").alias("attempt_status"),
        "decline_reason",
        F.col("amount_cents").alias("attempted_amount_cents"),
        list_sum_or_zero("captures.amount_cents").alias("captured_amount_cents"),
        list_sum_or_zero(completed_refunds).alias("refunded_amount_cents"),
        list_sum_or_zero(capture_fees).alias("processing_fee_cents"),
        list_size("disputes.status").alias("dispute_count"),
        F.array_max("disputes.status").alias("latest_dispute_status"),
        coalesce_false(F.array_contains("disputes.status", "chargeback")).alias(
            "has_chargeback"
        ),
    )
    net_amount = F.col("captured_amount_cents") - F.col("refunded_amount_cents")
    return payments.withColumn("net_amount_cents", net_amount)


def mart_payments(fct_payment: DataFrame, stg_payment_methods: DataFrame) -> DataFrame:
    """Add the payment method to each attempt. Errors count as neither successful nor declined."""
    methods = stg_payment_methods.groupBy("payment_method_id").agg(
        F.max("method_type").alias("method_type"),
        F.max("card_brand").alias("card_brand"),
    )
    status = F.col("attempt_status")
    return (
        skew_safe_join(fct_payment, methods, ["payment_method_id"])
        .withColumns(
            {"is_successful": status == "captured", "is_declined": status == "declined"}
        )
        .transform(with_dollars)
    )


def fct_payment_transaction(
    stg_authorizations: DataFrame, stg_captures: DataFrame, stg_refunds: DataFrame
) -> DataFrame:
    """Union authorizations, captures and completed refunds into a signed ledger.

    A payment appears as both an authorization and a capture, so filter by ``transaction_type``
    before summing to avoid double counting.
    """

    def to_ledger(
        df: DataFrame, key: str, cents: ColumnOrName, time: ColumnOrName
    ) -> DataFrame:
        return df.select(key, "payment_attempt_id", "checkout_id", cents, time).toDF(
            "source_id",
            "payment_attempt_id",
            "checkout_id",
            "amount_cents",
            "occurred_at",
        )

    refunds = stg_refunds.filter(F.col("status") == "completed")
    refunded_at = F.coalesce("refunded_at", "requested_at")
    entries_by_type = {
        "authorization": to_ledger(
            stg_authorizations, "authorization_id", "amount_cents", "authorized_at"
        ),
        "capture": to_ledger(stg_captures, "capture_id", "amount_cents", "captured_at"),
        "refund": to_ledger(refunds, "refund_id", -F.col("amount_cents"), refunded_at),
    }
    return union_tagged(entries_by_type, "transaction_type").select(
        surrogate_key("transaction_type", "source_id").alias("payment_transaction_id"),
        "source_id",
        "payment_attempt_id",
        "checkout_id",
        "transaction_type",
        "amount_cents",
        "occurred_at",
    )


def fct_transaction_fee(stg_captures: DataFrame, fees: FeeSchedule) -> DataFrame:
    """Compute the processing fee and net amount of each capture."""
    return stg_captures.select(
        "capture_id",
        "payment_attempt_id",
        "captured_at",
        "amount_cents",
        processing_fee("amount_cents", fees).alias("fee_cents"),
    ).withColumn("net_amount_cents", F.col("amount_cents") - F.col("fee_cents"))


def fct_payout_reconciliation(
    stg_payouts: DataFrame, fct_transaction_fee: DataFrame, tolerance_cents: int = 1
) -> DataFrame:
    """Reconcile each payout against the net amount captured during its period.

    ``capture_count`` matches the row count of a left join from payouts to captures, so a period
    with no captures reports 1, not 0.
    """
    payouts = stg_payouts.select(
        "payout_id",
        "status",
        "period_start",
        "period_end",
        F.col("amount_cents").alias("payout_amount_cents"),
    )
    captures = range_join(
        payouts, fct_transaction_fee, "period_start", "period_end", "captured_at"
    )
    totals = {
        "computed_net_amount_cents": F.sum("net_amount_cents"),
        "capture_count": F.count("*"),
    }
    discrepancy = F.col("payout_amount_cents") - F.col("computed_net_amount_cents")
    return rollup_children(payouts, captures, ["payout_id"], totals).withColumns(
        {
            "capture_count": F.greatest("capture_count", F.lit(1)),
            "discrepancy_amount_cents": discrepancy,
            "is_reconciled": F.abs(discrepancy) <= tolerance_cents,
        }
    )


def mart_reconciliation(fct_payout_reconciliation: DataFrame) -> DataFrame:
    """Return the payout reconciliation with amounts converted to dollars."""
    return in_dollars(fct_payout_reconciliation)


def payout_batches(
    stg_captures: DataFrame, fees: FeeSchedule, as_of: datetime
) -> DataFrame:
    """Aggregate captures into weekly payouts, dropping weeks without a positive net amount.

    Periods are anchored to the Monday of the first capture's week, at that capture's time of day.
    The provider rounds fees half to even, which is why reconciliation needs a tolerance.
    """
    captures = stg_captures.select("amount_cents", "captured_at").dropna()
    first_capture = F.min("captured_at")
    first_monday = first_capture - F.make_dt_interval(
        F.weekday(truncate_to_day(first_capture))
    )
    weeks_elapsed = elapsed_units("first_monday", "captured_at", WEEK)
    period_start = F.col("first_monday") + F.lit(WEEK) * weeks_elapsed
    period_end = period_start + F.lit(WEEK)
    return (
        attach_scalars(captures, captures.agg(first_monday.alias("first_monday")))
        .groupBy(period_start.alias("period_start"), period_end.alias("period_end"))
        .agg(
            F.count("*").alias("capture_count"),
            F.sum("amount_cents").alias("gross_cents"),
            F.sum(processing_fee("amount_cents", fees, HALF_TO_EVEN)).alias(
                "fee_cents"
            ),
        )
        .withColumn("amount_cents", F.col("gross_cents") - F.col("fee_cents"))
        .filter(F.col("amount_cents") > 0)
        .withColumn("payout_date", F.col("period_end") + F.lit(PAYOUT_DELAY))
        .withColumn(
            "status",
            classify(
                {"paid": F.col("payout_date") < timestamp_ntz_lit(as_of)}, "pending"
            ),
        )
    )
