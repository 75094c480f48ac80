"""Queries for the payment, profitability, returns and reconciliation report pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.aggregates import sum_dollars, true_fraction, sum_or_zero
from tillworks.functions.money import in_dollars
from tillworks.operators.ranking import top_k
from tillworks.operators.summaries import summarize_by_dimensions, value_counts


def build_payment_report(payments: DataFrame) -> DataFrame:
    """Summarize payment attempts, success rate, captured amount and chargebacks.

    Metrics are computed overall, by method, by status and by decline reason.
    """
    dimensions = {
        "method": "method_type",
        "status": "attempt_status",
        "decline_reason": F.when(F.col("is_declined"), F.col("decline_reason")),
    }
    measures = {
        "attempts": F.count("*"),
        "success_rate": true_fraction("is_successful"),
        "captured_amount_cents": sum_or_zero("captured_amount_cents"),
        "chargebacks": F.count_if("has_chargeback"),
    }
    return in_dollars(summarize_by_dimensions(payments, dimensions, measures))


def get_latest_profitability(monthly_profitability: DataFrame) -> DataFrame:
    """Return the latest month's net revenue, margin, fees and refunds.

    The result is empty if no row has a non-null month.
    """
    return top_k(
        monthly_profitability.dropna(subset="month"), [F.desc("month")], 1
    ).select(
        F.col("month").alias("latest_month"),
        F.col("net_revenue").alias("latest_net_revenue"),
        F.col("net_margin_pct").alias("latest_net_margin"),
        F.col("processing_fee").alias("latest_processing_fee"),
        F.col("refunded_amount").alias("latest_refunded_amount"),
    )


def compute_revenue_deductions(monthly_profitability: DataFrame) -> DataFrame:
    """Unpivot discounts, refunds and processing fees into one row per month and deduction."""
    deduction_cols = ["discount_amount", "refunded_amount", "processing_fee"]
    return monthly_profitability.unpivot("month", deduction_cols, "deduction", "amount")


def return_totals(returns: DataFrame) -> DataFrame:
    """Compute return count, refunded rate, total refund amount and average hours to refund."""
    return returns.agg(
        F.count("*").alias("returns"),
        true_fraction("is_refunded").alias("refunded_rate"),
        sum_dollars("refund_amount").alias("refund_amount"),
        F.avg("hours_to_refund").alias("avg_hours_to_refund"),
    )


def return_counts(returns: DataFrame) -> DataFrame:
    """Count returns by reason and by status."""
    return value_counts(returns, ["reason", "status"], "returns")


def get_unsellable_returns(returns: DataFrame) -> DataFrame:
    """Filter to returns containing items that cannot be resold."""
    return returns.filter("has_unsellable_items").select(
        "return_id",
        "reason",
        "status",
        "inspection_count",
        "resellable_count",
        "refund_amount",
    )


def compute_reconciliation_totals(reconciliation: DataFrame) -> DataFrame:
    """Compute payout totals, reconciled rate and the sum of absolute unreconciled discrepancies."""
    is_unreconciled = ~F.col("is_reconciled")
    return reconciliation.agg(
        F.count("*").alias("payouts"),
        F.count_if(is_unreconciled).alias("unreconciled_payouts"),
        true_fraction("is_reconciled").alias("reconciled_rate"),
        sum_dollars("payout_amount").alias("paid_out"),
        sum_dollars(F.abs("discrepancy_amount"), is_unreconciled).alias(
            "open_discrepancy"
        ),
    )


def get_unreconciled_payouts(reconciliation: DataFrame) -> DataFrame:
    """Return the payouts that failed reconciliation."""
    return reconciliation.filter(~F.col("is_reconciled")).drop("is_reconciled")
