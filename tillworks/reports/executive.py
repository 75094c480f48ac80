"""Queries for the executive report pages, which combine metrics from every business area.

Each area is aggregated to a single row independently, and the rows are then combined column-wise.
"""

from __future__ import annotations

import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.aggregates import true_fraction
from tillworks.functions.columns import classify
from tillworks.operators.summaries import combine_summaries
from tillworks.reports import (
    commerce,
    customers,
    finance,
    marketing,
    observability,
    products,
)
from tillworks.reports.operations import on_time_rate

ALERT_COLUMNS = (
    "failing_tests",
    "low_stock_positions",
    "unreconciled_payouts",
    "urgent_open_tickets",
)

# Business area -> (measure column, comparison operator, Strong threshold, Watch threshold).
HEALTH_THRESHOLDS = {
    "sales": ("revenue_change_pct", operator.ge, 0, -0.05),
    "customers": ("customer_count_change_pct", operator.ge, 0, -0.05),
    "products": ("complete_listing_rate", operator.ge, 0.9, 0.75),
    "inventory": ("low_stock_count", operator.le, 0, 3),
    "payments": ("payment_success_rate", operator.ge, 0.95, 0.9),
    "fulfillment": ("on_time_delivery_rate", operator.ge, 0.9, 0.75),
    "marketing": ("avg_active_roas", operator.ge, 1, 0.5),
    "returns": ("refund_rate", operator.lt, 0.05, 0.1),
}

# Signal -> (section, measure column, comparison operator, trigger threshold).
SIGNAL_RULES = {
    "revenue_up": ("opportunity", "revenue_change_pct", operator.ge, 0.05),
    "high_roas": ("opportunity", "avg_active_roas", operator.ge, 1.5),
    "high_refund_rate": ("risk", "refund_rate", operator.ge, 0.05),
    **{alert: ("risk", alert, operator.gt, 0) for alert in ALERT_COLUMNS},
    "orders_up": ("trend", "order_count_change_pct", operator.ge, 0),
    "orders_down": ("trend", "order_count_change_pct", operator.lt, 0),
    "customers_up": ("trend", "customer_count_change_pct", operator.ge, 0),
    "customers_down": ("trend", "customer_count_change_pct", operator.lt, 0),
    "on_time_delivery": ("trend", "on_time_delivery_rate", operator.ge, 0),
}

DASHBOARD_METRICS = (
    "promotions",
    "redemptions",
    "discount_given",
    "promotion_revenue",
    "acquired_customers",
    "channel_lifetime_value",
    "campaigns",
    "campaign_budget",
    "campaign_revenue",
    "latest_net_revenue",
    "latest_net_margin",
    "paid_out",
    "reconciled_rate",
    "open_discrepancy",
    "test_pass_rate",
    "run_success_rate",
    "failed_runs",
    "avg_run_seconds",
)


def build_alert_summary(
    latest_results: DataFrame,
    positions: DataFrame,
    reconciliation: DataFrame,
    tickets: DataFrame,
) -> DataFrame:
    """Count failing tests, low stock, unreconciled payouts and urgent open tickets in one row."""
    is_urgent_open = F.col("priority").isin("high", "urgent") & ~F.col("is_resolved")
    return combine_summaries(
        observability.build_quality_summary(latest_results),
        positions.agg(
            F.count_if("is_below_reorder_point").alias("low_stock_positions")
        ),
        finance.compute_reconciliation_totals(reconciliation),
        tickets.agg(F.count_if(is_urgent_open).alias("urgent_open_tickets")),
    ).select(*ALERT_COLUMNS)


def business_health(
    kpis: DataFrame,
    catalogue_health: DataFrame,
    payments: DataFrame,
    campaigns: DataFrame,
) -> DataFrame:
    """Grade each business area as Strong, Watch or Attention. Null measures get Attention."""
    is_captured = F.col("attempt_status") == "captured"
    figures = _join_to_kpis(
        kpis,
        products.catalogue_coverage(catalogue_health),
        payments.agg(true_fraction(is_captured).alias("payment_success_rate")),
        marketing.compute_campaign_totals(campaigns).fillna({"avg_active_roas": 0.0}),
    )
    return health_grades(figures)


def health_grades(figures: DataFrame) -> DataFrame:
    """Return ``area``, ``measure`` and ``status`` for each entry in ``HEALTH_THRESHOLDS``."""
    grades = []
    for area, (
        measure_name,
        compare,
        strong_threshold,
        watch_threshold,
    ) in HEALTH_THRESHOLDS.items():
        measure = F.col(measure_name).cast("double")
        rules = {
            "Strong": compare(measure, strong_threshold),
            "Watch": compare(measure, watch_threshold),
        }
        grades.append(
            _row(area=F.lit(area), measure=measure, status=classify(rules, "Attention"))
        )
    return figures.select(F.inline(F.array(*grades)))


def executive_signals(
    kpis: DataFrame, campaigns: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Return the triggered opportunity, risk and trend signals. Null measures never trigger."""
    return fired_signals(
        _join_to_kpis(kpis, marketing.compute_campaign_totals(campaigns), alerts)
    )


def fired_signals(figures: DataFrame) -> DataFrame:
    """Return ``section``, ``signal`` and ``measure`` for each triggered ``SIGNAL_RULES`` entry."""
    candidates = []
    for signal, (section, measure_name, compare, threshold) in SIGNAL_RULES.items():
        measure = F.col(measure_name).cast("double")
        labels = {"section": F.lit(section), "signal": F.lit(signal)}
        candidates.append(
            _row(**labels, measure=measure, fires=compare(measure, threshold))
        )
    return figures.select(F.inline(F.array(*candidates))).filter("fires").drop("fires")


def build_executive_overview(
    fulfillments: DataFrame, shipments: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Build a single-row summary of operations and marketing metrics."""
    avg_hours_to_ship = F.avg(F.when(F.col("is_shipped"), F.col("hours_to_ship")))
    return combine_summaries(
        fulfillments.agg(
            true_fraction("is_shipped").alias("shipped_rate"),
            avg_hours_to_ship.alias("avg_hours_to_ship"),
        ),
        shipments.agg(on_time_rate().alias("on_time_rate")),
        marketing.compute_campaign_totals(campaigns).select(
            "active_campaigns",
            "avg_active_roas",
            F.col("campaign_revenue").alias("attributed_revenue"),
        ),
    )


def dashboard_totals(
    promotions: DataFrame,
    channels: DataFrame,
    campaigns: DataFrame,
    monthly_profitability: DataFrame,
    reconciliation: DataFrame,
    latest_results: DataFrame,
    runs: DataFrame,
) -> DataFrame:
    """Unpivot the summary metrics of seven report pages into ``metric`` and ``amount`` rows."""
    totals = combine_summaries(
        commerce.promotion_totals(promotions),
        customers.acquisition_totals(channels),
        marketing.compute_campaign_totals(campaigns),
        finance.get_latest_profitability(monthly_profitability),
        finance.compute_reconciliation_totals(reconciliation),
        observability.build_quality_summary(latest_results),
        observability.build_pipeline_summary(runs),
    )
    metric_cols = [F.col(name).cast("double").alias(name) for name in DASHBOARD_METRICS]
    return totals.unpivot([], metric_cols, "metric", "amount")


def _join_to_kpis(kpis: DataFrame, *summaries: DataFrame) -> DataFrame:
    """Append summary columns to the KPI row. The result is empty if there is no KPI row."""
    return combine_summaries(kpis, *summaries).dropna(subset="current_month")


def _row(**columns: Column) -> Column:
    return F.struct(*(column.alias(name) for name, column in columns.items()))
