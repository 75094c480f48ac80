"""Executive KPI and company-wide summary queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.reports import executive as reports
from tillworks.settings import DEFAULT_SETTINGS, Settings
from tillworks.warehouse import Warehouse


def executive_kpis(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row of month-over-month KPIs, plus web and stock health metrics.

    Compares the last complete month with the previous month.
    """
    return Warehouse(spark, raw_dir, settings).executive_kpis


def alert_summary(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row of alert counts for data quality, stock, payouts and support."""
    return _build_alert_summary(Warehouse(spark, raw_dir, settings))


def business_health(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Grade eight business areas as Strong, Watch or Attention."""
    warehouse = Warehouse(spark, raw_dir, settings)
    warehouse.compute_once("stock_positions")
    return reports.business_health(
        warehouse.executive_kpis,
        warehouse.catalogue_health,
        warehouse.payment_outcomes,
        warehouse.campaign_performance,
    )


def executive_signals(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the opportunity, risk and trend signals triggered by the KPIs and alerts."""
    warehouse = Warehouse(spark, raw_dir, settings)
    warehouse.compute_once("stock_positions")
    return reports.executive_signals(
        warehouse.executive_kpis,
        warehouse.campaign_performance,
        _build_alert_summary(warehouse),
    )


def executive_overview(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row of operations and marketing metrics."""
    warehouse = Warehouse(spark, raw_dir, settings)
    return reports.build_executive_overview(
        warehouse.fulfillment_performance,
        warehouse.shipments,
        warehouse.campaign_performance,
    )


def dashboard_totals(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return totals for the promotion, acquisition, campaign, finance and platform dashboards."""
    warehouse = Warehouse(spark, raw_dir, settings)
    warehouse.compute_once("web_revenue")
    return reports.dashboard_totals(
        warehouse.promotion_performance,
        warehouse.acquisition_channel_value,
        warehouse.campaign_performance,
        warehouse.monthly_profitability,
        warehouse.payout_reconciliation,
        warehouse.latest_test_results,
        warehouse.run_health,
    )


def _build_alert_summary(warehouse: Warehouse) -> DataFrame:
    return reports.build_alert_summary(
        warehouse.latest_test_results,
        warehouse.stock_positions,
        warehouse.payout_reconciliation,
        warehouse.support_ticket_facts,
    )
