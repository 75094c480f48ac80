"""Company-wide executive KPIs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import timestamp_ntz_lit, period_start
from tillworks.functions.money import safe_ratio
from tillworks.operators.ranking import top_k
from tillworks.operators.summaries import combine_summaries, summarize

MOM_METRICS = ("revenue", "order_count", "customer_count", "avg_order_value")


def mart_ecommerce_kpis(
    monthly_sales: DataFrame,
    checkouts: DataFrame,
    payments: DataFrame,
    shipments: DataFrame,
    positions: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Build a single row of month-over-month store sales KPIs and all-time web and inventory KPIs.

    Compares the latest two complete months with sales, which need not be consecutive. The result is
    empty if there are fewer than two.
    """
    conversion_rate = safe_ratio(F.count_if("is_completed"), F.count("*"))
    refund_rate = safe_ratio(
        F.sum("refunded_amount_cents"), F.sum("captured_amount_cents")
    )
    on_time_rate = safe_ratio(F.count_if(~F.col("was_late")), F.count("*"))
    return combine_summaries(
        _month_over_month_kpis(monthly_sales, as_of),
        checkouts.agg(conversion_rate.alias("checkout_conversion_rate")),
        payments.agg(refund_rate.alias("refund_rate")),
        shipments.filter(F.col("status") == "delivered").agg(
            on_time_rate.alias("on_time_delivery_rate")
        ),
        positions.agg(F.count_if("is_below_reorder_point").alias("low_stock_count")),
    ).dropna(subset="prior_month")


def _month_over_month_kpis(monthly_sales: DataFrame, as_of: datetime) -> DataFrame:
    complete_months = monthly_sales.filter(
        F.col("month") < period_start(timestamp_ntz_lit(as_of), "month")
    )
    kpis = {
        "current_month": F.max("month"),
        "prior_month": F.when(F.count("*") == 2, F.min("month")),
    }
    for name in MOM_METRICS:
        current = F.max_by(name, "month")
        prior = F.min_by(name, "month")
        kpis |= {
            name: current,
            f"{name}_change_pct": safe_ratio(current - prior, prior),
        }
    kpis["gross_margin_pct"] = F.max_by("gross_margin_pct", "month")
    return summarize(top_k(complete_months, [F.desc("month")], 2), [], kpis)
