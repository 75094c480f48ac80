"""Tests for column pruning, predicate pushdown and shuffles in the physical plans."""

from __future__ import annotations

import re

import pytest

from tests.support.plans import get_physical_plan
from tillworks import Warehouse, metrics
from tillworks.queries import get_queries_by_name


@pytest.fixture
def plan(spark, data_dir):
    return lambda name: get_physical_plan(
        get_queries_by_name()[name](spark, str(data_dir / "sf0.001"))
    )


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name",
    [
        "cart_facts",
        "checkout_facts",
        "checkout_tax",
        "coupon_discount_audit",
        "payment_ledger",
        "fulfillment_performance",
        "shipment_delivery",
        "support_ticket_facts",
    ],
)
def test_facts_over_nested_arrays_do_not_shuffle(plan, name):
    assert count_shuffles(plan(name)) == 0


def test_support_report_pushes_down_kind_filter_and_prunes_nested_fields(plan):
    report_plan = plan("support_report")
    assert "EqualTo(kind,ticket)" in report_plan
    assert "event_log:array<struct<event_type:string>>>>" in report_plan
    assert "messages" not in report_plan


def test_session_facts_prunes_wide_event_columns(plan):
    assert "ReadSchema: struct<session_id:string,event_type:string>" in plan(
        "session_facts"
    )


def test_sales_summary_prunes_order_numbering_and_item_dates(plan):
    summary_plan = plan("sales_by_category")
    assert summary_plan.count("raw_orders.parquet") == 1
    assert "customer" not in summary_plan


def test_order_metrics_find_first_orders_without_sequence_numbers(spark, data_dir):
    orders_df = Warehouse(spark, str(data_dir / "sf0.001")).orders_mart
    assert "_is_opener" not in get_physical_plan(metrics.order_measures(orders_df))
    assert orders_df.filter("is_first_order <> (customer_order_number = 1)").isEmpty()


def test_no_window_spans_full_customer_history(plan):
    window_specs = re.findall(
        r"windowspecdefinition\(([^)]*_is_opener)", plan("orders_mart")
    )
    assert window_specs and all("_block_0" in spec for spec in window_specs)
