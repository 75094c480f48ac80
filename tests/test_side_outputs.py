"""Test that the side output tables written by queries are consistent with the query results."""

from __future__ import annotations

from collections import Counter
from pathlib import Path
from statistics import fmean

import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_matches_reference_sql, rows
from tillworks.queries import get_queries_by_name

QUERIES = get_queries_by_name()


@pytest.fixture
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture
def run(spark, sample, store):
    return lambda name, **options: QUERIES[name](spark, sample, store.folder, **options)


@pytest.mark.parametrize(
    ("query", "table", "stated_by"),
    [
        ("category_dimension", "product_category_bridge", "product_category_bridge"),
        ("product_performance", "product_ratings", "product_ratings"),
        ("catalogue_health", "catalogue_coverage", "catalogue_coverage"),
        ("payout_reconciliation", "transaction_fees", "transaction_fees"),
        ("slowest_models", "model_executions", "model_executions"),
        ("return_refunds", "return_totals", "returns_report"),
        ("review_facts", "review_totals", "review_report"),
    ],
)
def test_side_output_matches_reference_sql(run, store, sample, query, table, stated_by):
    run(query)
    assert_matches_reference_sql(store.read(table), stated_by, sample)


@pytest.mark.parametrize(
    ("query", "table", "columns"),
    [
        ("latest_test_results", "test_result_counts", ("status", "test_type")),
        ("return_refunds", "return_counts", ("reason", "status")),
        ("review_facts", "review_counts", ("rating", "status")),
    ],
)
def test_value_counts_match_query_result(run, store, query, table, columns):
    result = run(query).collect()
    expected = Counter(
        (c, str(row[c])) for row in result for c in columns if row[c] is not None
    )
    assert {
        (column, value): n for column, value, n in rows(store.read(table))
    } == expected


def test_recent_order_totals_cover_all_recent_orders(run, store):
    recent_orders = run(
        "recent_orders_search", order_like=None, customer_like=None
    ).collect()
    assert tuple(store.read("recent_order_totals").first()) == (
        500,
        sum(order.order_total or 0 for order in recent_orders),
        pytest.approx(
            fmean(filter(None, (order.count_order_items for order in recent_orders)))
        ),
        sum(order.customer_order_number == 1 for order in recent_orders),
    )


def test_retention_totals_are_unweighted_cohort_means(run, store):
    matrix = run("retention_matrix").collect()
    assert tuple(store.read("retention_totals").first()) == (
        len(matrix),
        sum(cohort.cohort_size for cohort in matrix),
        pytest.approx(fmean(filter(None, (cohort.month_1 for cohort in matrix)))),
        pytest.approx(fmean(filter(None, (cohort.month_3 for cohort in matrix)))),
    )


def test_product_totals_cover_all_sold_products(run, store):
    run("product_leaders")
    products = run("product_performance").collect()
    assert tuple(store.read("product_totals").first()) == (
        len(products),
        sum(product.revenue or 0 for product in products),
        sum(product.units_sold for product in products),
        pytest.approx(
            fmean(p.margin_pct for p in products if p.margin_pct is not None)
        ),
    )


def test_reorder_alerts_are_filtered_by_region_and_sorted_by_quantity(
    spark, sample, run, store
):
    alerts = (
        QUERIES["inventory_position"](spark, sample)
        .filter("is_below_reorder_point")
        .collect()
    )
    ((region, _),) = Counter(
        filter(None, (alert.region for alert in alerts))
    ).most_common(1)

    assert set(rows(run("inventory_report", region=region), "region")) == {(region,)}
    files = sorted(Path(store.path("reorder_alerts")).glob("*.parquet"))
    quantities = [
        n
        for file in files
        for n in pq.read_table(file)["available_quantity"].to_pylist()
    ]
    assert quantities == sorted(
        alert.available_quantity for alert in alerts if alert.region == region
    )
