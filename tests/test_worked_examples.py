"""End-to-end query tests on small synthetic datasets with hand-computed expected results."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.support.compare import collect_by_key, rows
from tests.support.raw_data import parse_ts
from tillworks.queries import customers, finance, measures, operations, runs, sales, web
from tillworks.reports import executive


def order(
    order_id: str, customer: str | None, time: str, cents: int | None = None
) -> dict:
    return {
        "id": order_id,
        "customer": customer,
        "ordered_at": parse_ts(time),
        "order_total": cents,
    }


def make_extract_row(kind: str, entity: str, time: str, **values) -> dict:
    timestamps = {"extracted_at": parse_ts(time), "updated_at": parse_ts(time)}
    return {
        "entity_id": entity,
        "kind": kind,
        "warehouse_id": "",
        **timestamps,
        **values,
    }


@pytest.fixture
def shop(raw):
    """Raw data for a customer who reorders after a gap, a one-time buyer and one with no orders."""
    raw.add(
        "raw_customers",
        {"id": "c1", "name": "Regular", "acquisition_channel": "email"},
        {"id": "c2", "name": "Once", "acquisition_channel": ""},
        {"id": "c0", "name": "Never"},
    )
    duplicate = order("o1", "c1", "2025-03-31 23:59", 1000)
    others = [
        order("o2", "c1", "2025-05-01", 2001),
        order("o3", "c2", "2025-03-01", 500),
    ]
    raw.add(
        "raw_orders",
        duplicate,
        duplicate,
        *others,
        order("o4", "stranger", "2025-05-02", 700),
    )
    raw.add(
        "raw_extracts",
        make_extract_row(
            "account", "a2", "2025-01-01", customer_id="c1", account_status="closed"
        ),
        make_extract_row(
            "account", "a1", "2025-04-01", customer_id="c1", account_status="suspended"
        ),
        make_extract_row(
            "account", "a1", "2025-05-01", customer_id="c1", account_status="active"
        ),
    )
    raw.add_records("ticket", t1={"customer_id": "c1"}, t2={"customer_id": "c0"})
    raw.add_records(
        "review",
        **{f"r{n}": {"customer_id": "c1", "rating": n} for n in (1, 2, 5, None)},
    )
    return raw


def test_customer_360_combines_orders_account_tickets_and_reviews(spark, shop):
    profiles = collect_by_key(
        customers.customer_360(spark, shop.dir),
        *("customer_id", "account_status", "lifetime_spend", "avg_order_value"),
        *(
            "days_since_last_order",
            "support_ticket_count",
            "review_count",
            "avg_rating_given",
        ),
    )
    assert profiles["c1"] == (
        "active",
        Decimal("30.01"),
        Decimal("15.01"),
        46,
        1,
        4,
        Decimal("2.67"),
    )
    assert profiles["c0"] == (None, None, None, None, 1, 0, None)


def test_customer_lookup_ranks_all_customers_and_writes_selected_profile(
    spark, shop, store
):
    expected = [
        ("c0", 3, "Never", None, None, "Occasional", 1, "unknown", "n/a"),
        ("c1", 1, "Regular", 2, Decimal("30.01"), "Champions", 1, "email", "active"),
        ("c2", 2, "Once", 1, Decimal("5.00"), "At Risk", 0, "unknown", "n/a"),
    ]
    for customer_id, profile in ((None, expected[1]), ("c0", expected[0])):
        lookup_df = customers.customer_lookup_profiles(
            spark, shop.dir, store.folder, customer_id=customer_id
        )
        assert (rows(lookup_df), rows(store.read("customer_profile"))) == (
            expected,
            [profile],
        )


def test_retention_cohorts_omit_months_without_active_customers(spark, shop):
    assert rows(customers.retention_cohorts(spark, shop.dir)) == [
        (date(2025, 3, 1), 0, 2, 2, 1),
        (date(2025, 3, 1), 2, 1, 2, Decimal("0.5")),
        (date(2025, 5, 1), 0, 1, 1, 1),
    ]


def test_order_measures_group_by_lifetime_customer_type(spark, shop):
    march, may = date(2025, 3, 1), date(2025, 5, 1)
    assert [
        row[:6] for row in rows(measures.order_measures_by_customer(spark, shop.dir))
    ] == [
        (march, "new", march, 1, 1, 0),
        (march, "returning", march, 1, 1, 0),
        (may, None, None, 1, 1, 0),
        (may, "returning", march, 1, 0, 1),
    ]


def test_point_in_time_sales_joins_versions_valid_at_order_time(spark, shop):
    shop.add("raw_products", {"sku": "tea", "price": 300})
    shop.add(
        "raw_extracts",
        make_extract_row("product", "tea", "2025-03-31 12:00", price=200),
        make_extract_row("product", "tea", "2025-05-01", price=250),
    )
    items = [("o3", "tea"), ("o1", "tea"), ("o2", "tea"), ("o4", None), ("gone", "tea")]
    shop.add(
        "raw_items",
        *({"id": f"i{n}", "order_id": o, "sku": s} for n, (o, s) in enumerate(items)),
    )
    sales_df = sales.point_in_time_sales(spark, shop.dir)
    columns = ["price_at_sale", "current_price", "price_change", "account_status"]
    assert collect_by_key(sales_df, "order_item_id", *columns) == {
        "i0": (None, 3, None, None),
        "i1": (2, 3, 1, "closed"),
        "i2": (Decimal("2.5"), 3, Decimal("0.5"), "active"),
        "i3": (None, None, None, None),
    }


def test_revenue_by_product_type_counts_only_items_with_matching_order(spark, shop):
    shop.add(
        "raw_products",
        {"sku": "bun", "type": "food", "price": 300, "supplies": [{"cost": 70}]},
    )
    items = [
        ("o1", "bun"),
        ("o1", "bun"),
        ("o3", "bun"),
        ("o2", "lost"),
        ("gone", "bun"),
    ]
    shop.add(
        "raw_items",
        *({"id": f"i{n}", "order_id": o, "sku": s} for n, (o, s) in enumerate(items)),
    )
    assert rows(measures.revenue_by_product_type(spark, shop.dir)) == [
        (date(2025, 1, 1), "food", 9, Decimal("2.1"), Decimal("6.9")),
        (date(2025, 4, 1), None, None, None, None),
    ]


def test_dollar_overflow_raises_instead_of_returning_zero(spark, shop):
    shop.add("raw_orders", order("o9", "c1", "2025-05-03", 10**16))
    with pytest.raises(Exception, match="too large for dollars"):
        customers.acquisition_totals(spark, shop.dir).collect()


def test_funnel_stages_are_independent_and_percentages_round_half_to_even(spark, raw):
    raw.add(
        "raw_customers", {"id": "c1", "devices": [{"id": "d1", "device_type": "ios"}]}
    )
    raw.add(
        "raw_sessions",
        {"id": "s0", "device_id": "d1"},
        *({"id": f"s{n}"} for n in range(1, 16)),
    )
    views = (
        {"session_id": f"s{n}", "event_type": "product_view"} for n in (1, 1, 2, 3)
    )
    raw.add("raw_web_events", *views)
    raw.add_records("cart", k1={"session_id": "s0"}, k2={"session_id": "s0"})
    raw.add(
        "raw_checkouts", {"id": "x1", "cart_id": "k1"}, {"id": "x2", "cart_id": "k2"}
    )
    attempts = (
        {"id": s, "checkout_id": "x2", "status": s} for s in ("declined", "captured")
    )
    raw.add("raw_payment_attempts", *attempts)

    funnel = collect_by_key(
        web.session_funnel(spark, raw.dir),
        "session_id",
        "device_type",
        "has_product_view",
        "is_paid",
    )
    assert (funnel["s0"], funnel["s1"]) == (
        ("ios", False, True),
        ("unknown", True, False),
    )
    overall_df = web.funnel_report(spark, raw.dir).filter("dimension = 'overall'")
    # 1/16 = 6.25% and 3/16 = 18.75%, so both are rounding ties.
    assert collect_by_key(overall_df, "stage", "session_count", "pct_of_sessions") == {
        "sessions": (16, 100),
        "product_views": (3, Decimal("18.8")),
        **dict.fromkeys(["carts", "checkouts", "paid"], (1, Decimal("6.2"))),
    }


def test_payment_net_amount_is_captures_minus_completed_refunds(spark, raw):
    raw.add(
        "raw_customers",
        {
            "id": "c1",
            "payment_methods": [
                {"id": "m1", "method_type": "paypal", "card_brand": ""}
            ],
        },
    )
    attempt = {
        "id": "a1",
        "status": "captured",
        "payment_method_id": "m1",
        "captures": [{"amount_cents": 300}, {"amount_cents": 200}],
        "refunds": [
            {"amount_cents": 600, "status": s} for s in ("completed", "pending")
        ],
        "disputes": [{"status": "open"}, {"status": "chargeback"}],
    }
    raw.add("raw_payment_attempts", attempt, {"id": "a2", "status": "error"})
    assert collect_by_key(
        finance.payment_facts(spark, raw.dir),
        *(
            "payment_attempt_id",
            "method_type",
            "card_brand",
            "captured_amount",
            "net_amount",
        ),
        *("latest_dispute_status", "has_chargeback", "is_successful", "is_declined"),
    ) == {
        "a1": ("paypal", None, 5, -1, "open", True, True, False),
        "a2": (None, None, 0, 0, None, False, False, False),
    }


def test_supplier_performance_uses_first_record_and_first_receipt_per_order(spark, raw):
    def make_record(record_id: int, kind: str, **fields) -> dict:
        return {"record_id": record_id, "kind": kind, kind: fields}

    def make_receipt(order_id: str, sku: str, day: int, **fields) -> dict:
        return {
            "purchase_order_id": order_id,
            "sku": sku,
            "received_at": datetime(2025, 5, day),
            **fields,
        }

    due_at = parse_ts("2025-05-10")
    orders = [
        (1, "po1", "s1"),
        (2, "po2", "s1"),
        (3, "po1", "s2"),
        (4, None, "s1"),
        (5, "po3", None),
    ]
    records = (
        make_record(n, "purchase_order", id=o, supplier_id=s, expected_at=due_at)
        for n, o, s in orders
    )
    raw.add("raw_side_records", *records)
    raw.add(
        "raw_side_lookups",
        *(make_record(n, "supplier", id="s1", name=f"Mill {n}") for n in (2, 1)),
    )
    line = {
        "purchase_order_id": "po1",
        "sku": "flour",
        "quantity_ordered": 8,
        "unit_cost_cents": 5,
    }
    raw.add_records(
        "purchase_line", l1=line, l2=line | {"purchase_order_id": "unknown"}
    )
    raw.add_records(
        "goods_receipt",
        g1=make_receipt("po1", "salt", 10, quantity_received=9, condition="damaged"),
        g2=make_receipt("po1", "flour", 20, quantity_received=6, condition="damaged"),
        g3=make_receipt("po2", "flour", 11),
    )
    assert rows(operations.supplier_performance(spark, raw.dir)) == [
        (None, None, 1, 0, 0, 0, 0, 0, None, 0, 0),
        ("s1", "Mill 1", 2, 1, 8, 6, 40, 1, 0.75, 2, 1),
    ]


def test_run_and_execution_summaries_count_all_rows_unless_since_is_set(spark, raw):
    hours = [parse_ts("2025-01-01") + timedelta(hours=n) for n in range(2100)]
    raw.add_lookups("model", m1={"package_name": "shop"})
    raw.add_records(
        "invocation", **{f"v{n}": {"created_at": t} for n, t in enumerate(hours[:150])}
    )
    run_result = {
        "unique_id": "m1",
        "resource_type": "model",
        "status": "success",
        "execution_time": 2.0,
    }
    raw.add_records(
        "run_result",
        **{f"r{n}": run_result | {"created_at": t} for n, t in enumerate(hours)},
    )
    assert rows(runs.run_summary(spark, raw.dir), "runs") == [(150,)]
    assert rows(runs.run_summary(spark, raw.dir, since=hours[140]), "runs") == [(10,)]
    assert rows(runs.execution_summary(spark, raw.dir)) == [(2100, 1, 1.0, 2.0)]


@pytest.fixture
def with_figures(spark):
    """Return a helper that runs an executive report on one row of metrics per test case."""

    def run_report(report_fn, metrics: dict[str, tuple]):
        df = spark.createDataFrame(
            list(zip(*metrics.values())), ", ".join(f"{n} double" for n in metrics)
        )
        return report_fn(df.coalesce(1))

    return run_report


def test_health_threshold_values_get_better_grade_except_refund_rate(with_figures):
    grades = with_figures(
        executive.health_grades,
        {
            "revenue_change_pct": (0.0, -0.0001, -0.05, -0.0501, None),
            "customer_count_change_pct": (0.0, -0.0001, -0.05, -0.0501, None),
            "complete_listing_rate": (0.9, 0.8999, 0.75, 0.7499, None),
            "low_stock_count": (0.0, 1.0, 3.0, 4.0, None),
            "payment_success_rate": (0.95, 0.9499, 0.9, 0.8999, None),
            "on_time_delivery_rate": (0.9, 0.8999, 0.75, 0.7499, None),
            "avg_active_roas": (1.0, 0.9999, 0.5, 0.4999, None),
            "refund_rate": (0.0499, 0.05, 0.0999, 0.1, None),
        },
    ).collect()
    assert len(grades) == 8 * 5
    for area in {grade.area for grade in grades}:
        statuses = [grade.status for grade in grades if grade.area == area]
        assert statuses == ["Strong", "Watch", "Watch", "Attention", "Attention"], area


def test_signals_fire_at_threshold_and_never_on_null(with_figures):
    metrics = {
        "revenue_change_pct": (0.05, 0.0499, None),
        "avg_active_roas": (1.5, 1.4999, None),
        "refund_rate": (0.05, 0.0499, None),
        "order_count_change_pct": (0.0, -0.1, None),
        "customer_count_change_pct": (0.0, -0.2, None),
        "on_time_delivery_rate": (0.0, None, None),
        **dict.fromkeys(executive.ALERT_COLUMNS, (1.0, 0.0, None)),
    }
    signals_df = with_figures(executive.fired_signals, metrics)
    assert collect_by_key(signals_df, "signal", "section", "measure") == {
        "revenue_up": ("opportunity", 0.05),
        "high_roas": ("opportunity", 1.5),
        "high_refund_rate": ("risk", 0.05),
        **dict.fromkeys(executive.ALERT_COLUMNS, ("risk", 1.0)),
        "orders_up": ("trend", 0.0),
        "orders_down": ("trend", -0.1),
        "customers_up": ("trend", 0.0),
        "customers_down": ("trend", -0.2),
        "on_time_delivery": ("trend", 0.0),
    }
