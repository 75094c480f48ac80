"""Edge case tests for the business rules, using small inputs and hand-computed results."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support.compare import collect_by_key, rows
from tests.support.raw_data import parse_ts
from tillworks import Settings, Warehouse, metrics
from tillworks.models.customers import mart_customer_segments
from tillworks.models.stored_value import loyalty_tier
from tillworks.plans.gift_cards import EXPIRY_ENTRIES_TABLE
from tillworks.queries import catalogue, checkouts, customers, executive, finance, sales


def order(order_id: str, order_date: str, **fields) -> dict:
    return {"id": order_id, "ordered_at": parse_ts(order_date), **fields}


def make_order_items(*order_sku_pairs: tuple[str, str]) -> list[dict]:
    return [
        {"id": f"i{n}", "order_id": order_id, "sku": sku}
        for n, (order_id, sku) in enumerate(order_sku_pairs)
    ]


def make_checkout(checkout_id: str, **fields) -> dict:
    return {
        "id": checkout_id,
        "status": "completed",
        "started_at": parse_ts("2025-05-10"),
        **fields,
    }


def test_item_supply_cost_sums_all_product_supplies(spark, raw):
    raw.add(
        "raw_products",
        {"sku": "p1", "supplies": [{"cost": 450}]},
        {"sku": "p2", "supplies": [{"cost": 350}, {"cost": 500}, None]},
        {"sku": "p3", "supplies": []},
    )
    raw.add(
        "raw_items",
        *make_order_items(("o1", "p1"), ("o2", "p2"), ("o2", "p2"), ("o2", "p3")),
    )
    assert rows(
        sales.order_items_mart(spark, raw.dir), "product_id", "supply_cost"
    ) == [
        ("p1", Decimal("4.50")),
        ("p2", Decimal("8.50")),
        ("p2", Decimal("8.50")),
        ("p3", None),
    ]


def test_orders_are_flagged_by_item_type_and_numbered_by_date_then_id(spark, raw):
    raw.add(
        "raw_products",
        {"sku": "bun", "type": "food"},
        {"sku": "tea", "type": "beverage"},
    )
    raw.add(
        "raw_items", *make_order_items(("o1", "bun"), ("o1", "tea"), ("o2", "bun")) * 2
    )
    orders = [
        order("o1", "2025-01-02 18:00"),
        order("o2", "2025-01-02"),
        order("o3", "2025-01-01"),
    ]
    raw.add("raw_orders", *orders * 2)
    columns = (
        "count_food_items",
        "is_food_order",
        "is_drink_order",
        "customer_order_number",
    )
    assert collect_by_key(sales.orders_mart(spark, raw.dir), "order_id", *columns) == {
        "o1": (1, True, True, 2),
        "o2": (1, True, False, 3),
        "o3": (None, None, None, 1),
    }


def test_metrics_handle_a_month_without_sales(spark, raw):
    raw.add("raw_products", {"sku": "p", "price": 100})
    raw.add(
        "raw_orders",
        *(order(f"o{m}", f"2025-0{m}-15", store_id="s") for m in (1, 2, 4)),
    )
    raw.add(
        "raw_items",
        *make_order_items(
            ("o1", "p"), ("o2", "p"), ("o2", "p"), ("o4", "p"), ("lost", "p")
        ),
    )
    warehouse = Warehouse(spark, raw.dir)
    items_df = warehouse.order_items_mart
    orders_df = warehouse.orders_mart
    group_by = ["location_id"]

    growth = rows(
        metrics.revenue_growth_mom(orders_df, group_by), "period_start", "growth_pct"
    )
    assert [percent for _, percent in growth] == [None, 100.0, None]
    cumulative_df = metrics.cumulative_revenue(orders_df, group_by, "month")
    totals = collect_by_key(cumulative_df, "period_start", "cumulative_revenue")
    assert list(totals.values()) == [1, 3, 3, 4]
    all_time_df = metrics.item_measures_with_median(items_df, grain=None)
    assert rows(all_time_df, "revenue", "median_revenue") == [(4, 1.0)]


def test_item_measures_match_between_items_and_orders_marts(spark, data_dir):
    warehouse = Warehouse(spark, str(data_dir / "sf0.01"))
    grouping_args = (["location_id"], "week")
    item_measures_df = metrics.item_measures(warehouse.order_items_mart, *grouping_args)
    assert rows(item_measures_df) == rows(
        metrics.basket_measures(warehouse.orders_mart, *grouping_args)
    )


def test_executive_kpis_require_two_complete_months_but_allow_gaps(spark, raw):
    cents_by_date = {"2025-01-05": 400, "2025-04-05": 500, "2025-06-05": 900}
    raw.add(
        "raw_orders",
        *(order(day, day, order_total=cents) for day, cents in cents_by_date.items()),
    )
    kpis_df = executive.executive_kpis(spark, raw.dir)
    assert rows(
        kpis_df, "current_month", "prior_month", "revenue_change_pct", "refund_rate"
    ) == [(date(2025, 4, 1), date(2025, 1, 1), Decimal("0.25"), None)]
    assert executive.executive_kpis(
        spark, raw.dir, Settings(parse_ts("2025-04-30"))
    ).isEmpty()


def test_customer_segment_boundaries(spark):
    filler_rows = [(f"filler{n}", n % 4 + 1, n * 100, 200) for n in range(100)]
    cases = [
        ("Churned", 9, 99_000, 181),
        ("At Risk", 9, 99_000, 91),
        ("New", 1, 99_000, 30),
        ("Champions", 9, 99_000, 60),
        ("Loyal", 9, 99_000, 61),
        ("High Value", 1, 99_000, 31),
        ("Occasional", None, None, None),
    ]
    schema = "customer_id string, frequency bigint, monetary_cents bigint, recency_days bigint"
    segments_df = mart_customer_segments(
        spark.createDataFrame(filler_rows + cases, schema)
    )
    segment_by_customer = collect_by_key(segments_df, "customer_id", "segment")
    assert [segment_by_customer[case[0]] for case in cases] == [
        case[0] for case in cases
    ]


def test_approximate_quartiles_are_observed_values_within_one_percent_rank_error(
    spark, data_dir
):
    segments_df = customers.customer_segments(spark, str(data_dir / "sf0.1"))
    for measure, threshold_column, quantile in (
        ("frequency", "frequency_p50", 0.5),
        ("frequency", "frequency_p75", 0.75),
        ("monetary", "monetary_p75", 0.75),
    ):
        ((threshold,),) = rows(segments_df.select(threshold_column).distinct())
        values = [
            value for (value,) in rows(segments_df.dropna(subset=measure), measure)
        ]
        assert threshold in values
        assert sum(value < threshold for value in values) <= (quantile + 0.01) * len(
            values
        )
        assert sum(value <= threshold for value in values) >= (quantile - 0.01) * len(
            values
        )


def test_drilldown_returns_latest_orders_for_requested_customer(spark, raw):
    raw.add("raw_customers", {"id": "big"}, {"id": "small"})
    raw.add("raw_orders", order("o0", "2025-01-09", customer="big", order_total=900))
    raw.add(
        "raw_orders",
        *(order(f"o{n}", f"2025-01-0{n}", customer="small") for n in (1, 2, 3)),
    )
    latest_orders_df = customers.customer_drilldown(
        spark, raw.dir, customer_id="small", orders=2
    )
    assert rows(latest_orders_df, "order_id", "count_lifetime_orders") == [
        ("o2", 3),
        ("o3", 3),
    ]


def test_product_is_counted_once_per_category_subtree(spark, raw):
    child_category = {"parent_category_id": "top"}
    raw.add_lookups(
        "category",
        top={"parent_category_id": ""},
        left=child_category,
        right=child_category,
    )
    raw.add(
        "raw_products",
        {"sku": "p", "price": 100, "category_ids": ["left", "right", "left"]},
    )
    raw.add("raw_items", *make_order_items(("o1", "p"), ("o1", "p")))
    revenue_df = catalogue.category_tree_revenue(spark, raw.dir)
    assert rows(revenue_df) == [
        ("left", 1, 1, 2, 2),
        ("right", 1, 1, 2, 2),
        ("top", 3, 1, 2, 2),
    ]


def test_attribution_window_is_seven_days_up_to_checkout_start_inclusive(spark, raw):
    start = parse_ts("2025-05-10")
    week = timedelta(days=7)
    epsilon = timedelta(microseconds=1)
    click_offsets = {
        "early": -week - epsilon,
        "first": -week,
        "last": timedelta(0),
        "late": epsilon,
        "": -epsilon,
    }
    raw.add(
        "raw_checkouts",
        *(make_checkout(f"k{name}", customer_id=name) for name in click_offsets),
    )
    raw.add_records(
        "marketing_event",
        **{
            f"m{name}": {
                "customer_id": name,
                "event_type": "click",
                "occurred_at": start + offset,
            }
            for name, offset in click_offsets.items()
        },
    )
    attributed_df = checkouts.last_touch_attribution(spark, raw.dir)
    assert collect_by_key(attributed_df, "customer_id", "hours_to_convert") == {
        "first": 168,
        "last": 0,
    }


def test_checkout_revenue_aggregates_payment_attempts_into_one_row(spark, raw):
    line_items = [{"quantity": 2, "unit_price_cents": 505}]
    redemptions = [{"discount_amount_cents": 100}] * 2
    shipping = {"shipping_region": "north", "shipping_cost_cents": 300}
    raw.add(
        "raw_checkouts",
        make_checkout("k", line_items=line_items, redemptions=redemptions, **shipping),
    )
    raw.add_lookups("tax_region", north={"tax_rate": 0.05})
    refunds = [
        {"status": status, "amount_cents": 40} for status in ("completed", "pending")
    ]
    attempt = {
        "checkout_id": "k",
        "captures": [{"amount_cents": 500}],
        "refunds": refunds,
    }
    raw.add("raw_payment_attempts", {"id": "a1", **attempt}, {"id": "a2", **attempt})
    assert rows(checkouts.checkout_revenue(spark, raw.dir)) == [
        ("k", 1010, 51, 300, 200, 80, 90, 1030, 940)
    ]


def test_discount_rule_depends_on_promotion_type(spark, raw):
    zero_cap = {"max_discount_cents": 0}
    promotions = {
        "percent": {"promotion_type": "percentage_off", "discount_value": 15},
        "capped": {
            "promotion_type": "fixed_amount_off",
            "discount_value": 9,
            **zero_cap,
        },
        "shipping": {"promotion_type": "free_shipping"},
        "untyped": {"discount_value": 9},
    }
    raw.add_lookups("promotion", **promotions)
    raw.add_lookups(
        "coupon", **{f"c_{name}": {"promotion_id": name} for name in promotions}
    )
    redemptions = [{"coupon_id": f"c_{name}"} for name in promotions]
    line_items = [{"quantity": 1, "unit_price_cents": 999}]
    checkout = make_checkout(
        "k", line_items=line_items, redemptions=redemptions, shipping_cost_cents=0
    )
    raw.add("raw_checkouts", checkout)
    audit_df = checkouts.coupon_discount_audit(spark, raw.dir)
    assert collect_by_key(audit_df, "promotion_id", "rule_discount_cents") == {
        "percent": 149,
        "capped": 0,
        "shipping": 300,
        "untyped": None,
    }


def test_reconciliation_tolerates_half_cent_fee_rounding_difference(spark, raw):
    monday, next_monday, third_monday = (
        parse_ts(f"2025-06-{day:02} 09:00") for day in (2, 9, 16)
    )
    captures = [{"amount_cents": 500, "captured_at": next_monday}]
    raw.add("raw_payment_attempts", {"id": "a", "captures": captures})
    batches_df = finance.payout_batches(spark, raw.dir)
    assert collect_by_key(batches_df, "period_start", "fee_cents", "status") == {
        next_monday: (44, "pending")
    }

    raw.add_lookups(
        "payout",
        before={"period_start": monday, "period_end": next_monday, "amount_cents": 2},
        own={
            "period_start": next_monday,
            "period_end": third_monday,
            "amount_cents": 456,
        },
    )
    columns = ("computed_net_amount", "capture_count", "is_reconciled")
    assert collect_by_key(
        finance.payout_reconciliation(spark, raw.dir), "payout_id", *columns
    ) == {
        "before": (0, 1, False),
        "own": (Decimal("4.55"), 1, True),
    }


def test_expired_gift_card_write_off_is_idempotent(spark, raw, store):
    expired = {"expires_at": parse_ts("2025-01-01")}
    expires_today = {"expires_at": parse_ts("2025-06-16")}
    raw.add_records("gift_card", due=expired, spent=expired, today=expires_today)
    issue_entry = {"transaction_type": "issue", "amount_cents": 700}
    raw.add_records(
        "gift_card_entry",
        e1={"gift_card_id": "due", **issue_entry},
        e2={"gift_card_id": "today", **issue_entry},
    )
    for _ in range(2):
        cards_df = finance.gift_card_expiry(spark, raw.dir, store.folder)
        assert collect_by_key(cards_df, "gift_card_id", "status", "balance_cents") == {
            "due": ("expired", 0),
            "spent": ("redeemed", 0),
            "today": ("active", 700),
        }
        assert rows(
            store.read(EXPIRY_ENTRIES_TABLE), "gift_card_id", "amount_cents"
        ) == [("due", -700)]


def test_loyalty_tier_thresholds_are_inclusive(spark):
    balances = (None, -1, 499, 500, 2000, 4999, 5000)
    tiers = [
        loyalty_tier(F.lit(points), Settings().loyalty_tiers) for points in balances
    ]
    expected = "bronze bronze bronze silver gold gold platinum".split()
    assert list(spark.range(1).select(*tiers).first()) == expected


def test_fee_and_tier_config_tables_are_opt_in_and_reject_multiple_active_fees(
    spark, raw
):
    def make_fee_config(provider: str, effective_from: str, rate: float) -> dict:
        fee = {"percentage_fee": rate, "fixed_fee_cents": 5}
        return {
            "id": effective_from,
            "provider": provider,
            "effective_from": parse_ts(effective_from),
            **fee,
        }

    def make_warehouse() -> Warehouse:
        return Warehouse(spark, raw.dir, Settings(listed_terms=True))

    raw.add(
        "raw_processing_fee_config",
        make_fee_config("platform", "2024-01-01", 0.015),
        make_fee_config("other", "2025-01-01", 0.5),
        make_fee_config("platform", "2030-01-01", 0.5),
    )
    raw.add("raw_payment_attempts", {"id": "a", "captures": [{"amount_cents": 100}]})
    assert rows(make_warehouse().transaction_fees, "fee_cents") == [(7,)]
    assert rows(finance.transaction_fees(spark, raw.dir), "fee_cents") == [(33,)]
    raw.add("raw_processing_fee_config", make_fee_config("platform", "2020-01-01", 0.5))
    with pytest.raises(ValueError, match="exactly one fee"):
        make_warehouse().transaction_fees

    tier_rows = (
        {"name": f"t{n}", "min_points_threshold": n * 1000} for n in range(1, 301)
    )
    raw.add("raw_loyalty_tiers", *tier_rows)
    balances = {"l1": None, "l2": 5, "l3": 1999, "l4": 2000, "l5": 10**9}
    raw.add_records(
        "loyalty_account", **{k: {"points_balance": n} for k, n in balances.items()}
    )
    tiers = collect_by_key(
        make_warehouse().loyalty_balances, "loyalty_account_id", "tier"
    )
    assert tiers == {"l1": "t1", "l2": "t1", "l3": "t1", "l4": "t2", "l5": "t300"}
