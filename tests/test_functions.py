from __future__ import annotations

import hashlib
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support.plans import configured
from tests.support.raw_data import parse_ts
from tillworks.functions import dates, lists, money, text
from tillworks.functions.aggregates import exact_mean, true_fraction, sum_or_zero
from tillworks.functions.columns import classify


@pytest.fixture
def evaluate(spark):
    return lambda *columns: tuple(spark.range(1).select(*columns).first())


def parse_timestamp_lit(value: str):
    return dates.timestamp_ntz_lit(parse_ts(value))


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("cents", [10**16, -(10**16), 2**63 - 1])
def test_dollar_overflow_raises_instead_of_returning_null(spark, ansi, cents):
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(Exception, match="total_cents is too large for dollars"):
            money.in_dollars(spark.sql(f"select {cents}L as total_cents")).collect()


def test_dollar_conversion_replaces_or_adds_columns(spark):
    amounts_df = spark.sql(
        f"select -1999L as fee_cents, 'x' as note, {10**16 - 1}L as huge_cents"
    )
    assert money.in_dollars(amounts_df).first().asDict() == {
        "fee": Decimal("-19.99"),
        "note": "x",
        "huge": Decimal("99999999999999.99"),
    }
    assert money.with_dollars(amounts_df).dtypes[3:] == [
        ("fee", "decimal(16,2)"),
        ("huge", "decimal(16,2)"),
    ]


def test_safe_ratio_handles_rounding_ties_and_division_by_zero(evaluate):
    def ratio(numerator, denominator, *options):
        return money.safe_ratio(F.lit(numerator), F.lit(denominator), *options)

    assert evaluate(
        ratio(201, 200, 2),
        ratio(-1, 8, 2),
        ratio(1, 8, 2, money.HALF_TO_EVEN),
        ratio(1, 0),
    ) == (Decimal("1.01"), Decimal("-0.13"), Decimal("0.12"), None)


def test_safe_ratio_of_large_values_rounds_down_just_below_tie(evaluate):
    just_below_tie = money.safe_ratio(F.lit(Decimal("4999999999.99")), F.lit(10**14))
    assert evaluate(just_below_tie) == (0,)


def test_apply_rate_uses_exact_arithmetic(evaluate):
    rate = Decimal("0.029")
    assert evaluate(
        money.apply_rate(F.lit(500), rate),
        money.apply_rate(F.lit(-500), rate),
        money.apply_rate(F.lit(500), rate, money.HALF_TO_EVEN),
        money.apply_rate(F.lit(1500), rate, money.HALF_TO_EVEN),
    ) == (15, -15, 14, 44)


def test_elapsed_units_truncates_toward_zero(evaluate):
    start = parse_timestamp_lit("2025-01-01 00:59:00.5")
    end = parse_timestamp_lit("2025-01-01 02:59:00")
    assert evaluate(
        dates.elapsed_units(start, end, dates.HOUR),
        dates.elapsed_units(end, start, dates.HOUR),
        dates.elapsed_units(end, start, dates.SECOND),
    ) == (1, -1, -7199)


def test_timestamp_functions_ignore_session_time_zone_dst(evaluate):
    dst_gap_ts = parse_timestamp_lit("2025-03-09 02:30")
    assert evaluate(
        dates.truncate_to_hour(dst_gap_ts),
        dates.elapsed_units(
            dst_gap_ts, parse_timestamp_lit("2025-03-09 03:30"), dates.MINUTE
        ),
    ) == (parse_ts("2025-03-09 02:00"), 60)


def test_period_start_returns_first_day_for_each_grain(evaluate):
    sunday = parse_timestamp_lit("2025-06-15 23:59")
    starts = evaluate(*(dates.period_start(sunday, grain) for grain in dates.GRAINS))
    assert [
        day.strftime("%m-%d") for day in starts
    ] == "06-15 06-09 06-01 04-01 01-01".split()
    with pytest.raises(ValueError, match="grain"):
        dates.period_start(sunday, "fortnight")


def test_calendar_weeks_start_on_sunday(evaluate):
    days = (date(2022, 1, 1), date(2022, 1, 2), date(2023, 1, 1), date(2023, 12, 31))
    weeks = (dates.calendar_parts(F.lit(day))["week_number"] for day in days)
    assert evaluate(*weeks) == (0, 1, 1, 53)


def test_blank_to_null_converts_only_empty_strings(evaluate):
    assert evaluate(text.blank_to_null(F.lit("")), text.blank_to_null(F.lit(" "))) == (
        None,
        " ",
    )


def test_surrogate_key_is_null_if_any_part_is_null(evaluate):
    assert evaluate(
        text.surrogate_key(F.lit("é"), F.lit(7)),
        text.surrogate_key(F.lit("a"), F.lit(None)),
    ) == (hashlib.md5("é-7".encode()).hexdigest(), None)


def test_parse_unsigned_int_accepts_only_ascii_digits(evaluate):
    inputs = ("007", "-7", "7\n", " 7", "٧", "n/a", "9" * 19)
    assert evaluate(*(text.parse_unsigned_int(F.lit(value)) for value in inputs)) == (
        7,
        *[None] * 6,
    )


def test_contains_pattern_ignores_case_and_never_matches_null(evaluate):
    assert evaluate(
        text.contains_pattern(F.lit("xÉ9"), "é[0-9]"),
        text.contains_pattern(F.lit(None), ".*"),
    ) == (True, False)


def test_classify_returns_first_matching_rule(evaluate):
    rules = {
        "unknown": F.lit(None).cast("boolean"),
        "first": F.lit(True),
        "second": F.lit(True),
    }
    assert evaluate(classify(rules, "none")) == ("first",)


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ("array(3, null, 3, -1)", (4, 2, 5, 5)),
        ("array(null)", (1, 0, None, 0)),
        ("array()", (0, 0, None, 0)),
        ("null", (0, 0, None, 0)),
    ],
)
def test_array_aggregates_handle_nulls(evaluate, values, expected):
    column = F.expr(values).cast("array<bigint>")
    assert expected == evaluate(
        lists.list_size(column),
        lists.list_count(column, 3),
        lists.list_sum(column),
        lists.list_sum_or_zero(column),
    )


def test_aggregates_skip_nulls_and_do_not_round(spark):
    df = spark.sql("select * from values (1.00), (0.00), (0.00), (null) as t(x)")
    x = F.col("x")
    assert tuple(
        df.agg(exact_mean(x), true_fraction(x > 0), sum_or_zero(x, x > 5)).first()
    ) == (
        1 / 3,
        1 / 3,
        0,
    )
