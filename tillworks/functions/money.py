"""Currency and ratio expressions.

Amounts are summed as whole cents in 64-bit integers, which is exact and much cheaper than
decimal arithmetic. They are converted to dollars only for output.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import ColumnOrName, as_column

CENTS_SUFFIX = "_cents"
MAX_CENTS = 10**16 - 1

Rounding = Callable[[Column, int], Column]
HALF_AWAY_FROM_ZERO: Rounding = F.round
HALF_TO_EVEN: Rounding = F.bround


def cents_to_dollars(column: str) -> Column:
    """Whole cents as ``decimal(16,2)`` dollars.

    An amount too large for that type raises an error in any session. As null, it would silently
    drop out of later totals.
    """
    cents = f"`{column}`"
    overflow_error = f"raise_error('{column} is too large for dollars: ' || {cents})"
    dollars = f"cast(cast({cents} as decimal(16,0)) * 0.01 as decimal(16,2))"
    return F.expr(
        f"if({cents} > {MAX_CENTS} or {cents} < -{MAX_CENTS}, {overflow_error}, {dollars})"
    )


def exceeds_dollars(cents: ColumnOrName) -> Column:
    """Return whether an amount in cents would overflow ``decimal(16,2)`` dollars."""
    return ~as_column(cents).between(-MAX_CENTS, MAX_CENTS)


def with_dollars(df: DataFrame) -> DataFrame:
    """Add a dollar column ``x`` for every ``x_cents`` column."""
    dollar_cols = {
        name.removesuffix(CENTS_SUFFIX): cents_to_dollars(name)
        for name in _get_cents_columns(df)
    }
    return df.withColumns(dollar_cols) if dollar_cols else df


def in_dollars(df: DataFrame) -> DataFrame:
    """Replace every ``x_cents`` column with a dollar column ``x``, preserving column order."""
    converted_df = df.withColumns(
        {name: cents_to_dollars(name) for name in _get_cents_columns(df)}
    )
    return converted_df.toDF(*(name.removesuffix(CENTS_SUFFIX) for name in df.columns))


def safe_ratio(
    numerator: ColumnOrName,
    denominator: ColumnOrName,
    scale: int = 4,
    rounding: Rounding = HALF_AWAY_FROM_ZERO,
) -> Column:
    """Return the rounded ratio of two counts or amounts, or null if the denominator is zero.

    Uses decimal division so that rounding ties are represented exactly.
    """
    quotient = F.try_divide(
        as_column(numerator).cast("decimal(18,2)"),
        as_column(denominator).cast("decimal(18,2)"),
    )
    return rounding(quotient, scale).cast(f"decimal(16,{scale})")


def apply_rate(
    cents: ColumnOrName,
    rate: Column | Decimal,
    rounding: Rounding = HALF_AWAY_FROM_ZERO,
) -> Column:
    """Multiply an amount by a decimal rate exactly, then round to whole cents."""
    return rounding(as_column(cents).cast("decimal(19,0)") * rate, 0).cast("bigint")


def _get_cents_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name.endswith(CENTS_SUFFIX)]
