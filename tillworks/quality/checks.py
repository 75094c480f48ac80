"""Declarative data quality checks and the queries that list their failures."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import KW_ONLY, dataclass
from functools import reduce
from operator import and_
from typing import ClassVar, TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.operators.summaries import union_all, union_tagged
from tillworks.quality import violations

TableResolver = Callable[[str], DataFrame]

ERROR = "error"
WARN = "warn"


@dataclass(frozen=True)
class Check(ABC):
    """Base class for a data quality check on a single table.

    Attributes:
        name: The check name, unique within a suite.
        table: The name of the table to check.
        severity: ``error`` to fail the run, or ``warn`` to only report known issues.
        row_id: The column that identifies a row in failure listings.
        needs: Required columns. The check is skipped if any is missing.
    """

    check_type: ClassVar[str]
    counts_rows: ClassVar[bool] = True

    name: str
    table: str
    _: KW_ONLY
    severity: str = ERROR
    row_id: str | None = None
    needs: tuple[str, ...] = ()

    @abstractmethod
    def observed(self) -> Column:
        """Return the per-row value to aggregate as a string, or null if the row cannot fail."""

    @abstractmethod
    def violations(self, resolve_table: TableResolver) -> DataFrame:
        """Return the failing rows, or the failing values with their counts."""

    def identity(self) -> Column:
        """Return the ``row_id`` column for failure listings."""
        return F.expr(f"cast({self.row_id or 'null'} as string) as row_id")


@dataclass(frozen=True)
class RowCheck(Check):
    """Base class for row-level checks, which evaluate each row independently."""

    @abstractmethod
    def rule(self) -> Column:
        """Return the predicate to evaluate. A row fails if it is false; null passes."""

    def observed(self) -> Column:
        return F.when(~self.rule(), "")

    @staticmethod
    def failures(resolve_table: TableResolver, checks: Sequence[RowCheck]) -> DataFrame:
        """Return ``check_name`` and ``row_id`` for each failing row, using one scan per table."""
        failure_dfs = []
        for (table, _), group in group_checks(
            checks, lambda c: (c.table, c.row_id)
        ).items():
            rules = {check.name: check.rule() for check in group}
            failing_df = violations.check_expression(
                resolve_table(table), reduce(and_, rules.values())
            )
            failed_check = F.explode(
                F.array(*(F.when(~rule, name) for name, rule in rules.items()))
            )
            failure_dfs.append(
                failing_df.select(failed_check.alias("check_name"), group[0].identity())
            )
        return union_all(failure_dfs).dropna(subset="check_name")


@dataclass(frozen=True)
class NotNull(RowCheck):
    """Check that a column contains no nulls."""

    check_type = "not_null"

    column: str

    def rule(self) -> Column:
        return F.isnotnull(self.column)

    def violations(self, resolve_table: TableResolver) -> DataFrame:
        return violations.check_not_null(resolve_table(self.table), self.column)


@dataclass(frozen=True)
class ExpressionCheck(RowCheck):
    """Check that a Spark SQL condition never evaluates to false."""

    check_type = "rule"

    condition: str

    def rule(self) -> Column:
        return F.expr(self.condition)

    def violations(self, resolve_table: TableResolver) -> DataFrame:
        return violations.check_expression(resolve_table(self.table), self.rule())


@dataclass(frozen=True)
class InRange(RowCheck):
    """Check that a column is within inclusive bounds. Either bound may be omitted."""

    check_type = "range"

    column: str
    lowest: float | None = None
    highest: float | None = None

    def rule(self) -> Column:
        return violations.is_in_range(self.column, self.lowest, self.highest)

    def violations(self, resolve_table: TableResolver) -> DataFrame:
        df = resolve_table(self.table)
        return violations.check_accepted_range(
            df, self.column, self.lowest, self.highest
        )


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Check that a column contains only accepted values."""

    check_type = "accepted_values"
    counts_rows = False

    column: str
    values: tuple[object, ...]

    def observed(self) -> Column:
        return F.when(
            ~F.col(self.column).isin(*self.values), cast_to_string(self.column)
        )

    def violations(self, resolve_table: TableResolver) -> DataFrame:
        return violations.check_accepted_values(
            resolve_table(self.table), self.column, self.values
        )

    @staticmethod
    def failures(
        resolve_table: TableResolver, checks: Sequence[AcceptedValues]
    ) -> DataFrame:
        """Return ``check_name``, ``bad_value`` and ``row_count`` for each invalid value."""
        return union_tagged(
            {c.name: c.violations(resolve_table) for c in checks}, "check_name"
        )


@dataclass(frozen=True)
class Unique(Check):
    """Check that a key of one or more columns is unique. Nulls in a single-column key are ignored."""

    check_type = "unique"
    counts_rows = False

    columns: tuple[str, ...]

    def observed(self) -> Column:
        is_single_column = len(self.columns) == 1
        return (
            cast_to_string(self.columns[0])
            if is_single_column
            else F.to_json(F.struct(*self._exact()))
        )

    def violations(self, resolve_table: TableResolver) -> DataFrame:
        if len(self.columns) == 1:
            return violations.check_unique(resolve_table(self.table), self.columns[0])
        return violations.check_unique_combination(
            resolve_table(self.table), self.columns
        )

    @staticmethod
    def failures(resolve_table: TableResolver, checks: Sequence[Unique]) -> DataFrame:
        """Return ``check_name``, ``key_value``, ``second_value`` and ``occurrences`` per duplicate key."""
        keys_df = union_tagged(
            {c.name: c._keys(resolve_table(c.table)) for c in checks}, "check_name"
        )
        return violations.check_unique_combination(keys_df, keys_df.columns)

    def _exact(self) -> list[Column]:
        """Cast the key columns to strings, since JSON would truncate timestamps to milliseconds."""
        return [
            cast_to_string(column).alias(f"_{index}")
            for index, column in enumerate(self.columns)
        ]

    def _keys(self, df: DataFrame) -> DataFrame:
        first_col, *other_cols = self._exact()
        if not other_cols:
            df = df.filter(first_col.isNotNull())
            second_value = F.lit(None).cast("string")
        else:
            second_value = (
                other_cols[0]
                if len(other_cols) == 1
                else F.to_json(F.struct(*other_cols))
            )
        return df.select(
            first_col.alias("key_value"), second_value.alias("second_value")
        )


@dataclass(frozen=True)
class UniqueCombination(Unique):
    """Check that a composite key is unique, for suites that report this as a separate check type."""

    check_type = "unique_combination"


@dataclass(frozen=True)
class Relationship(Check):
    """Check referential integrity between a foreign key column and its parent table.

    ``parent_key`` defaults to the column name. Nulls always pass, and empty strings pass unless
    ``is_strict`` is set. If ``row_id`` is set, duplicates of a row count as one failure.
    """

    check_type = "relationship"

    column: str
    parent: str
    parent_key: str | None = None
    is_strict: bool = False

    @property
    def target(self) -> tuple[str, str]:
        """The parent table and its key column."""
        return self.parent, self.parent_key or self.column

    def observed(self) -> Column:
        return (
            cast_to_string(self.column)
            if self.is_strict
            else F.nullif(cast_to_string(self.column), F.lit(""))
        )

    def violations(self, resolve_table: TableResolver) -> DataFrame:
        parent_table, parent_key = self.target
        child_df = resolve_table(self.table).filter(self.observed().isNotNull())
        return violations.check_relationships(
            child_df, self.column, resolve_table(parent_table), parent_key
        )


AnyCheck = TypeVar("AnyCheck", bound=Check)
Group = TypeVar("Group", bound=Hashable)


def group_checks(
    checks: Iterable[AnyCheck], key_fn: Callable[[AnyCheck], Group]
) -> dict[Group, list[AnyCheck]]:
    """Group checks by ``key_fn``, preserving their order."""
    groups = defaultdict(list)
    for check in checks:
        groups[key_fn(check)].append(check)
    return groups


def cast_to_string(column: str) -> Column:
    """Cast a column to string, the common type used to aggregate checks across tables."""
    return F.expr(f"cast({column} as string)")
