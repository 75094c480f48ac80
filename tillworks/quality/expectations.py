"""Declare a table's column constraints and generate data quality checks from them."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

from tillworks.quality.checks import (
    ERROR,
    WARN,
    AcceptedValues,
    Check,
    InRange,
    NotNull,
    Relationship,
    ExpressionCheck,
    Unique,
    UniqueCombination,
)
from tillworks.quality.vocabulary import ACCEPTED_VALUES


@dataclass(frozen=True)
class TableExpectations:
    """The expected constraints on a table. Column lists are space-separated strings.

    Attributes:
        key: Columns that must each be non-null and unique.
        one_per: Foreign keys that must be non-null, unique and present in the parent table.
        belongs_to: Foreign keys that must be non-null and present in the parent table.
        may_name: Nullable foreign keys that must be present in the parent table when set.
        filled: Additional columns that must be non-null.
        unique: Additional columns that must each be unique.
        together: Columns that form a composite unique key.
        rules: SQL conditions that must never evaluate to false.
        rules_need: Columns required by the rules that may be missing from the source.
        ranges: Inclusive bounds per column.
        parents: Parent table and key per foreign key. Defaults to the staging view with that key.
        tolerated: Foreign keys, composite keys and rule numbers whose failures only warn.
        built_as: The warehouse table name, if it differs from the model name.
    """

    key: str = ""
    one_per: str = ""
    belongs_to: str = ""
    may_name: str = ""
    filled: str = ""
    unique: str = ""
    together: str = ""
    rules: tuple[str, ...] = ()
    rules_need: str = ""
    ranges: Mapping[str, tuple[float | None, float | None]] = field(
        default_factory=dict
    )
    parents: Mapping[str, tuple[str, str]] = field(default_factory=dict)
    tolerated: str = ""
    built_as: str | None = None

    def checks(self, table: str, views_by_key: Mapping[str, str]) -> Iterator[Check]:
        """Yield checks named ``table.subject.type``. ``views_by_key`` supplies default parent tables."""

        def build_check(
            check_cls: type[Check], subject: str, *args, needs: str | None = None
        ) -> Check:
            supports_warn = check_cls in (
                Relationship,
                ExpressionCheck,
                UniqueCombination,
            )
            return check_cls(
                f"{table}.{subject}.{check_cls.check_type}",
                table,
                *args,
                severity=(
                    WARN
                    if supports_warn and subject in self.tolerated.split()
                    else ERROR
                ),
                needs=tuple(subject.split(",") if needs is None else needs.split()),
            )

        for column in _columns(self.key, self.one_per, self.belongs_to, self.filled):
            yield build_check(NotNull, column, column)
        for column in _columns(self.key, self.one_per, self.unique):
            yield build_check(Unique, column, (column,))
        for column in _columns(self.one_per, self.belongs_to, self.may_name):
            target = self.parents.get(column) or (views_by_key[column], column)
            yield build_check(Relationship, column, column, *target, True)
        if composite_key := tuple(self.together.split()):
            yield build_check(UniqueCombination, ",".join(composite_key), composite_key)
        for rule_number, condition in enumerate(self.rules, 1):
            yield build_check(
                ExpressionCheck, str(rule_number), condition, needs=self.rules_need
            )
        for column, bounds in self.ranges.items():
            yield build_check(InRange, column, column, *bounds)
        for (table_name, column), values in ACCEPTED_VALUES.items():
            if table_name == table:
                yield build_check(AcceptedValues, column, column, values)


def _columns(*column_lists: str) -> list[str]:
    return " ".join(column_lists).split()
