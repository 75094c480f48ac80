"""Conventions for transforming a raw source into a staging view.

* ``id`` and ``name`` are prefixed with the entity name, and ``sku`` is renamed to ``product_id``.
* Every ``x_cents`` amount gets a corresponding ``x`` column in dollars.
* Rows are not filtered, deduplicated or joined.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import truncate_to_day
from tillworks.functions.money import with_dollars
from tillworks.functions.text import blank_to_null
from tillworks.settings import DEFAULT_SETTINGS, Settings
from tillworks.sources.raw import RawTables


class StagingContext(Protocol):
    """The interface required of a class that declares staging views."""

    raw: RawTables
    settings: Settings


# A function that returns a view's source DataFrame.
SourceFn = Callable[[StagingContext], DataFrame]


def table(name: str) -> SourceFn:
    """Return a source that reads an entire raw table."""
    return lambda context: context.raw.table(name)


def records(kind: str) -> SourceFn:
    """Return a source that reads back-office records of the given kind."""
    return lambda context: context.raw.records(kind)


def lookups(kind: str) -> SourceFn:
    """Return a source that reads lookup records of the given kind."""
    return lambda context: context.raw.lookups(kind)


def side(kind: str) -> SourceFn:
    """Return a source that reads auxiliary records of the given kind."""
    return lambda context: context.raw.side(kind)


def extracts(kind: str) -> SourceFn:
    """Return a source that reads all extracts of the given kind."""
    return lambda context: context.raw.extracts(kind)


def from_latest_extract(extracts_view: StagingView) -> SourceFn:
    """Return a source that reads the current state: the rows of the latest extract."""

    def read(context: StagingContext) -> DataFrame:
        df = extracts_view.of(context)
        return df.filter(
            F.col("extracted_at") == df.select(F.max("extracted_at")).scalar()
        )

    return read


def from_parent_columns(
    parent: StagingView, *columns: str, where: str = "true"
) -> SourceFn:
    """Return a source that selects the parent view's key and the given columns."""
    return lambda context: parent.of(context).filter(where).select(parent.key, *columns)


def children(
    parent: StagingView,
    column: str,
    position_column: str = "position",
    inherit: tuple[str, ...] = (),
) -> SourceFn:
    """Return a source that explodes an array of structs, with the parent key and 1-based position."""

    def read(context: StagingContext) -> DataFrame:
        parent_columns = (parent.key, *inherit)
        exploded_df = parent.of(context).selectExpr(
            *parent_columns, f"posexplode({column}) as (_index, _element)"
        )
        return exploded_df.selectExpr(
            *parent_columns, f"_index + 1 as {position_column}", "_element.*"
        )

    return read


def from_exploded_array(parent: StagingView, column: str, name: str) -> SourceFn:
    """Return a source that explodes an array of scalars, with the parent key and 1-based position."""

    def read(context: StagingContext) -> DataFrame:
        exploded_df = parent.of(context).selectExpr(parent.key, f"posexplode({column})")
        return exploded_df.selectExpr(
            parent.key, "pos + 1 as position", f"col as {name}"
        )

    return read


@dataclass(eq=False)
class StagingView:
    """A descriptor that declares a staging view as a class attribute and returns a DataFrame.

    Attributes:
        source: The function that returns the source DataFrame.
        entity: The entity that each row represents. Used to name the key column, if there is one.
        rename: Column renames applied on top of the default conventions.
        optional: Columns whose empty strings are converted to null, by their staged names.
        days: Timestamp columns to truncate to the day, by their staged names.
        derive: A function that returns additional derived columns.
    """

    source: SourceFn
    entity: str | None = None
    rename: Mapping[str, str] = field(default_factory=dict)
    optional: tuple[str, ...] = ()
    days: tuple[str, ...] = ()
    derive: Callable[[Settings], Mapping[str, Column]] | None = None
    name: str = field(init=False)

    @property
    def key(self) -> str | None:
        """The name of the entity's ID column."""
        return self.entity and f"{self.entity}_id"

    def stage(self, df: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
        """Apply the view's transformations to a batch or streaming DataFrame of source rows."""
        column_mapping = {"sku": "product_id"}
        if self.entity:
            column_mapping |= {
                "id": self.key,
                "entity_id": self.key,
                "name": f"{self.entity}_name",
            }
        column_mapping |= self.rename
        renamed_df = df.toDF(
            *(column_mapping.get(column, column) for column in df.columns)
        )

        column_exprs = {column: blank_to_null(column) for column in self.optional}
        column_exprs |= {column: truncate_to_day(column) for column in self.days}
        if self.derive:
            column_exprs |= self.derive(settings)
        return with_dollars(
            renamed_df.withColumns(column_exprs) if column_exprs else renamed_df
        )

    def of(self, context: StagingContext) -> DataFrame:
        """Return this view's DataFrame for the given context's raw tables."""
        return getattr(context, self.name)

    def __set_name__(self, owner: type, name: str) -> None:
        self.name = name

    def __get__(
        self, context: StagingContext | None, owner: type | None = None
    ) -> DataFrame | StagingView:
        if context is None:
            return self
        staged_df = self.stage(self.source(context), context.settings)
        return vars(context).setdefault(self.name, staged_df)
