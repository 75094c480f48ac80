"""String cleaning, matching and surrogate keys. These helpers never trim or change case."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions.columns import ColumnOrName, as_column, coalesce_false


def blank_to_null(text: ColumnOrName) -> Column:
    """Convert empty strings, which source systems use for missing values, to null."""
    text = as_column(text)
    return F.when(text != "", text)


def surrogate_key(*parts: ColumnOrName) -> Column:
    """Return the MD5 hash of the hyphen-joined parts, or null if any part is null."""
    string_parts = [as_column(part).cast("string") for part in parts]
    return F.md5(
        reduce(lambda acc, part: F.concat(acc, F.lit("-"), part), string_parts)
    )


def contains_pattern(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the text contains a case-insensitive regex match. Null input yields false."""
    return coalesce_false(as_column(text).rlike(f"(?iu){pattern}"))


def parse_unsigned_int(text: ColumnOrName) -> Column:
    """Parse a string of 1 to 18 ASCII digits as a bigint, returning null for any other input."""
    text = as_column(text)
    return F.when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint"))
