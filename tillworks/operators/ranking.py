"""Deduplication, top-k selection and ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.columns import ColumnOrName
from tillworks.operators.joins import is_broadcastable, key_hash, split_by_bloom_filter


def deduplicate(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the first row per key in the given order. Null keys form one group.

    Spark plans this as a window group limit before and after the shuffle, so each input task
    shuffles at most one row for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def deduplicate_sparse(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate a materialized table of wide rows in which most keys are already unique.

    Key hashes are counted first, so only possible duplicates are shuffled. This costs two extra
    scans, so small tables fall back to ``deduplicate``.
    """
    if is_broadcastable(df):
        return deduplicate(df, keys, order)
    candidates, unique_rows = split_by_bloom_filter(
        df, df.groupBy(key_hash(keys)).count().filter("count > 1"), keys
    )
    return unique_rows.unionByName(deduplicate(candidates, keys, order))


def top_k(df: DataFrame, order: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the top ``k`` rows. Each task keeps its local top ``k``, which avoids a full sort."""
    return df.orderBy(*order).limit(k)


def with_rank(
    summary: DataFrame, order: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Add a 1-based row number to a small summary, such as a top 20 or one row per store.

    This runs in one task. Use ``running.with_sequence_number`` for inputs that grow with the data.
    """
    return summary.withColumn(
        name, F.row_number().over(Window.orderBy(*order)).cast("bigint")
    )
