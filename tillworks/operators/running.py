"""Skew-safe cumulative window calculations over a key's full history.

A window partitioned by the key alone would sort all rows of a hot key in a single task. Here the
history is split into consecutive *blocks*, such as days:

1. each block is aggregated to one summary row;
2. a window over those summaries computes the state carried into each block from earlier ones;
3. that state is prepended as a *carry-in* row (``_is_opener``), and the blocks run in parallel.

``blocks`` must be monotonic in the row order: a later row never falls in an earlier block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillworks.functions.columns import ColumnOrName, as_column, coalesce_zero
from tillworks.scratch import materialize


class BlockedHistory:
    """Rows partitioned into blocks, with window specs within and across those blocks."""

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        blocks: Sequence[ColumnOrName],
    ) -> None:
        block_cols = {f"_block_{n}": as_column(block) for n, block in enumerate(blocks)}
        self._columns = df.columns
        self.rows = df.withColumns({**block_cols, "_is_opener": F.lit(False)})
        self.block_keys = [*keys, *block_cols]
        self.across_blocks = Window.partitionBy(*keys).orderBy(*block_cols)
        self.in_block = Window.partitionBy(*self.block_keys).orderBy(
            F.desc("_is_opener"), *order
        )

    def opened_by(self, carry_in: DataFrame) -> DataFrame:
        """Union the input rows with the carry-in rows, which ``in_block`` sorts first."""
        flagged = carry_in.withColumn("_is_opener", F.lit(True))
        return self.rows.unionByName(flagged, allowMissingColumns=True)

    def finish(self, df: DataFrame, *result_cols: str) -> DataFrame:
        """Drop carry-in rows and temporary columns, keeping the input columns and ``result_cols``."""
        return df.filter(~F.col("_is_opener")).select(*self._columns, *result_cols)


def with_sequence_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    blocks: Sequence[ColumnOrName],
    name: str,
) -> DataFrame:
    """Add a 1-based row number within each key. Null keys form one group."""
    history = BlockedHistory(df, keys, order, blocks)
    preceding_count = F.sum("count").over(_preceding_window(history.across_blocks))
    carry_in = (
        history.rows.groupBy(*history.block_keys)
        .count()
        .select(*history.block_keys, preceding_count.alias("_rows"))
        .dropna(subset="_rows")
    )
    row_number = F.sum(F.coalesce("_rows", F.lit(1))).over(
        _cumulative_window(history.in_block)
    )
    return history.finish(
        history.opened_by(carry_in).withColumn(name, row_number), name
    )


def with_global_rank(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add a global 1-based row number. Blocks are sampled range partitions, so many ties are safe."""
    partitioned = materialize(
        df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    )
    return with_sequence_number(partitioned, [], order, ["_range"], name).drop("_range")


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    blocks: Sequence[ColumnOrName],
    value: str,
    name: str,
) -> DataFrame:
    """Add the running maximum of ``value`` per key, ignoring nulls.

    For a struct whose first field is its timestamp, this forward fills the latest value.
    """
    history = BlockedHistory(df, keys, order, blocks)
    carry_in = (
        history.rows.groupBy(*history.block_keys)
        .agg(F.max(value).alias(value))
        .withColumn(value, F.max(value).over(_preceding_window(history.across_blocks)))
        .filter(F.col(value).isNotNull())
    )
    running_max = F.max(value).over(_cumulative_window(history.in_block))
    return history.finish(
        history.opened_by(carry_in).withColumn(name, running_max), name
    )


def with_floored_balance(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    blocks: Sequence[ColumnOrName],
    delta: str,
) -> DataFrame:
    """Compute a running balance from signed deltas, starting at 0 and floored at 0.

    Adds ``balance``, ``applied_delta`` (the part of the delta that took effect) and
    ``is_latest``. A null delta counts as 0.

    The recurrence ``max(0, previous + delta)`` needs no iteration: the balance equals the running
    sum minus the running minimum of that sum, whenever that minimum is negative.
    """
    history = BlockedHistory(df, keys, order, blocks)
    in_block = _cumulative_window(history.in_block)
    preceding_blocks = _preceding_window(history.across_blocks)
    running_sum = F.sum(coalesce_zero(delta)).over(in_block)

    carry_in = (
        history.rows.withColumn("_sum", running_sum)
        .groupBy(*history.block_keys)
        .agg(F.sum(coalesce_zero(delta)).alias("_net"), F.min("_sum").alias("_low"))
        .withColumn("_sum", coalesce_zero(F.sum("_net").over(preceding_blocks)))
        .select(
            *history.block_keys,
            _floor_adjusted_sum(
                F.min(F.col("_sum") + F.col("_low")).over(preceding_blocks)
            ).alias(delta),
            _is_last_row(history.across_blocks).alias("_is_last_block"),
        )
    )
    balances = (
        history.opened_by(carry_in)
        .withColumn("_sum", running_sum)
        .withColumn("balance", _floor_adjusted_sum(F.min("_sum").over(in_block)))
        .withColumns(
            {
                "applied_delta": F.col("balance")
                - F.lag("balance").over(history.in_block),
                "is_latest": F.first("_is_last_block").over(in_block)
                & _is_last_row(history.in_block),
            }
        )
    )
    return history.finish(balances, "applied_delta", "balance", "is_latest")


def _floor_adjusted_sum(running_min: Column) -> Column:
    return F.col("_sum") - F.least(running_min, F.lit(0))


def _is_last_row(window: WindowSpec) -> Column:
    return F.lead(F.lit(False), default=True).over(window)


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
