"""Exact integer quantiles, computed without collecting a group's values in one task.

Spark's ``percentile`` and ``median`` hold all distinct values of a group in one buffer. Here the
value counts are bucketed into bands of adjacent values. Cumulative band totals identify the band
that contains the target rank, and only that band is searched.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BAND_BITS = 12


def exact_quantiles(
    counts: DataFrame, by: Sequence[str], value: str, fractions: Sequence[float]
) -> DataFrame:
    """Return one row per group and ``fraction``, with the lower and upper quantile values.

    ``counts`` holds the ``count`` of each value per group. It is read twice, so materialize it first
    if it is expensive. ``lower`` is the smallest value with at least that fraction of the group's
    non-null values at or below it, and ``upper`` is the smallest with strictly more. Their mean at
    0.5 is the median. Groups with no non-null values are omitted.
    """
    histogram = counts.filter(F.col(value).isNotNull()).withColumns(
        {"_group": F.struct(F.lit(0), *by), "_band": F.shiftright(value, BAND_BITS)}
    )
    group_window = Window.partitionBy("_group")
    target_fractions = F.lit([Decimal(str(fraction)) for fraction in fractions])
    rank_in_band = F.col("fraction") * F.col("_total") - (
        F.col("_through") - F.col("_size")
    )
    target_bands = (
        histogram.groupBy("_group", "_band")
        .agg(F.sum("count").alias("_size"))
        .withColumn("_through", F.sum("_size").over(group_window.orderBy("_band")))
        .withColumn("_total", F.sum("_size").over(group_window))
        .withColumn("fraction", F.explode(target_fractions))
        .withColumn("_rank", rank_in_band)
        .filter(F.col("_rank").between(0, F.col("_size")))
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("_group", "_band", "fraction").orderBy(value)
    )
    return (
        histogram.join(target_bands, ["_group", "_band"])
        .withColumn("_seen", cumulative_count)
        .groupBy(*by, F.col("fraction").cast("double").alias("fraction"))
        .agg(
            F.min(F.when(F.col("_seen") >= F.col("_rank"), F.col(value))).alias(
                "lower"
            ),
            F.min(F.when(F.col("_seen") > F.col("_rank"), F.col(value))).alias("upper"),
        )
    )


def exact_median(
    counts: DataFrame, by: Sequence[str], value: str, name: str
) -> DataFrame:
    """Return each group's median as a double, averaging the two middle values for an even count."""
    median_bounds = exact_quantiles(counts, by, value, [0.5])
    return median_bounds.select(
        *by, ((F.col("lower") + F.col("upper")) / 2).alias(name)
    )
