"""Date spine and date dimension models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.dates import calendar_parts
from tillworks.functions.text import surrogate_key
from tillworks.operators.joins import rollup_children

SPINE_START_DATE = date(2000, 1, 1)
SPINE_END_DATE = date(2030, 1, 1)


def time_spine(
    spark: SparkSession, start: date = SPINE_START_DATE, end: date = SPINE_END_DATE
) -> DataFrame:
    """Generate one ``date_day`` row per day from ``start`` (inclusive) to ``end`` (exclusive)."""
    offsets = spark.range((end - start).days)
    return offsets.select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day")
    )


def dim_date(spine: DataFrame) -> DataFrame:
    """Build the date dimension with a hashed surrogate key and calendar attributes."""
    return spine.withColumns(
        {"date_id": surrogate_key("date_day"), **calendar_parts("date_day")}
    )


def with_order_counts(dates: DataFrame, orders: DataFrame) -> DataFrame:
    """Add the store order count to each date, with 0 for days without sales."""
    order_dates = orders.select(F.col("ordered_at").alias("date_day"))
    return rollup_children(
        dates, order_dates, ["date_day"], {"order_count": F.count("*")}
    )
