"""Helpers for line-based text. Parsers add a typed ``record`` and, if rejected, a ``reason``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into ``source_file`` and ``line`` columns, one row per line."""
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("line")
    )


def get_accepted_records(parsed_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the flattened records of accepted lines, along with ``extra_columns``."""
    return parsed_df.filter(F.isnull("reason")).select("record.*", *extra_columns)


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text and rejection reason."""
    return parsed_df.filter(F.isnotnull("reason")).drop("record")


def drop_accepted_line_text(parsed_df: DataFrame) -> DataFrame:
    """Null out the raw text of accepted lines to save space when persisting the parsed result."""
    return parsed_df.withColumn("line", F.when(F.isnotnull("reason"), F.col("line")))
