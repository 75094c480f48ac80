"""Helpers for inspecting physical plans and data files."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

UNSCALABLE_PLAN_PATTERN = (
    r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|collect_list"
)
# Disable automatic broadcast joins and, on small tables, AQE partition splitting and coalescing.
NO_AUTO_OPTIMIZATION_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan. After an action, it shows the final adaptive plan."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def assert_scalable_plan(df: DataFrame) -> None:
    assert not re.findall(UNSCALABLE_PLAN_PATTERN, get_physical_plan(df))


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def files_by_partition(table_path: str) -> dict[str, set[str]]:
    """Return the data file names of each partition. Rewriting a partition changes these names."""
    return {
        directory.name.split("=")[1]: {
            file.name for file in directory.glob("*.parquet")
        }
        for directory in Path(table_path).glob("*=*")
    }
