"""Tests for the shuffle and storage size of table builds and data quality checks."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from tests.support.compare import collect_by_key
from tests.support.work import observed
from tillworks.quality.checks import Relationship, Unique
from tillworks.quality.report import build_quality_report

NUM_KEYS = 20_000


def make_long_keys_df(spark, start: int, end: int):
    key = F.sha2(F.col("id").cast("string"), 512).alias("key")
    return spark.range(start, end, numPartitions=1).select(key)


def test_keys_are_shuffled_once_in_compact_form_regardless_of_child_table_count(spark):
    tables = {
        "parent": make_long_keys_df(spark, 0, NUM_KEYS).union(
            make_long_keys_df(spark, 0, 2)
        )
    }
    checks = [Unique("parent", "parent", ("key",))]
    for n in range(7):
        child_df = make_long_keys_df(spark, n, NUM_KEYS + n)
        tables[f"child{n}"] = child_df.union(
            make_long_keys_df(spark, NUM_KEYS, NUM_KEYS + n)
        )
        checks.insert(0, Relationship(f"child{n}", f"child{n}", "key", "parent"))
    with observed(spark) as metrics:
        report = build_quality_report(spark, tables.get, checks)
    expected = {"parent": 2} | {f"child{n}": 2 * n for n in range(7)}
    assert collect_by_key(report.results, "check_name", "failures") == expected
    assert metrics.shuffled_rows < 1.5 * len(tables) * NUM_KEYS
    assert sum(metrics.shuffled_bytes) < 40 * len(tables) * NUM_KEYS


def test_id_tables_are_stored_compactly_unless_session_overrides_codec(spark, store):
    def write_and_measure_bytes(table_name: str) -> int:
        store.replace(table_name, make_long_keys_df(spark, 0, NUM_KEYS))
        return sum(
            file.stat().st_size
            for file in Path(store.path(table_name)).glob("*.parquet")
        )

    codec_key = "spark.sql.parquet.compression.codec"
    default_codec_bytes = write_and_measure_bytes("compact")
    spark.conf.set(codec_key, "snappy")
    try:
        assert default_codec_bytes < 0.7 * write_and_measure_bytes("as_asked")
    finally:
        spark.conf.unset(codec_key)
