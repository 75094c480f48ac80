"""Tests for how often the clickstream merge and backfill shuffle full event rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.support.compare import assert_matches_reference_sql, collect_by_key, rows
from tests.support.plans import NO_AUTO_OPTIMIZATION_CONF, configured
from tests.support.raw_data import parse_ts
from tests.support.wide_events import URL_BYTES, make_wide_events
from tests.support.work import observed
from tillworks.functions.digests import compute_digest
from tillworks.operators import joins
from tillworks.operators.ranking import deduplicate_sparse, deduplicate
from tillworks.plans.clickstream import FACT_COLUMNS, FACT_TABLE
from tillworks.queries import loading


def test_merge_shuffles_events_twice_and_backfill_once(spark, raw, store, monkeypatch):
    monkeypatch.setattr(joins, "SMALL_LOOKUP_BYTES", 0)
    initial_ts = parse_ts("2025-03-02")
    late_ts = parse_ts("2025-03-09")
    payload_bytes = 600 * URL_BYTES
    raw.add(
        "raw_sessions", *({"id": f"s{n}", "customer_id": f"c{n}"} for n in range(50))
    )
    raw.add(
        "raw_web_events",
        *make_wide_events(range(600), initial_ts),
        *make_wide_events(range(3), initial_ts),
    )
    raw.add(
        "raw_web_events",
        *make_wide_events(range(600, 601), initial_ts, session_id="slow"),
    )
    with configured(spark, NO_AUTO_OPTIMIZATION_CONF), observed(spark) as merge_metrics:
        loading.web_event_incremental_merge(spark, raw.dir, store.folder, [None])

    raw.add("raw_sessions", {"id": "slow", "customer_id": "c1"})
    raw.add(
        "raw_web_events",
        *make_wide_events(range(1), initial_ts, loaded_at=late_ts, page_url=None),
        *make_wide_events(range(1, 2), late_ts),
        *make_wide_events(range(700, 701), parse_ts("2025-03-01"), loaded_at=late_ts),
    )
    with configured(spark, NO_AUTO_OPTIMIZATION_CONF), observed(
        spark
    ) as backfill_metrics:
        repairs_df = loading.web_event_late_backfill(spark, raw.dir, store.folder)
    expected = {"e0": "stale", "e1": "stale", "e600": "stale", "e700": "missing"}
    assert collect_by_key(repairs_df, "event_id", "problem") == expected
    backfilled_df = store.read(FACT_TABLE).select(*FACT_COLUMNS)
    assert_matches_reference_sql(backfilled_df, "web_event_full_refresh", raw.dir)
    assert sum(merge_metrics.shuffled_bytes) < 2.5 * payload_bytes
    assert sum(backfill_metrics.shuffled_bytes) < 1.5 * payload_bytes


def test_saturated_bloom_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(joins, "SMALL_LOOKUP_BYTES", 0)
    monkeypatch.setattr(joins, "BLOOM_WORDS", 2)
    df = spark.range(500).withColumn("key", F.expr("nullif(id % 450, 7)"))
    dedup_args = ["key"], [F.desc("id")]
    assert rows(deduplicate_sparse(df, *dedup_args)) == rows(
        deduplicate(df, *dedup_args)
    )
    batch_df = spark.range(40).toDF("key")
    expected_df = df.join(batch_df, "key", "left_anti")
    assert rows(joins.bloom_anti_join(df, batch_df, ["key"])) == rows(expected_df)


def test_digest_distinguishes_nulls_and_column_boundaries(spark):
    values = [(None, "a"), ("a", None), ("", "a"), ("a", ""), ("ab", "c"), ("a", "bc")]
    df = spark.createDataFrame(values * 2, "x string, y string")
    assert df.select(compute_digest("x", "y")).distinct().count() == len(values)
