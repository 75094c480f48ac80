"""Test the relational operators against brute-force results on data with skew, ties and nulls."""

from __future__ import annotations

import math
import random
import statistics
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support.compare import sort_rows, collect_by_key, rows
from tests.support.plans import (
    NO_AUTO_OPTIMIZATION_CONF,
    assert_scalable_plan,
    configured,
    get_physical_plan,
)
from tests.support.raw_data import parse_ts
from tests.support.work import observed
from tillworks.operators import summaries
from tillworks.operators.hierarchy import find_ancestors
from tillworks.operators.joins import (
    asof_join,
    band_join,
    broadcast_if_small,
    two_sided_salted_join,
    range_join,
    rollup_children,
    salted_join,
    skew_safe_join,
)
from tillworks.operators.quantiles import BAND_BITS, exact_median, exact_quantiles
from tillworks.operators.ranking import deduplicate
from tillworks.operators.running import (
    with_floored_balance,
    with_global_rank,
    with_sequence_number,
)

KEYS = ["hot"] * 5 + ["a", "b", "", None]
START = parse_ts("2025-03-01")


@pytest.fixture
def chance() -> random.Random:
    return random.Random(11)


def random_timestamp(rng: random.Random):
    return (
        None
        if rng.random() < 0.05
        else START + timedelta(minutes=30 * rng.randrange(300))
    )


def test_sequence_numbers_are_contiguous_across_blocks(spark, chance):
    records = [(n, chance.choice(KEYS), chance.randrange(12)) for n in range(400)]
    key_counts, expected = Counter(), {}
    for row_id, key, _ in sorted(records, key=lambda row: (row[2], row[0])):
        key_counts[key] += 1
        expected[row_id] = key_counts[key]

    df = spark.createDataFrame(records, "id int, key string, day int")
    numbered_df = with_sequence_number(
        df, ["key"], ["day", "id"], [F.floor(F.col("day") / 3)], "n"
    )
    assert numbered_df.columns == ["id", "key", "day", "n"]
    assert collect_by_key(numbered_df, "id", "n") == expected


def test_unused_sequence_number_adds_no_shuffle(spark):
    df = spark.range(10).withColumn("key", F.col("id") % 2)
    assert "Exchange" not in get_physical_plan(
        with_sequence_number(df, ["key"], ["id"], ["id"], "n").drop("n")
    )


@pytest.mark.parametrize("block_days", [1, 5, 100])
def test_floored_balance_matches_sequential_replay(spark, chance, block_days):
    deltas = [None, *range(-9, 8)]
    movements = [
        (n, chance.choice(KEYS), chance.randrange(30), chance.choice(deltas))
        for n in range(400)
    ]
    balances, latest_ids, expected = Counter(), {}, {}
    for movement_id, key, _, delta in sorted(
        movements, key=lambda row: (row[2], row[0])
    ):
        balance = max(0, balances[key] + (delta or 0))
        expected[movement_id] = (balance - balances[key], balance)
        balances[key], latest_ids[key] = balance, movement_id

    df = spark.createDataFrame(movements, "id int, key string, day int, delta bigint")
    blocks = [F.floor(F.col("day") / block_days)]
    balance_df = with_floored_balance(df, ["key"], ["day", "id"], blocks, "delta")
    assert collect_by_key(
        balance_df, "id", "applied_delta", "balance", "is_latest"
    ) == {
        movement_id: (*values, movement_id in latest_ids.values())
        for movement_id, values in expected.items()
    }


def test_asof_join_matches_brute_force(spark, chance):
    lookback = timedelta(hours=6)
    left_rows = [(n, chance.choice(KEYS), random_timestamp(chance)) for n in range(300)]
    right_rows = [
        (n, chance.choice(KEYS), random_timestamp(chance)) for n in range(200)
    ]
    expected = {}
    for left_id, left_key, left_ts in left_rows:
        matches = [
            (right_ts, right_id)
            for right_id, right_key, right_ts in right_rows
            if None not in (left_key, left_ts, right_ts)
            and left_key == right_key
            and left_ts - lookback <= right_ts <= left_ts
        ]
        if matches:
            expected[left_id] = max(matches)

    joined_df = asof_join(
        spark.createDataFrame(
            left_rows, "left_id int, key string, left_at timestamp_ntz"
        ),
        spark.createDataFrame(
            right_rows, "right_id int, key string, right_at timestamp_ntz"
        ),
        ["key"],
        "left_at",
        "right_at",
        lookback,
    )
    assert "Join" not in get_physical_plan(joined_df)
    assert collect_by_key(joined_df, "left_id", "right_at", "right_id") == expected


def test_range_join_matches_brute_force(spark, chance):
    periods = [
        (n, random_timestamp(chance), random_timestamp(chance)) for n in range(30)
    ]
    points = [(n, random_timestamp(chance)) for n in range(200)]
    joined_df = range_join(
        spark.createDataFrame(
            periods, "period int, since timestamp_ntz, till timestamp_ntz"
        ),
        spark.createDataFrame(points, "point int, at timestamp_ntz"),
        "since",
        "till",
        "at",
        bucket_days=2,
    )
    assert_scalable_plan(joined_df)
    assert rows(joined_df, "period", "point") == [
        (period, point)
        for period, start, end in periods
        for point, timestamp in points
        if None not in (start, end, timestamp) and start <= timestamp < end
    ]


def test_skew_safe_join_splits_skewed_partition_unlike_plain_join(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    facts_df = spark.range(0, 60_000, numPartitions=8).select(
        key, F.md5(F.col("id").cast("string"))
    )
    totals_df = spark.range(60_000).groupBy((F.col("id") % 50_000).alias("key")).count()
    cluster_like_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with configured(spark, cluster_like_conf):
        plain_df = facts_df.join(totals_df, "key", "left")
        skew_safe_df = skew_safe_join(facts_df, totals_df, ["key"])
        assert sort_rows(skew_safe_df.collect()) == sort_rows(plain_df.collect())
        assert "skew=true" in get_physical_plan(skew_safe_df)
        assert "skew=true" not in get_physical_plan(plain_df)


def test_lookup_is_broadcast_only_when_small(spark):
    def get_join_plan(lookup_rows: int) -> str:
        return get_physical_plan(
            spark.range(10).join(broadcast_if_small(spark.range(lookup_rows)), "id")
        )

    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in get_join_plan(100)
        assert "Broadcast" not in get_join_plan(10_000_000)


def test_deduplicate_applies_partial_group_limit_before_shuffle(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 2), (None, 3), (None, 4)], "key string, n int"
    )
    deduped_df = deduplicate(df, ["key"], [F.desc("n")])
    assert "1, Partial" in get_physical_plan(deduped_df)
    assert rows(deduped_df) == [(None, 4), ("a", 2)]


def test_rollup_children_returns_zeros_for_parents_without_children(spark):
    children_df = spark.createDataFrame(
        [(0, 5), (0, 6), (1, None), (9, 1)], "id bigint, n int"
    )
    aggregations = {"children": F.count("*"), "n": F.sum("n")}
    assert rows(rollup_children(spark.range(3), children_df, ["id"], aggregations)) == [
        (0, 2, 11),
        (1, 1, 0),
        (2, 0, 0),
    ]


def test_exact_quantiles_match_brute_force(spark, chance):
    band_width = 2**BAND_BITS
    groups = {
        "wide": [chance.randrange(-9 * band_width, 9 * band_width) for _ in range(200)],
        "tied": [chance.randrange(3) for _ in range(101)],
        "middle between bands": [1, band_width - 1, 5 * band_width, 6 * band_width],
        None: [7],
    }
    records = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    df = spark.createDataFrame(
        [*records, ("only null", None)], "key string, value bigint"
    )
    counts_df = df.groupBy("key", "value").count()

    fractions = [0.1, 0.5, 0.75, 1.0]
    quantiles_df = exact_quantiles(counts_df, ["key"], "value", fractions)
    assert rows(quantiles_df, "key", "fraction", "lower") == sort_rows(
        (group, fraction, sorted(values)[math.ceil(fraction * len(values)) - 1])
        for group, values in groups.items()
        for fraction in fractions
    )
    assert collect_by_key(
        exact_median(counts_df, ["key"], "value", "median"), "key", "median"
    ) == {group: statistics.median(values) for group, values in groups.items()}


def test_find_ancestors_handles_deep_hierarchies_and_cycles(spark):
    parents = {f"chain{n}": f"chain{n + 1}" for n in range(12)}
    parents |= {"tail": "x", "x": "y", "y": "z", "z": "x", "loop": "loop", "root": None}
    expected = set()
    for node in parents:
        ancestor = node
        while ancestor in parents and (node, ancestor) not in expected:
            expected.add((node, ancestor))
            ancestor = parents[ancestor]

    nodes_df = spark.createDataFrame(list(parents.items()), "id string, parent string")
    assert rows(find_ancestors(nodes_df, "id", "parent", "above")) == sorted(expected)


def test_summarize_by_dimensions_excludes_nulls_only_from_their_dimension(spark):
    df = spark.createDataFrame(
        [("a", 1), (None, 1), ("a", None)], "colour string, size int"
    )
    summary_df = summaries.summarize_by_dimensions(
        df, {"colour": "colour", "size": "size"}, {"n": F.count("*")}
    )
    assert rows(summary_df) == [
        ("colour", "a", 2),
        ("overall", "all", 3),
        ("size", "1", 2),
    ]


def test_single_row_dataframes_combine_without_cross_join(spark):
    single_row_df = spark.range(5, 6).toDF("some")
    empty_df = spark.range(0).toDF("none")
    combined_df = summaries.attach_scalars(
        spark.range(2), summaries.combine_summaries(single_row_df, empty_df)
    )
    assert_scalable_plan(combined_df)
    assert rows(combined_df) == [(0, 5, None), (1, 5, None)]


def test_count_rows_includes_empty_dataframes(spark):
    counts_df = summaries.count_rows(
        {"none": spark.range(0), "some": spark.range(3)}, "frame", "n"
    )
    assert rows(counts_df) == [("none", 0), ("some", 3)]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_plain_join(spark, chance, how):
    skewed_df = spark.createDataFrame(
        [(chance.choice(KEYS), n) for n in range(2000)], "key string, n int"
    )
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4)], "key string, m int"
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert rows(salted_join(skewed_df, lookup_df, "key", "n", how)) == rows(
            skewed_df.join(lookup_df, "key", how)
        )


def test_two_sided_salted_join_splits_hot_keys_on_either_side(spark):
    def make_skewed_df(id_col: str, hot_key: int):
        key_expr = f"case when id % 3 = 0 then {hot_key} when id % 100 = 1 then 7 when id > 2 then id end"
        return spark.range(9000).selectExpr(f"{key_expr} as key", f"id as {id_col}")

    left_df = make_skewed_df("n", hot_key=4)
    right_df = make_skewed_df("m", hot_key=5)
    with configured(spark, NO_AUTO_OPTIMIZATION_CONF), observed(spark) as job_metrics:
        actual = rows(two_sided_salted_join(left_df, right_df, "key", "n", "m"))
    assert actual == rows(left_df.join(right_df, "key"))
    assert job_metrics.busiest_share(least_rows=9000) < 0.1


def test_band_join_picks_highest_lower_bound_at_or_below_value(spark, chance):
    lower_bounds = chance.sample(range(-(10**6), 10**6), 40)
    values = [
        None,
        -(10**7),
        *lower_bounds[:5],
        *(chance.randrange(-(10**6), 10**6) for _ in range(200)),
    ]
    joined_df = band_join(
        spark.createDataFrame([(value,) for value in values], "value long"),
        spark.createDataFrame([(bound,) for bound in lower_bounds], "start long"),
        "value",
        "start",
    )
    assert rows(joined_df) == sort_rows(
        (
            value,
            max(
                (b for b in lower_bounds if value is not None and b <= value),
                default=None,
            ),
        )
        for value in values
    )


def test_global_rank_has_no_gaps_across_range_partitions(spark):
    tied_scores_df = spark.range(3000).withColumn(
        "score", F.least(F.col("id") % 50, F.lit(20))
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_rows = rows(
            with_global_rank(tied_scores_df, ["score", "id"], "place"),
            "score",
            "id",
            "place",
        )
    assert [rank for _, _, rank in ranked_rows] == list(range(1, 3001))


def test_range_join_does_not_broadcast_very_long_periods(spark):
    periods_df = spark.sql(
        "select timestamp_ntz '2025-01-01' as a, timestamp_ntz '9999-01-01' as b"
    )
    points_df = spark.sql("select timestamp_ntz '2030-01-01' as t")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = range_join(periods_df, points_df, "a", "b", "t")
        assert joined_df.count() == 1 and "Broadcast" not in get_physical_plan(
            joined_df
        )
