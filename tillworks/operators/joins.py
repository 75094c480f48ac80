"""Join types that Spark lacks or plans poorly under key skew. Every broadcast is size-bounded."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import coalesce_zero
from tillworks.functions.dates import truncate_to_day, truncate_to_hour
from tillworks.operators.running import forward_fill
from tillworks.operators.summaries import summarize

SMALL_LOOKUP_BYTES = 4 * 1024 * 1024
MAX_BROADCAST_ROWS = 50_000
SAMPLING_INTERVAL = 16
SALTS_PER_PARTITION = 8
BLOOM_WORDS = 1 << 20
BLOOM_BITS_PER_KEY = 4


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size is small enough to broadcast, or to shuffle cheaply."""
    return _estimate_size_bytes(df) <= SMALL_LOOKUP_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a lookup table or top-k result if its estimated size is small.

    Its low key cardinality would skew a shuffle, so the hint applies even when the cluster has
    automatic broadcast joins disabled. A larger DataFrame is returned unchanged.
    """
    return F.broadcast(df) if is_broadcastable(df) else df


def broadcast_if_few_rows(df: DataFrame) -> DataFrame:
    """Add a broadcast hint based on row count, since size estimates ignore exploded rows."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def salted_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    salt_by: str,
    how: str = "left",
    condition: Column | None = None,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join a large ``df`` to ``table``, salting hot keys regardless of the session's skew settings.

    Each key gets a share of a fixed salt budget in proportion to its frequency in a sample of
    ``df``, or of ``sample_from``, a cheaper DataFrame with the same keys. Only keys with multiple
    salts are broadcast, so the budget bounds their number, and only their ``table`` rows are
    replicated. A row's salt is a hash of ``salt_by``. Salting is skipped if Spark will
    auto-broadcast ``table``. ``how`` must be ``left`` or ``inner``.
    """
    join_condition = F.col(key) == F.col("_key")
    if not _is_auto_broadcast(table):
        hot_keys = _find_hot_keys(
            df if sample_from is None else sample_from, key, salt_by
        )
        df = _add_salt(df, hot_keys, key, salt_by, "_salt")
        table = _replicate_per_salt(table, hot_keys, key, "_copy")
        join_condition &= F.col("_salt") == F.col("_copy")
    if condition is not None:
        join_condition &= condition
    joined = df.join(table.withColumnRenamed(key, "_key"), join_condition, how)
    return joined.drop("_key", "_salt", "_copy")


def two_sided_salted_join(
    left: DataFrame, right: DataFrame, key: str, left_salt_by: str, right_salt_by: str
) -> DataFrame:
    """Inner join two materialized tables whose join key may be skewed on either or both sides.

    Each side is salted as in ``salted_join`` and replicated for the other side's salts, so the
    row pairs of a hot key are distributed over a grid of tasks.
    """
    if _is_auto_broadcast(left) or _is_auto_broadcast(right):
        return left.join(right, key)
    left_hot_keys = _find_hot_keys(left, key, left_salt_by)
    right_hot_keys = _find_hot_keys(right, key, right_salt_by)
    left = _replicate_per_salt(
        _add_salt(left, left_hot_keys, key, left_salt_by, "_x"),
        right_hot_keys,
        key,
        "_y",
    )
    right = _replicate_per_salt(
        _add_salt(right, right_hot_keys, key, right_salt_by, "_y"),
        left_hot_keys,
        key,
        "_x",
    )
    return left.join(right, [key, "_x", "_y"]).drop("_x", "_y")


def key_hash(keys: Sequence[str]) -> Column:
    """Return the non-null ``key_hash`` column that ``split_by_bloom_filter`` expects."""
    return F.xxhash64(*keys).alias("key_hash")


def split_by_bloom_filter(
    df: DataFrame, key_hashes: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches for ``key_hashes`` and non-matches, without shuffling it.

    Broadcasts a Bloom filter of at most ``BLOOM_WORDS`` 64-bit words. The false positive rate is
    1 in 200 at four million hashes and rises beyond that. Rows with the same key always end up
    in the same output.
    """

    def get_word_and_mask(hash_expr: str) -> tuple[Column, Column]:
        bit_positions = (
            f"int(shiftright({hash_expr}, {6 * n}) & 63)"
            for n in range(BLOOM_BITS_PER_KEY)
        )
        mask = F.expr(
            " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
        )
        return F.expr(f"shiftrightunsigned({hash_expr}, 32) % {BLOOM_WORDS}"), mask

    word_index, mask = get_word_and_mask("key_hash")
    bloom_filter = F.broadcast(
        key_hashes.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    word_index, mask = get_word_and_mask(f"xxhash64({', '.join(keys)})")
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(bloom_filter, might_contain, "left_semi"), df.join(
        bloom_filter, might_contain, "left_anti"
    )


def bloom_prefilter(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter ``df`` to the keys in ``other``, plus a few false positives, without shuffling it."""
    return split_by_bloom_filter(df, other.select(key_hash(keys)), keys)[0]


def bloom_semi_join(
    history: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    save: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Semi join a large ``history`` to a materialized ``batch``, shuffling only possible matches.

    A small batch is broadcast. For a larger one, a Bloom filter selects the candidates for the
    exact join. If ``save`` is given, it materializes the candidates, and the batch keys are
    prefiltered against them so that unmatched keys also skip the shuffle.
    """
    batch_keys = batch.select(*keys)
    if is_broadcastable(batch):
        return history.join(F.broadcast(batch_keys), list(keys), "left_semi")
    candidates = bloom_prefilter(history, batch_keys, keys)
    if save:
        candidates = save(candidates)
        batch_keys = bloom_prefilter(batch_keys, candidates, keys)
    return candidates.join(batch_keys, list(keys), "left_semi")


def bloom_anti_join(
    history: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``history`` rows with no match in ``batch``, shuffling only possible matches."""
    batch_keys = batch.select(*keys)
    if is_broadcastable(batch):
        return history.join(F.broadcast(batch_keys), list(keys), "left_anti")
    candidates, unmatched = split_by_bloom_filter(
        history, batch_keys.select(key_hash(keys)), keys
    )
    return candidates.join(batch_keys, list(keys), "left_anti").unionByName(unmatched)


def skew_safe_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a large ``df`` to a ``table`` that was just aggregated or deduplicated by ``keys``.

    Adaptive query execution splits a skewed partition only if both join inputs come directly from
    a shuffle. A plain join would reuse the aggregation's partitioning and leave the hot key in
    one task. Adding a hash of the keys to the join condition forces a separate shuffle of ``table``.
    """
    hash_col = F.hash(*(F.col(key).cast("string") for key in keys))
    joined = df.withColumn("_key_hash", hash_col).join(
        table.withColumn("_key_hash", hash_col), ["_key_hash", *keys], how
    )
    return joined.drop("_key_hash")


def rollup_children(
    parents: DataFrame,
    children: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add counts and sums over child rows to each parent, defaulting to 0 if it has no children.

    The children are aggregated to one row per key before the join.
    """
    joined = parents.join(summarize(children, keys, measures), list(keys), "left")
    return joined.withColumns({name: coalesce_zero(name) for name in measures})


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    lookback: timedelta,
) -> DataFrame:
    """Join each left row to the latest right row with the same key, at most ``lookback`` earlier.

    Both bounds are inclusive. Unmatched left rows are dropped, and null keys and timestamps never
    match. Ties are broken by the remaining right columns, in column order, descending. The two
    sides are unioned into one timeline, which avoids generating all candidate pairs.
    """
    payload_cols = [
        right_time,
        *(name for name in right.columns if name not in {*keys, right_time}),
    ]
    candidates = right.dropna(subset=[*keys, right_time]).select(
        *keys,
        F.col(right_time).alias("_time"),
        F.lit(False).alias("_is_left"),
        F.struct(*payload_cols).alias("_candidate"),
    )
    timeline = (
        left.dropna(subset=[*keys, left_time])
        .withColumns({"_time": F.col(left_time), "_is_left": F.lit(True)})
        .unionByName(candidates, allowMissingColumns=True)
    )
    matched = forward_fill(
        timeline,
        keys,
        ["_time", "_is_left"],
        [truncate_to_hour("_time")],
        "_candidate",
        "_match",
    )
    is_within_lookback = F.col("_match")[right_time] >= F.col("_time") - F.lit(lookback)
    return matched.filter(F.col("_is_left") & is_within_lookback).select(
        *left.columns, "_match.*"
    )


def band_join(df: DataFrame, bands: DataFrame, value: str, start: str) -> DataFrame:
    """Join each row to the band with the greatest ``start`` less than or equal to its ``value``.

    Both columns must be integers. The distinct values and the bands are unioned and forward filled,
    so either side may be large. A null value, or one below all bands, gets null band columns.
    """
    band_struct = F.struct(start, *(name for name in bands.columns if name != start))
    band_starts = bands.dropna(subset=start).select(
        F.col(start).alias(value), band_struct.alias("_start")
    )
    combined = (
        df.select(value).distinct().unionByName(band_starts, allowMissingColumns=True)
    )
    combined = combined.withColumn("_is_value", F.isnull("_start"))
    filled = forward_fill(
        combined, [], [value, "_is_value"], [F.shiftright(value, 16)], "_start", "_band"
    )
    return df.join(filled.filter("_is_value").select(value, "_band.*"), value, "left")


def range_join(
    periods: DataFrame,
    points: DataFrame,
    start: str,
    end: str,
    time: str,
    bucket_days: int = 7,
) -> DataFrame:
    """Join each point to the periods where ``start <= time < end``. Periods may overlap.

    Each period is exploded into the date buckets it spans, which turns a nested loop join into
    an equi-join. Set ``bucket_days`` close to the typical period length.
    """

    def to_bucket(time_col: str) -> Column:
        return F.floor(F.unix_date(truncate_to_day(time_col)) / bucket_days)

    bucketed_periods = periods.filter(F.col(start) < F.col(end)).withColumn(
        "_bucket", F.explode(F.sequence(to_bucket(start), to_bucket(end)))
    )
    return (
        points.withColumn("_bucket", to_bucket(time))
        .join(broadcast_if_few_rows(bucketed_periods), "_bucket")
        .filter((F.col(start) <= F.col(time)) & (F.col(time) < F.col(end)))
        .drop("_bucket")
    )


def _find_hot_keys(df: DataFrame, key: str, salt_by: str) -> DataFrame:
    """Return each hot key's salt count, capped at its sampled rows so replicas never outnumber pairs."""
    salt_budget = SALTS_PER_PARTITION * _get_sql_conf(df).numShufflePartitions()
    sample = df.filter(F.pmod(F.hash(salt_by), F.lit(SAMPLING_INTERVAL)) == 0)
    key_counts = sample.groupBy(F.col(key).alias("_hot")).count()
    salt_share = F.ceil(
        F.col("count") * salt_budget / key_counts.select(F.sum("count")).scalar()
    )
    salt_count = F.least(salt_share, "count").alias("_salts")
    return F.broadcast(key_counts.select("_hot", salt_count).filter("_salts > 1"))


def _add_salt(
    df: DataFrame, hot: DataFrame, key: str, salt_by: str, name: str
) -> DataFrame:
    """Assign each row one of its key's salts by hashing ``salt_by``."""
    salt = F.pmod(F.xxhash64(salt_by), F.col("_salts"))
    return _with_salt_count(df, hot, key).withColumn(name, salt).drop("_salts")


def _replicate_per_salt(
    df: DataFrame, hot: DataFrame, key: str, name: str
) -> DataFrame:
    """Replicate each row once per salt of its key."""
    salts = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    return _with_salt_count(df, hot, key).withColumn(name, salts).drop("_salts")


def _with_salt_count(df: DataFrame, hot: DataFrame, key: str) -> DataFrame:
    joined = df.join(hot, F.col(key).eqNullSafe(F.col("_hot")), "left")
    return joined.select(*df.columns, F.coalesce("_salts", F.lit(1)).alias("_salts"))


def _is_auto_broadcast(df: DataFrame) -> bool:
    return _estimate_size_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()


def _estimate_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
