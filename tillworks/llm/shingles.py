"""Compute word n-gram (shingle) sets and order their shingles globally, rarest first."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillworks.llm.tasks import (
    to_list_array,
    doc_id,
    map_rows,
    map_slices,
    find_run_boundaries,
    text_bytes,
)
from tillworks.operators.summaries import union_all
from tillworks.scratch import SaveFn

MAX_HOT_SHINGLES = 500_000
MAX_PASSES = 3
_MIN_BUCKETS_PER_PASS = 32
_HOT_BUCKET_FRACTION = 0.002
_HOT_MIN_SAMPLE_COUNT = 30
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LEVEL_SHIFT = 56
_HOT_LEVEL = 127
_POSTINGS_SCHEMA = "bucket long, set_ids array<long>, members array<long>"


def compute_shingle_set(text: bytes, n: int) -> tuple[int, np.ndarray]:
    """Return a 64-bit fingerprint of the text's ``n``-word shingle set, and its sorted hashes.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``n`` words
    yields a single shingle containing all of them, and a text with no words yields none.
    """
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    n_shingles = max(len(word_hashes) - n + 1, min(len(word_hashes), 1))
    hashes = np.zeros(n_shingles, np.uint64)
    for offset in range(min(n, len(word_hashes))):
        hashes = hashes * _HASH_MULTIPLIER + word_hashes[offset : offset + n_shingles]
    hashes = np.sort(hashes.view(np.int64))
    distinct_hashes = hashes[find_run_boundaries(hashes)[:-1]]
    return xxh3_64_intdigest(distinct_hashes.tobytes()) - 2**63, distinct_hashes


def compute_shingle_profiles(docs: DataFrame, n: int) -> DataFrame:
    """Return ``doc_id``, ``set_id`` and ``n_shingles`` per row. Equal sets share a ``set_id``."""

    def compute_profile(text: bytes) -> tuple[int, int]:
        set_id, shingles = compute_shingle_set(text, n)
        return set_id, len(shingles)

    return map_rows(
        docs,
        compute_profile,
        "set_id long, n_shingles long",
        [text_bytes()],
        [doc_id()],
    )


def find_shared_tokens(
    docs: DataFrame, n: int, n_postings: int, postings_per_bucket: int, save: SaveFn
) -> DataFrame:
    """Return ``set_id`` and sorted ``tokens`` for each distinct set that overlaps another.

    Each token identifies one shingle, and rarer shingles get smaller tokens. Shingles unique to one
    set would sort first, but are omitted because they cannot contribute to an overlap.
    ``n_postings`` is the sum of all set sizes, and each task processes about
    ``postings_per_bucket`` postings at a time.

    The full postings are several times larger than the input text. When there are many buckets,
    they are therefore processed in a few passes over the documents, and each pass materializes its
    shared shingles before the next one starts.
    """
    n_buckets = max(1, math.ceil(n_postings / postings_per_bucket))
    hot_keys_bc = docs.sparkSession.sparkContext.broadcast(
        _detect_hot_shingles(docs, n, postings_per_bucket)
    )
    n_passes = min(MAX_PASSES, max(1, n_buckets // _MIN_BUCKETS_PER_PASS))

    def assign_tokens(bucket: pa.Table) -> pa.Table:
        set_ids, tokens = _assign_token_ids(bucket, n_buckets, hot_keys_bc.value)
        return pa.table(_packed(set_ids % n_buckets, set_ids, tokens))

    def build_pass(pass_idx: int) -> DataFrame:
        postings = map_slices(
            docs.select(text_bytes()),
            lambda batch: _partition_shingles(
                batch, n, range(pass_idx, n_buckets, n_passes), hot_keys_bc.value
            ),
            _POSTINGS_SCHEMA,
        )
        return postings.groupBy("bucket").applyInArrow(assign_tokens, _POSTINGS_SCHEMA)

    pass_dfs = [build_pass(pass_idx) for pass_idx in range(n_passes)]
    tokens = union_all(map(save, pass_dfs)) if n_passes > 1 else pass_dfs[0]
    return tokens.groupBy("bucket").applyInArrow(
        _group_tokens_by_set, "set_id long, tokens array<long>"
    )


def _detect_hot_shingles(
    docs: DataFrame, n: int, postings_per_bucket: int
) -> np.ndarray:
    """Sample the documents to find hot keys: shingles frequent enough to skew a bucket.

    The choice of hot keys affects load balancing only, never correctness.
    """
    sample_modulus = max(
        1, round(postings_per_bucket * _HOT_BUCKET_FRACTION / _HOT_MIN_SAMPLE_COUNT)
    )
    sample_df = docs.filter(
        F.pmod(F.xxhash64("doc_id"), F.lit(sample_modulus)) == 0
    ).select(text_bytes())

    def count_shingles(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        shingle_sets = [
            compute_shingle_set(text, n)[1] for text in batch["text"].to_pylist()
        ]
        return np.unique(np.concatenate(shingle_sets), return_counts=True)

    hot_keys_df = (
        map_slices(sample_df, count_shingles, "shingle long, sightings long")
        .groupBy("shingle")
        .agg(F.sum("sightings").alias("sightings"))
        .filter(F.col("sightings") >= _HOT_MIN_SAMPLE_COUNT)
        .orderBy(F.desc("sightings"), "shingle")
        .limit(MAX_HOT_SHINGLES)
    )
    return np.sort(np.array([row.shingle for row in hot_keys_df.collect()], np.int64))


def _partition_shingles(
    batch: pa.RecordBatch, n: int, pass_buckets: range, hot_keys: np.ndarray
) -> list:
    """Hash-partition shingles into ``pass_buckets.stop`` buckets and keep those in this pass.

    Identical sets within a batch are deduplicated. Hot shingles are partitioned by set id instead,
    to avoid skew.
    """
    shingle_sets = dict(
        compute_shingle_set(text, n) for text in batch["text"].to_pylist()
    )
    shingles = np.concatenate(list(shingle_sets.values()))
    set_ids = np.repeat(
        np.array(list(shingle_sets), np.int64),
        [len(hashes) for hashes in shingle_sets.values()],
    )
    buckets = (
        np.where(_isin_sorted(shingles, hot_keys), set_ids, shingles)
        % pass_buckets.stop
    )
    in_pass = buckets % pass_buckets.step == pass_buckets.start
    return _packed(buckets[in_pass], set_ids[in_pass], shingles[in_pass]).columns


def _packed(
    buckets: np.ndarray, set_ids: np.ndarray, members: np.ndarray
) -> pa.RecordBatch:
    """Pack postings into one row per bucket, as one row per posting is several times larger."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    offsets = find_run_boundaries(buckets[order])
    list_arrays = [
        to_list_array(offsets, column[order]) for column in (set_ids, members)
    ]
    return pa.record_batch(
        [buckets[order[offsets[:-1]]], *list_arrays], ["bucket", "set_ids", "members"]
    )


def _flatten_postings(bucket: pa.Table) -> list[np.ndarray]:
    return [
        pc.list_flatten(bucket[column]).to_numpy() for column in ("set_ids", "members")
    ]


def _group_tokens_by_set(bucket: pa.Table) -> pa.Table:
    set_ids, tokens = _flatten_postings(bucket)
    order = np.lexsort((tokens, set_ids))
    offsets = find_run_boundaries(set_ids[order])
    columns = [set_ids[order[offsets[:-1]]], to_list_array(offsets, tokens[order])]
    return pa.table(columns, ["set_id", "tokens"])


def _assign_token_ids(
    bucket: pa.Table, n_buckets: int, hot_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the set ids and tokens of the bucket's shared postings.

    A token holds the shingle's log frequency in its high bits and a unique id in its low bits.
    """
    set_ids, shingles = _flatten_postings(bucket)
    order = np.argsort(shingles)
    shingles, set_ids, _ = _filter_shared_postings(
        shingles[order], set_ids[order], hot_keys
    )

    order = np.lexsort((set_ids, shingles))
    shingles = shingles[order]
    set_ids = set_ids[order]
    distinct_idx = np.union1d(
        find_run_boundaries(shingles)[:-1], find_run_boundaries(set_ids)[:-1]
    )
    shingles, set_ids, frequency = _filter_shared_postings(
        shingles[distinct_idx], set_ids[distinct_idx], hot_keys
    )

    frequency_levels = (3 * np.log2(frequency)).astype(np.int64)
    unique_ids = np.arange(len(frequency)) * n_buckets + bucket["bucket"][0].as_py()
    return set_ids, np.where(
        _isin_sorted(shingles, hot_keys),
        _HOT_LEVEL << _LEVEL_SHIFT | np.searchsorted(hot_keys, shingles),
        np.repeat(frequency_levels << _LEVEL_SHIFT | unique_ids, frequency),
    )


def _filter_shared_postings(
    shingles: np.ndarray, set_ids: np.ndarray, hot_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keep the postings whose shingle is hot or occurs more than once.

    The input must be sorted by shingle. Also returns the frequency of each retained shingle.
    """
    offsets = find_run_boundaries(shingles)
    frequency = np.diff(offsets)
    is_shared = (frequency > 1) | _isin_sorted(shingles[offsets[:-1]], hot_keys)
    mask = np.repeat(is_shared, frequency)
    return shingles[mask], set_ids[mask], frequency[is_shared]


def _isin_sorted(values: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    if not len(sorted_keys):
        return np.zeros(len(values), bool)
    return sorted_keys.take(np.searchsorted(sorted_keys, values), mode="clip") == values
