"""Exact substring deduplication using a distributed sparse suffix array.

Sorting a suffix for every byte would shuffle hundreds of times the corpus size. Instead, each
window of ``min_bytes`` selects one content-defined anchor (a minimizer), so identical windows
select the same anchor. Only the suffixes at anchors are sorted, along with their left context:

1. Filter out anchors whose suffix has a unique prefix, since their windows cannot be duplicates.
2. Range-partition the remaining suffixes into buckets by prefix, using sampled splitters.
3. Within each bucket, sort the suffixes and their reversed left contexts with multikey quicksort.
   A window is a duplicate if two anchors match on its right part in the forward order and on its
   left part in the reverse order.
4. A frequent prefix can span several buckets, so compare the windows at both ends of each bucket
   across bucket boundaries, using 128-bit digests.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tillworks.llm.grouping import ROW_KEY, row_key
from tillworks.llm.suffix_sorting import SortedSuffixes
from tillworks.llm.tasks import (
    to_list_array,
    doc_id,
    map_rows,
    map_slices,
    find_run_boundaries,
    text_bytes,
)
from tillworks.scratch import materialize

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(0xFFFFFFFF)
_WINDOW_BATCH_SIZE = 1 << 17
_MAX_RANGES = 100_000
_SHIFTS_PER_CORE = 16
_LOCATIONS_FIELD = (
    "places array<struct<row_id: long, row_hash: int, anchor: int, run: int>>"
)
_SUFFIXES_SCHEMA = f"ahead binary, behind binary, {_LOCATIONS_FIELD}, is_copied boolean"
_FINDINGS_SCHEMA = f"core binary, findings array<struct<{_LOCATIONS_FIELD}, behind int, ahead int, digest binary>>"


@dataclass(frozen=True)
class _WindowSpec:
    """Sliding windows of ``size`` bytes, each with at least ``lead`` bytes from its anchor on."""

    size: int

    @property
    def lead(self) -> int:
        return min(64, (self.size + 1) // 2)

    def anchors(self, text: bytes) -> Iterator[tuple[int, bytes, bytes, int]]:
        """Yield each anchor, the suffix and left context that its windows cover, and its ``run``.

        Periodic text produces the same context at consecutive anchors. Only the first is yielded,
        and its ``run`` is the distance in bytes to the last one.
        """
        for context, group in groupby(self._stretches(text), key=itemgetter(1, 2)):
            first = next(group)[0]
            yield first, *context, max(
                (anchor for anchor, _, _ in group), default=first
            ) - first

    def _stretches(self, text: bytes) -> Iterator[tuple[int, bytes, bytes]]:
        for offset in range(0, len(text) - self.size + 1, _WINDOW_BATCH_SIZE):
            chunk = text[offset : offset + _WINDOW_BATCH_SIZE + self.size - 1]
            window_anchors = self._choices(chunk)
            bounds = find_run_boundaries(window_anchors)
            anchors = window_anchors[bounds[:-1]].tolist()
            for anchor, (start, stop) in zip(anchors, pairwise(bounds.tolist())):
                yield offset + anchor, chunk[anchor : stop - 1 + self.size], chunk[
                    start:anchor
                ]

    def _choices(self, text: bytes) -> np.ndarray:
        """Return each window's anchor: the leftmost position with the minimum n-gram hash."""
        n_positions = len(text) - self.lead + 1
        n_candidates = self.size - self.lead + 1
        ngrams = np.ndarray(n_positions, "<u8", text + bytes(8), strides=(1,))
        hashes = (ngrams << np.uint64(8 * max(8 - self.lead, 0))) * _HASH_MULTIPLIER
        minima = hashes & ~_POSITION_MASK | np.arange(n_positions, dtype=np.uint64)
        width = 1
        while width < n_candidates:
            step = min(width, n_candidates - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        return minima & _POSITION_MASK


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 400, bucket_suffixes: int = 20_000
) -> DataFrame:
    """Remove duplicate substrings of at least ``min_bytes`` from every document.

    Returns one row per input row, with ``doc_id``, ``n_bytes``, the ``kept`` bytes and the
    ``removed`` spans.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_bytes`` that also occurs
    at another position in any document, including overlapping occurrences in the same one. All
    occurrences are removed, and duplicates are detected on the original input. Spans are maximal,
    half-open byte ranges. They may split a multibyte character, so ``kept`` is binary.
    ``bucket_suffixes`` is the target number of suffixes per bucket and does not affect the result.

    Null text is treated as empty, and text shorter than ``min_bytes`` is unchanged. Each row is a
    separate document regardless of its id, so duplicate rows count as matches of each other.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    window_spec = _WindowSpec(min_bytes)
    keyed_docs = docs.select(*row_key(), doc_id(), text_bytes())
    candidates = materialize(_find_candidate_anchors(keyed_docs, window_spec))
    n_suffixes = candidates.agg(F.sum(F.size("anchors"))).first()[0] or 0

    suffixes = map_slices(
        keyed_docs.join(candidates, ROW_KEY),
        lambda batch: _extract_suffixes(batch, window_spec),
        _SUFFIXES_SCHEMA,
    )
    prefix = F.substring("ahead", 1, window_spec.lead)
    n_partitions = min(max(1, math.ceil(n_suffixes / bucket_suffixes)), _MAX_RANGES)
    partitioned = suffixes.repartitionByRange(
        n_partitions, prefix, F.xxhash64("ahead", "behind")
    )
    schema = to_arrow_schema(StructType.fromDDL(_FINDINGS_SCHEMA))

    def find_partition_repeats(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch(2 * bucket_suffixes, batches):
            yield from _find_bucket_repeats(_SuffixBucket(batch, window_spec), schema)

    # Sort by prefix so that a partition too large for memory can be split into several buckets.
    matches = partitioned.sortWithinPartitions(prefix).mapInArrow(
        find_partition_repeats, _FINDINGS_SCHEMA
    )
    spans = (
        _confirm_repeats(matches)
        .select(F.inline("places"), "behind", "ahead")
        .groupBy(*ROW_KEY)
        .agg(
            F.expr("collect_set(array(anchor - behind, anchor + run + ahead)) AS spans")
        )
    )
    return map_rows(
        keyed_docs.join(spans, ROW_KEY, "left"),
        _remove_spans,
        "n_bytes long, kept binary, removed array<struct<start: long, end: long>>",
        ["text", "spans"],
        ["doc_id"],
    )


def _find_candidate_anchors(
    keyed_docs: DataFrame, window_spec: _WindowSpec
) -> DataFrame:
    """Return each document's ``anchors`` whose prefix hash is shared with another anchor."""
    occurrences = map_slices(
        keyed_docs.select(*ROW_KEY, "text"),
        lambda batch: _extract_anchors(batch, window_spec),
        "lead long, row_id long, row_hash int, anchor int, is_first boolean, is_alone boolean",
    )
    # Only the first occurrence in each slice has to be compared across slices. Salt the rest by
    # row id to avoid skew on hot prefixes.
    prefix_window = Window.partitionBy(
        "lead", F.when(~F.col("is_first"), F.col("row_id"))
    )
    return (
        occurrences.withColumn("slices", F.count("*").over(prefix_window))
        .where("NOT is_alone OR slices > 1")
        .groupBy(*ROW_KEY)
        .agg(F.collect_set("anchor").alias("anchors"))
    )


def _extract_anchors(batch: pa.RecordBatch, window_spec: _WindowSpec) -> list:
    records, counts = [], Counter()
    for row_id, row_hash, text in zip(
        *(column.to_pylist() for column in batch.columns)
    ):
        for anchor, suffix, _, run in window_spec.anchors(text):
            prefix_hash = xxh3_64_intdigest(suffix[: window_spec.lead]) - 2**63
            records.append(
                (prefix_hash, row_id, row_hash, anchor, prefix_hash not in counts)
            )
            counts[prefix_hash] += 2 if run else 1
    return records and [*zip(*records), [counts[record[0]] == 1 for record in records]]


def _extract_suffixes(batch: pa.RecordBatch, window_spec: _WindowSpec) -> list:
    """Return each distinct context around a candidate anchor, with all of its locations."""
    locations: dict[tuple[bytes, bytes], list] = {}
    for row in batch.to_pylist():
        candidates = set(row["anchors"])
        for anchor, suffix, left_context, run in window_spec.anchors(row["text"]):
            if anchor in candidates:
                location = row["row_id"], row["row_hash"], anchor, run
                locations.setdefault((suffix, left_context), []).append(location)
    is_duplicate = [len(group) > 1 or group[0][-1] > 0 for group in locations.values()]
    return locations and [*zip(*locations), list(locations.values()), is_duplicate]


def _rebatch(
    batch_size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of ``batch_size``, preserving order. The last may be smaller."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while buffer.num_rows > batch_size:
            yield buffer.slice(0, batch_size)
            buffer = buffer.slice(batch_size)
    if buffer:
        yield buffer


def _find_bucket_repeats(
    bucket: _SuffixBucket, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield how far the duplicated text extends to the left and right of each anchor in a bucket.

    A match with a digest is a single boundary window, and is only confirmed if another bucket
    also contains it. These windows are grouped by their common substring (``core``), so one
    comparison can rule out several of them.
    """

    def build_batch(
        cores: list, sizes: list[int], rows: Sequence[int], *extra_columns
    ) -> pa.RecordBatch:
        fields = list(schema.field("findings").type.value_type)
        columns = [bucket.places.take(np.array(rows, int)), *extra_columns]
        matches = pa.record_batch(columns, schema=pa.schema(fields)).to_struct_array()
        return pa.record_batch(
            [cores, to_list_array(np.cumsum([0, *sizes]), matches)], schema=schema
        )

    rows, left_lengths, right_lengths = bucket.repeats()
    yield build_batch(
        [None] * len(rows),
        [1] * len(rows),
        rows,
        left_lengths,
        right_lengths,
        [None] * len(rows),
    )
    for by_core in bucket.boundary_windows():
        sizes = [len(windows) for windows in by_core.values()]
        yield build_batch(
            list(by_core), sizes, *zip(*chain.from_iterable(by_core.values()))
        )


class _SuffixBucket:
    """A bucket of sorted suffixes.

    A window is identified by its ``shift``: the number of bytes from its start to its anchor.
    """

    def __init__(self, suffixes: pa.RecordBatch, window_spec: _WindowSpec) -> None:
        self.places = suffixes["places"]
        self._is_copied = suffixes["is_copied"].to_numpy(zero_copy_only=False)
        self._size = window_spec.size
        self._lead = window_spec.lead
        self._ahead = suffixes["ahead"].to_pylist()
        self._behind = suffixes["behind"].to_pylist()
        self._forward = SortedSuffixes(self._ahead, self._size)
        self._backward = SortedSuffixes(
            [text[::-1] for text in self._behind], self._size
        )
        self._first_shift = self._size - self._forward.lengths
        self._last_shift = self._backward.lengths

    def repeats(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of rows with duplicates, and the left and right length of each match.

        All of an anchor's windows contain it, so the duplicated ones form one contiguous span.
        """
        left_lengths = np.where(self._is_copied, self._backward.lengths, 0)
        right_lengths = np.where(self._is_copied, self._forward.lengths, 0)
        min_shift = self._size - self._forward.longest_matches()
        max_shift = self._backward.longest_matches()
        for shift in range(self._size - self._lead + 1):
            rows = np.flatnonzero((min_shift <= shift) & (shift <= max_shift))
            _, inverse, counts = np.unique(
                self._window_classes(shift)[rows],
                return_inverse=True,
                return_counts=True,
            )
            repeated = rows[counts[inverse] > 1]
            left_lengths[repeated] = np.maximum(left_lengths[repeated], shift)
            right_lengths[repeated] = np.maximum(
                right_lengths[repeated], self._size - shift
            )
        rows = np.flatnonzero(right_lengths)
        return rows, left_lengths[rows], right_lengths[rows]

    def boundary_windows(
        self,
    ) -> Iterator[dict[bytes, list[tuple[int, int, int, bytes]]]]:
        """Yield the distinct windows whose anchor prefix may also occur in an adjacent bucket.

        Windows are yielded a few shifts at a time, keyed by the digest of their core: the
        substring common to those shifts.
        """
        boundary_prefixes = tuple(
            self._ahead[row][: self._lead] for row in self._forward.order[[0, -1]]
        )
        is_boundary = np.array(
            [suffix.startswith(boundary_prefixes) for suffix in self._ahead]
        )
        all_shifts = range(self._size - self._lead + 1)
        for first_shift in all_shifts[::_SHIFTS_PER_CORE]:
            shifts = all_shifts[first_shift : first_shift + _SHIFTS_PER_CORE]
            by_core = defaultdict(list)
            for shift in shifts:
                for row in self._one_of_each_window(is_boundary, shift):
                    window = self._window(row, shift)
                    core = window[
                        shift - first_shift : self._size - (shifts[-1] - shift)
                    ]
                    candidate = row, shift, self._size - shift, xxh3_128_digest(window)
                    by_core[xxh3_128_digest(core)].append(candidate)
            if by_core:
                yield by_core

    def _one_of_each_window(self, row_mask: np.ndarray, shift: int) -> np.ndarray:
        rows = np.flatnonzero(
            row_mask & (self._first_shift <= shift) & (shift <= self._last_shift)
        )
        return rows[np.unique(self._window_classes(shift)[rows], return_index=True)[1]]

    def _window_classes(self, shift: int) -> np.ndarray:
        right_ids = self._forward.classes(self._size - shift)
        left_ids = self._backward.classes(shift)
        return right_ids * (len(right_ids) + 1) + left_ids

    def _window(self, row: int, shift: int) -> bytes:
        left_context = self._behind[row]
        return (
            left_context[len(left_context) - shift :]
            + self._ahead[row][: self._size - shift]
        )


def _confirm_repeats(grouped_matches: DataFrame) -> DataFrame:
    """Return within-bucket matches, plus boundary windows that occur in at least two buckets."""

    def filter_local_or_shared(
        df: DataFrame, digest_col: str, salt_col: str
    ) -> DataFrame:
        is_local = F.col(digest_col).isNull()
        digest_window = Window.partitionBy(
            digest_col, F.when(is_local, F.xxhash64(salt_col))
        )
        with_counts = df.withColumn("buckets", F.count("*").over(digest_window))
        return with_counts.where(is_local | (F.col("buckets") > 1))

    matches = filter_local_or_shared(grouped_matches, "core", "findings").select(
        F.inline("findings")
    )
    return filter_local_or_shared(matches, "digest", "places")


def _remove_spans(
    text: bytes, spans: list[list[int]] | None
) -> tuple[int, bytes, list[tuple]]:
    merged: list[list[int]] = []
    for start, end in sorted(spans or ()):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    bounds = [0, *chain.from_iterable(merged), len(text)]
    kept_bytes = b"".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
    return len(text), kept_bytes, list(map(tuple, merged))
