"""Suffix sorting within a bucket, using multikey quicksort (Bentley and Sedgewick, 1997)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_TOKEN_BYTES = 8


class SortedSuffixes:
    """Sort order and longest common prefix (LCP) array for strings of at most ``depth`` bytes."""

    def __init__(self, suffixes: Sequence[bytes], depth: int) -> None:
        width = -(-depth // _TOKEN_BYTES) * _TOKEN_BYTES + _TOKEN_BYTES
        padded = b"".join(suffix.ljust(width, b"\0") for suffix in suffixes)
        byte_matrix = np.frombuffer(padded, np.uint8).reshape(len(suffixes), width)
        self.lengths = np.fromiter(map(len, suffixes), np.int64)
        tokens = byte_matrix.view(">u8").astype(np.uint64)
        # The last token is all padding. Store the length there to distinguish padding from real
        # zero bytes.
        tokens[:, -1] = self.lengths

        self.order = multikey_quicksort(tokens)
        self._rank = np.argsort(self.order)
        sorted_bytes = byte_matrix[self.order]
        lengths = self.lengths[self.order]
        mismatches = sorted_bytes[1:] != sorted_bytes[:-1]
        mismatches[:, -1] = True
        lcp = np.minimum(
            mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
        )
        self._common_with_previous = np.concatenate(([-1], lcp))

    def longest_matches(self) -> np.ndarray:
        """Return the length of the longest prefix that each string shares with any other.

        The longest match is always adjacent in sort order, so only neighbours are checked.
        """
        lcp_with_next = np.append(self._common_with_previous[1:], -1)
        return np.maximum(self._common_with_previous, lcp_with_next)[self._rank]

    def classes(self, depth: int) -> np.ndarray:
        """Return a group id per string, shared by strings with the same first ``depth`` bytes."""
        return np.cumsum(self._common_with_previous < depth)[self._rank]


def multikey_quicksort(tokens: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a matrix lexicographically.

    Each segment is partitioned three ways around a pivot token, and the equal partition advances
    to the next column. All segments are processed together, so the recursion becomes a vectorized
    loop.
    """
    order = np.arange(len(tokens))
    starts = np.array([0])
    sizes = np.array([len(tokens)])
    columns = np.array([0])
    rng = np.random.default_rng(0)
    while (is_active := (sizes > 1) & (columns < tokens.shape[1])).any():
        starts = starts[is_active]
        sizes = sizes[is_active]
        columns = columns[is_active]
        offsets = np.cumsum(sizes) - sizes
        segment_ids = np.repeat(np.arange(len(sizes)), sizes)
        positions = np.arange(len(segment_ids)) + (starts - offsets)[segment_ids]
        keys = tokens[order[positions], columns[segment_ids]]
        pivots = keys[offsets + rng.integers(sizes)][segment_ids]
        partition_ids = 3 * segment_ids + (keys >= pivots) + (keys > pivots)
        order[positions] = order[positions[np.argsort(partition_ids, kind="stable")]]

        partition_sizes = np.bincount(partition_ids, minlength=3 * len(sizes)).reshape(
            -1, 3
        )
        starts = (
            starts[:, None] + np.cumsum(partition_sizes, axis=1) - partition_sizes
        ).ravel()
        columns = (columns[:, None] + [0, 1, 0]).ravel()
        sizes = partition_sizes.ravel()
    return order
