"""Longest common subsequence (LCS) alignment of two sequences."""

from __future__ import annotations

from collections.abc import Hashable, Sequence
from itertools import accumulate


def longest_common_subsequence(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[int]:
    """Return the ascending indices in ``left`` of one longest subsequence shared with ``right``."""
    shared = set(left) & set(right)
    positions = [i for i, item in enumerate(left) if item in shared]
    aligned = _hirschberg_align(
        [left[i] for i in positions], [item for item in right if item in shared]
    )
    return [positions[i] for i in aligned]


def _hirschberg_align(left: list, right: list) -> list[int]:
    """Align using Hirschberg's divide-and-conquer algorithm, which avoids a full DP table."""
    if left == right:
        return list(range(len(left)))
    if len(left) <= 1 or not right:
        return [0] if left and left[0] in right else []
    middle = len(left) // 2
    prefix_lengths = _lcs_prefix_lengths(left[:middle], right)
    suffix_lengths = _lcs_prefix_lengths(left[middle:][::-1], right[::-1])[::-1]
    split = max(
        range(len(right) + 1), key=lambda i: prefix_lengths[i] + suffix_lengths[i]
    )
    suffix_indices = _hirschberg_align(left[middle:], right[split:])
    return _hirschberg_align(left[:middle], right[:split]) + [
        middle + i for i in suffix_indices
    ]


def _lcs_prefix_lengths(left: list, right: list) -> list[int]:
    """Return the LCS length of ``left`` and each prefix of ``right``.

    Uses Hyyrö's bit-parallel algorithm, which represents each DP row as a bit vector. An item's
    match mask is stored relative to its first position, so items that occur once take one bit.
    """
    match_masks: dict[Hashable, tuple[int, int]] = {}
    for i, item in enumerate(right):
        offset, mask = match_masks.get(item, (i, 0))
        match_masks[item] = offset, mask | 1 << i - offset
    row = full_mask = (1 << len(right)) - 1
    for item in left:
        offset, mask = match_masks.get(item, (0, 0))
        matched = row & mask << offset
        row = (row + matched | row - matched) & full_mask
    return [
        0,
        *accumulate(int(bit == "0") for bit in reversed(f"{row:0{len(right)}b}")),
    ]
