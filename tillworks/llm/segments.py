"""Find all maximal-scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class _Candidate(NamedTuple):
    start: int
    end: int
    low: float
    high: float
    lower_before: int


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return ``(start, end, score)`` for each maximal-scoring segment, with ``end`` exclusive.

    A segment is maximal if neither extending nor trimming it improves its score. Each candidate
    stores the prefix sums at its start (``low``) and end (``high``). A new candidate is merged with
    everything back to the nearest one with a smaller ``low``, provided that one also has a smaller
    ``high``. The ``lower_before`` back-pointers to those candidates keep the search linear.
    """
    prefix_sums = np.concatenate(([0.0], np.cumsum(scores)))
    candidates: list[_Candidate] = []
    for i in np.flatnonzero(scores > 0).tolist():
        start = i
        low = float(prefix_sums[i])
        high = float(prefix_sums[i + 1])
        while True:
            prev = len(candidates) - 1
            while prev >= 0 and candidates[prev].low >= low:
                prev = candidates[prev].lower_before
            if prev < 0 or candidates[prev].high >= high:
                break
            start = candidates[prev].start
            low = candidates[prev].low
            del candidates[prev:]
        candidates.append(_Candidate(start, i + 1, low, high, prev))
    return [
        (segment.start, segment.end, segment.high - segment.low)
        for segment in candidates
    ]
