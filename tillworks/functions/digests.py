"""Compact hash digests that reduce shuffle size for values needed only in equality checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGEST_COLUMNS = ("digest_high", "digest_low")


def compute_digest(*columns: str) -> list[Column]:
    """Return ``DIGEST_COLUMNS``: a null-safe 96-bit digest from two independent hash functions.

    The probability of any collision among a billion distinct values is about 1 in 10^11.
    """
    # Spark's hash functions skip nulls, so (null, 'a') and ('a', null) would otherwise collide.
    inputs = [expr for name in columns for expr in (F.col(name), F.isnull(name))]
    return [
        hash_fn(*inputs).alias(name)
        for hash_fn, name in zip((F.xxhash64, F.hash), DIGEST_COLUMNS)
    ]
