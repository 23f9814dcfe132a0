"""Deterministic hash-based sampling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
MANTISSA_BITS = 53


def in_sample(key_col: str, fraction: float, seed: int = DEFAULT_SEED) -> Column:
    """Return a predicate that selects each key independently with probability ``fraction``.

    Selection is based on a hash of the seed and key. Unlike ``DataFrame.sample``, it is stable
    across partitioning and task retries, and tables sampled on the same key keep matching rows.
    """
    key_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), key_col), 64 - MANTISSA_BITS
    )
    return key_hash < round(fraction * 2**MANTISSA_BITS)
