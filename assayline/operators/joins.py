"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_ROW_LIMIT = 1_000_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def lookup_join(
    facts: DataFrame, dimension: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join a possibly skewed fact table to a dimension with unique keys. Null keys never match.

    Spark broadcasts the dimension if its measured size allows. Otherwise both sides are shuffled
    and adaptive query execution (AQE) splits skewed partitions across tasks. AQE does this only
    when both inputs come directly from a shuffle, which is not the case for a dimension just
    aggregated by the join keys. Using ``<=>`` partitions by derived keys, forcing that shuffle.
    """
    non_null_dimension = dimension.filter(
        " AND ".join(f"{key} IS NOT NULL" for key in keys)
    )
    return null_safe_join(facts, non_null_dimension, keys, how)


def broadcast_if_small(
    df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Count the rows and add a broadcast hint if within ``row_limit``. Assumes narrow rows."""
    return F.broadcast(df) if df.count() <= row_limit else df


def filter_to_fact_keys(dimension: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """Semi-join the dimension to the fact keys, broadcasting small key sets to avoid a shuffle."""
    return dimension.join(
        broadcast_if_small(facts.select(key).distinct()), key, "left_semi"
    )


def build_shared_key_bitmap(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Build a hashed bitmap of the keys present in both DataFrames, shuffling only key columns.

    Keys may hash to the same bit, so the bitmap has a bounded size and can always be broadcast.
    """
    shared_keys = null_safe_join(
        left.select(*keys), right.select(*keys), keys, "left_semi"
    )
    word_index, bit_mask = _bitmap_position(keys)
    return shared_keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )


def split_by_key_bitmap(
    df: DataFrame, bitmap: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible bitmap matches and definite non-matches, without a shuffle.

    Only the possible matches need an exact join. Key types must match those used for the bitmap.
    """
    word_index, bit_mask = _bitmap_position(keys)
    joined = df.join(F.broadcast(bitmap), word_index == F.col("_word"), "left")
    might_match = F.coalesce(F.col("_bits").bitwiseAND(bit_mask), F.lit(0)) != 0
    candidates = joined.filter(might_match)
    unmatched = joined.filter(~might_match)
    return candidates.drop(*bitmap.columns), unmatched.drop(*bitmap.columns)


def _bitmap_position(keys: Sequence[str]) -> tuple[Column, Column]:
    """Return the index of a key's 64-bit word in the bitmap and its bit mask within that word."""
    bit_index = f"pmod(xxhash64({', '.join(keys)}), {64 * BROADCAST_ROW_LIMIT})"
    return F.expr(f"{bit_index} DIV 64"), F.expr(
        f"shiftleft(1L, int({bit_index} % 64))"
    )


def find_orphan_keys(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return non-null child keys missing from ``parents``, as ``orphan_id`` with a ``row_count``.

    Both sides are reduced to one row per key before the join to avoid skew.
    """
    key_not_null = f"{key} IS NOT NULL"
    child_counts = children.filter(key_not_null).groupBy(key).count()
    orphans = child_counts.join(
        parents.filter(key_not_null).select(key).distinct(), key, "left_anti"
    )
    return orphans.toDF("orphan_id", "row_count")
