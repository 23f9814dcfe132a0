"""Ranking, top-N and share-of-total operators.

``dense_rank_within`` and ``share_within`` are plain window functions for reports with inherently
small groups (e.g. states or categories per month). ``with_dense_rank`` and ``with_percent_rank``
match the results of Spark's window functions and scale to groups of any size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayline.functions.columns import Expression, as_column, alias_columns
from assayline.operators.joins import null_safe_join

# Log-scale buckets: each bucket's width is about 0.1% of the magnitude of its values.
BUCKETS_PER_LOG_UNIT = 1024


def dense_rank_within(value_col: str, *group_cols: str) -> Column:
    """Return the descending dense rank of a value within a small group."""
    return F.dense_rank().over(
        Window.partitionBy(*group_cols).orderBy(F.desc(value_col))
    )


def share_within(value: Expression, *group_cols: str) -> Column:
    """Return a value's share of the total within a small group, or null if the total is zero."""
    column = as_column(value)
    return F.try_divide(column, F.sum(column).over(Window.partitionBy(*group_cols)))


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, with a 1-based row number in ``place``.

    Spark limits each input partition to ``n`` rows per group before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {n}")


def top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows, with a 1-based row number in a leading ``place`` column."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(row_number.alias("place"), "*")


def with_dense_rank(
    df: DataFrame, value_col: str, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add the descending dense rank of a numeric column within each group, with nulls last.

    The input is scanned more than once, so pass a stored or materialized DataFrame.
    """
    weights = _compute_cumulative_weights(df, value_col, group_cols, "DESC", weight="1")
    ranks = weights.select(
        *group_cols, value_col, *alias_columns(**{output_col: "int(_ahead + 1)"})
    )
    return null_safe_join(df, ranks, [*group_cols, value_col], "inner")


def with_percent_rank(
    df: DataFrame, value_col: str, output_col: str, *group_cols: str
) -> DataFrame:
    """Add the ascending percent rank of a numeric column within each group, with nulls first.

    The input is scanned more than once, so pass a stored or materialized DataFrame.
    """
    weights = _compute_cumulative_weights(
        df, value_col, group_cols, "ASC", weight="count(*)"
    )
    percent_rank = "coalesce(try_divide(_ahead, _total - 1), 0)"
    ranks = weights.select(
        *group_cols, value_col, *alias_columns(**{output_col: percent_rank})
    )
    return null_safe_join(df, ranks, [*group_cols, value_col], "inner")


def _compute_cumulative_weights(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    direction: str,
    weight: str,
) -> DataFrame:
    """Return each distinct value with its preceding weight (``_ahead``) and group ``_total``.

    This avoids sorting a whole group in one task. Ties are aggregated before the first shuffle.
    The distinct values are then split into narrow buckets that are summed independently, so the
    group-wide running sum sees only one total per bucket. The bucket depends only on the value,
    which keeps the assignment deterministic across task retries.
    """
    bucket_expr = (
        f"signum({value_col}) * floor(log1p(abs({value_col})) * {BUCKETS_PER_LOG_UNIT})"
    )
    weights = df.groupBy(*group_cols, value_col).agg(
        *alias_columns(_weight=weight, _range=bucket_expr)
    )

    bucket_keys = [*group_cols, "_range"]
    partition_clause = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
    offsets = (
        weights.groupBy(*bucket_keys)
        .agg(*alias_columns(_size="sum(_weight)"))
        .selectExpr(
            *bucket_keys,
            f"sum(_size) OVER ({partition_clause} ORDER BY _range {direction}) - _size AS _offset",
            f"sum(_size) OVER ({partition_clause}) AS _total",
        )
    )
    running_sum = f"sum(_weight) OVER (PARTITION BY {', '.join(bucket_keys)} ORDER BY {value_col} {direction})"
    within_bucket = weights.selectExpr(
        *bucket_keys, value_col, f"{running_sum} - _weight AS _within"
    )
    return null_safe_join(within_bucket, offsets, bucket_keys, "inner").selectExpr(
        *group_cols, value_col, "_offset + _within AS _ahead", "_total"
    )
