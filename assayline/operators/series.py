"""Lags, rolling statistics and smoothing over keyed time series."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from assayline.functions.columns import Expression, as_column, alias_columns
from assayline.functions.dates import month_number

# Windows up to this many rows are cheaper to rescan than to merge from subwindows.
SHORT_WINDOW_SIZE = 8
EMPTY_MOMENTS = "struct(0D AS n, 0D AS mean, 0D AS squares)"

# Rows per smoothing block; small enough that the weights within a block do not overflow.
SMOOTHING_BLOCK_SIZE = 256


@dataclass(frozen=True)
class TimeSeriesSpec:
    """Window operations on time series partitioned by ``keys`` and ordered by ``time``.

    A series must have at most one row per day. This bounds its length, so it fits in one task
    regardless of the DataFrame's size. All operations partition by the same keys, so chained
    operations share a single shuffle.
    """

    keys: tuple[str, ...]
    time: str

    @property
    def whole(self) -> WindowSpec:
        """Unbounded window over all rows of a series."""
        return Window.partitionBy(*self.keys)

    @property
    def so_far(self) -> WindowSpec:
        """Expanding window from the start of the series through the current row."""
        return self.whole.orderBy(self.time).rowsBetween(Window.unboundedPreceding, 0)

    def trailing(self, window_size: int) -> WindowSpec:
        """Return a rolling window of up to ``window_size`` rows, ending at the current row."""
        return self.whole.orderBy(self.time).rowsBetween(
            1 - window_size, Window.currentRow
        )

    def lag(self, value: str, offset: int = 1) -> Column:
        """Return the value ``offset`` rows earlier, regardless of time gaps."""
        return F.expr(f"lag({value}, {offset}) {self._over()}")

    def lead(self, value: str, offset: int = 1) -> Column:
        """Return the value ``offset`` rows later, regardless of time gaps."""
        return F.expr(f"lead({value}, {offset}) {self._over()}")

    def months_earlier(self, value: Expression, months: int) -> Column:
        """Lag a monthly series by exactly ``months`` calendar months; null for a missing month."""
        return self.periods_earlier(value, month_number(self.time), months)

    def periods_earlier(
        self, value: Expression, period: Expression, offset: int
    ) -> Column:
        """Return the value from the row whose ``period`` number is exactly ``offset`` lower."""
        period_col = as_column(period)
        lag_window = self.whole.orderBy(period_col).rangeBetween(-offset, -offset)
        return F.when(period_col.isNotNull(), F.max(as_column(value)).over(lag_window))

    def with_rolling_max(
        self, df: DataFrame, value: str, window_size: int, output_col: str
    ) -> DataFrame:
        """Add the rolling maximum over the trailing ``window_size`` rows.

        Spark rescans a sliding window for every row. Taking the maximum of short blocks, and then
        of the blocks that cover the window, costs about ``2 * sqrt(window_size)`` steps instead of
        ``window_size``.
        """
        block_size = math.isqrt(window_size)
        offsets = [
            *range(0, window_size - block_size, block_size),
            window_size - block_size,
        ]
        block_maxima = df.selectExpr(
            "*", f"max({value}) {self._over(last=block_size)} AS _block"
        )
        rolling_max = F.array_max(
            F.array(*(self.lag("_block", offset) for offset in offsets))
        )
        return block_maxima.withColumn(output_col, rolling_max).drop("_block")

    def with_rolling_stddev(
        self, df: DataFrame, value: str, window_sizes: Mapping[str, int]
    ) -> DataFrame:
        """Add a rolling sample standard deviation column per window size, ignoring nulls.

        A window's moments are merged from two or three subwindows, so a 63-row window reuses the
        21-row results. This is several times cheaper than rescanning and as numerically stable.
        """
        moments_df, stddev_exprs = df, []
        for output_col, window_size in window_sizes.items():
            moments_df = self._with_moments(moments_df, value, window_size)
            count = f"_last_{window_size}.n"
            squares = f"_last_{window_size}.squares"
            stddev_exprs.append(
                f"IF({count} > 1, sqrt({squares} / ({count} - 1)), NULL) AS {output_col}"
            )
        return moments_df.selectExpr(*df.columns, *stddev_exprs)

    def _with_moments(self, df: DataFrame, value: str, window_size: int) -> DataFrame:
        """Add ``_last_<window_size>``: the rolling count, mean and sum of squared deviations."""
        output_col = f"_last_{window_size}"
        if output_col in df.columns:
            return df
        num_subwindows = next(
            (count for count in (3, 2) if window_size % count == 0), None
        )
        if num_subwindows is None or window_size <= SHORT_WINDOW_SIZE:
            over = self._over(last=window_size)
            count = f"double(count({value}) {over})"
            return df.selectExpr(
                "*",
                f"struct({count} AS n, coalesce(avg({value}) {over}, 0) AS mean,"
                f" coalesce(var_pop({value}) {over}, 0) * {count} AS squares) AS {output_col}",
            )
        subwindow_size = window_size // num_subwindows
        subwindow_col = f"_last_{subwindow_size}"
        lagged_moments = {
            f"{output_col}_{i}": f"lag({subwindow_col}, {i * subwindow_size}, {EMPTY_MOMENTS}) {self._over()}"
            for i in range(1, num_subwindows)
        }
        return (
            self._with_moments(df, value, subwindow_size)
            .select("*", *alias_columns(**lagged_moments))
            .selectExpr(
                "*",
                f"{_merge_moments([subwindow_col, *lagged_moments])} AS {output_col}",
            )
        )

    def with_wilder_average(
        self, df: DataFrame, value: str, window_size: int, output_col: str
    ) -> DataFrame:
        """Add Wilder's moving average of a non-null column.

        The average is seeded with a simple mean at row ``window_size`` and then follows
        ``((window_size - 1) * previous + value) / window_size``. This recurrence unrolls to a sum
        of geometrically decaying terms, computed as a scaled running total within each block plus
        a carry from earlier blocks. It uses the full history and runs entirely in the JVM.
        """
        if window_size < 2:
            raise ValueError("A smoothing span needs at least two rows.")
        decay = (window_size - 1) / window_size
        row_number, step = F.col("_row"), F.col("_step")
        numbered = df.withColumn("_row", F.row_number().over(self.so_far)).withColumns(
            {
                "_block": F.floor((row_number - 1) / SMOOTHING_BLOCK_SIZE).cast("int"),
                "_step": (row_number - 1) % SMOOTHING_BLOCK_SIZE + 1,
                "_impulse": F.when(row_number > window_size, F.col(value) / window_size)
                .when(row_number == window_size, F.avg(value).over(self.so_far))
                .otherwise(0.0),
            }
        )

        decay_weight = F.pow(decay, step)
        block_window = Window.partitionBy(*self.keys, "_block").orderBy(self.time)
        block_sum = (
            F.sum(F.col("_impulse") / decay_weight).over(block_window) * decay_weight
        )
        block_ends = F.collect_list(
            F.when(step == SMOOTHING_BLOCK_SIZE, F.col("_in_block"))
        )
        carry = F.aggregate(
            F.slice("_block_ends", 1, "_block"),
            F.lit(0.0),
            lambda acc, block_end: acc * decay**SMOOTHING_BLOCK_SIZE + block_end,
        )
        average = F.when(
            row_number >= window_size, F.col("_in_block") + carry * decay_weight
        )
        return (
            numbered.withColumn("_in_block", block_sum)
            .withColumn("_block_ends", block_ends.over(self.so_far))
            .select(*df.columns, average.alias(output_col))
        )

    def run_number(self, end_condition: str) -> Column:
        """Return an ID per run of consecutive rows; a row matching ``end_condition`` ends a run."""
        return F.expr(
            f"count_if({end_condition}) {self._over()} - int({end_condition})"
        )

    def _over(self, *extra_keys: str, last: int | None = None) -> str:
        keys = ", ".join([*self.keys, *extra_keys])
        partition_clause = f"PARTITION BY {keys}" if keys else ""
        frame_clause = f"ROWS {last - 1} PRECEDING" if last else ""
        return f"OVER ({partition_clause} ORDER BY {self.time} {frame_clause})"


def _merge_moments(moment_cols: list[str]) -> str:
    """Build SQL that merges the moments of adjacent subwindows (Chan, Golub and LeVeque, 1979).

    Every term in the sum of squares is non-negative, which avoids catastrophic cancellation.
    """
    count = " + ".join(f"{col}.n" for col in moment_cols)
    total = " + ".join(f"{col}.n * {col}.mean" for col in moment_cols)
    ss_within = " + ".join(f"{col}.squares" for col in moment_cols)
    ss_between = " + ".join(
        f"{a}.n * {b}.n * ({a}.mean - {b}.mean) * ({a}.mean - {b}.mean)"
        for a, b in combinations(moment_cols, 2)
    )
    divisor = f"greatest({count}, 1)"
    return (
        f"struct({count} AS n, ({total}) / {divisor} AS mean,"
        f" {ss_within} + ({ss_between}) / {divisor} AS squares)"
    )
