"""Ratios and aggregates that behave predictably on ties, nulls and empty groups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from assayline.functions.columns import Expression, as_column

NOISE_FLOOR = 1e-9

# The quantile sketch's relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 20_000


def percent_of(numerator: Expression, denominator: Expression) -> Column:
    """Return ``numerator / denominator * 100``, or null if the denominator is null or zero."""
    return F.try_divide(as_column(numerator), as_column(denominator)) * 100


def percent_change(value: Expression, base: Expression) -> Column:
    """Return the percent change from ``base`` to ``value``, or null if the base is null or zero."""
    return percent_of(as_column(value) - as_column(base), base)


def zero_if_negligible(value: Expression) -> Column:
    """Replace floating-point noise (magnitudes below ``NOISE_FLOOR``) with zero."""
    column = as_column(value)
    return F.when(F.abs(column) < NOISE_FLOOR, 0.0).otherwise(column)


def share_where(condition: str) -> Column:
    """Return the fraction of a group's rows matching a condition, excluding null results."""
    return F.expr(f"avg(double({condition}))")


def first_by(value: str, *order_by: str, where: str = "true") -> Column:
    """Return a group's first ``value`` by ascending ``order_by``, among rows matching ``where``.

    Ties are broken by the smallest value, so the result is independent of row order.
    """
    fields = ", ".join([*order_by, f"{value} AS picked"])
    return F.expr(f"(min(struct({fields})) FILTER (WHERE {where})).picked")


def lower_median(value: str) -> Column:
    """Return a group's exact lower median for low-cardinality integers, such as day counts.

    Spark keeps one mergeable counter per distinct value, so memory use depends on cardinality
    rather than group size.
    """
    return F.expr(f"int(percentile_disc(0.5) WITHIN GROUP (ORDER BY {value}))")


def approx_quantiles(value: str, quantiles: list[float]) -> Column:
    """Return an array of a group's approximate quantiles from one bounded-size mergeable sketch."""
    return F.percentile_approx(value, quantiles, SKETCH_ACCURACY)


def nearest_rank(percentile: int, count: str) -> Column:
    """Return ``ceil(percentile / 100 * count)``, using integer math to avoid rounding error."""
    return F.expr(f"int(({percentile} * {count} + 99) DIV 100)")
