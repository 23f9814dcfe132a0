"""Exact arithmetic on monetary amounts stored as doubles.

Amounts are summed as whole cents to avoid floating-point error. Totals are therefore independent
of partitioning, and equal totals tie when ranked.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RECONCILIATION_TOLERANCE_PCT = 5


def _cents_sql(amount: str) -> str:
    return f"rint(({amount}) * 100)"


def to_cents(amount: str) -> Column:
    """Convert an amount to whole cents."""
    return F.expr(_cents_sql(amount))


def money_sum(amount: str) -> Column:
    """Sum amounts to the cent, ignoring nulls. Return null if there are no non-null values."""
    return F.expr(f"sum({_cents_sql(amount)}) / 100")


def money_difference(amount: str, other_amount: str) -> Column:
    """Return ``amount - other_amount``, exact to the cent."""
    return F.expr(f"({_cents_sql(amount)} - {_cents_sql(other_amount)}) / 100")


def is_within_tolerance(difference: str, revenue: str) -> str:
    """Build a SQL predicate testing that a difference is strictly within the revenue tolerance.

    Revenue is floored at one currency unit so that zero-revenue orders can still reconcile.
    """
    threshold = f"greatest({_cents_sql(revenue)}, 100) * {RECONCILIATION_TOLERANCE_PCT}"
    return f"abs({_cents_sql(difference)}) * 100 < {threshold}"
