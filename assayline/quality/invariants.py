"""Table-level data quality checks that each compare one metric with an expected value."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.functions.columns import alias_columns
from assayline.operators.frames import union_all

COMPARISONS = {"==": operator.eq, "<": operator.lt}


@dataclass(frozen=True)
class Invariant:
    """A table-level check. ``measure`` must have exactly one row and one numeric column."""

    name: str
    measure: DataFrame
    expected: float = 0
    comparison: str = "=="


def check_invariants(invariants: Sequence[Invariant]) -> DataFrame:
    """Return one pass/fail row per invariant. A null measure fails the check."""
    return union_all(_evaluate_invariant(invariant) for invariant in invariants)


def _evaluate_invariant(invariant: Invariant) -> DataFrame:
    actual = F.expr("double(measured)")
    expected = F.lit(float(invariant.expected))
    passed = COMPARISONS[invariant.comparison](actual, expected)
    return invariant.measure.toDF("measured").select(
        *alias_columns(
            check_name=F.lit(invariant.name),
            got=actual,
            expected=expected,
            comparison=F.lit(invariant.comparison),
            passed=F.coalesce(passed, F.lit(False)),
        )
    )
