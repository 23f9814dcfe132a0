"""Row-level validation rules, each with a name, a SQL condition and an action on violation.

A row passes only if the condition is true, so a condition must handle nulls explicitly to allow
them. Drop rules check every row; warn and fail rules check only the rows that are not dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from assayline.functions.columns import alias_columns


class Action(StrEnum):
    """How to handle a row that violates a rule. Violations are counted for every action."""

    WARN = "warn"
    DROP = "drop"
    FAIL = "fail"


@dataclass(frozen=True)
class Rule:
    """A named condition that every row of a table should meet."""

    name: str
    condition: str
    action: Action


def warn(name: str, condition: str) -> Rule:
    """Create a rule that counts violating rows but keeps them."""
    return Rule(name, condition, Action.WARN)


def drop(name: str, condition: str) -> Rule:
    """Create a rule that drops violating rows."""
    return Rule(name, condition, Action.DROP)


def fail(name: str, condition: str) -> Rule:
    """Create a rule that blocks publishing the table if any row violates it."""
    return Rule(name, condition, Action.FAIL)


@dataclass(frozen=True)
class ValidationResult:
    """Row counts from a validation run. A row is counted under every rule it violates."""

    rows_read: int
    rows_dropped: int
    rows_violating: int
    rows_failed: dict[Rule, int]

    @property
    def rows_kept(self) -> int:
        return self.rows_read - self.rows_dropped

    def rows_checked(self, rule: Rule) -> int:
        return self.rows_read if rule.action is Action.DROP else self.rows_kept


class RuleViolation(Exception):
    """Raised when a table's rows violate at least one fail rule."""

    def __init__(self, table_name: str, result: ValidationResult):
        violations = "; ".join(
            f"{count} row(s) break rule {rule.name} ({rule.condition})"
            for rule, count in result.rows_failed.items()
            if count and rule.action is Action.FAIL
        )
        super().__init__(f"{table_name} was not published: {violations}")
        self.tally = result


def filter_valid_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return rows that pass every drop rule. Collects no metrics, allowing predicate pushdown."""
    return df.filter(_combine_conditions(rules, Action.DROP))


class RuleValidator:
    """Applies drop rules and counts violations with an ``Observation``, avoiding a second scan.

    Run one action that reads ``rows`` once, then call ``tally``. Counts observed in the action's
    final stage, such as those for a table's own rules, are exact. Counts observed before a shuffle
    can be inflated if Spark reruns completed tasks after executor loss, so use them only for logging.
    """

    def __init__(self, df: DataFrame, rules: Sequence[Rule]):
        self._frame = df
        self._rules = tuple(rules)
        self._observation = Observation()
        self.rows = filter_valid_rows(
            df.observe(self._observation, *_build_counters(rules)), rules
        )

    def tally(self) -> ValidationResult:
        """Return the validation counts from the completed action."""
        try:
            counts = self._observation.get
        except Py4JJavaError:
            # Spark prunes an empty plan branch along with its observed metrics, so recompute them.
            counts = self._frame.agg(*_build_counters(self._rules)).first()
        return ValidationResult(
            counts["rows_read"],
            counts["rows_dropped"],
            counts["rows_violating"],
            {
                rule: counts[_counter_name(index)]
                for index, rule in enumerate(self._rules)
            },
        )


def count_violations(
    df: DataFrame, table_name: str, rules: Sequence[Rule]
) -> DataFrame:
    """Return table_name, rule_name, action, rows_checked and rows_failed per rule, in one pass."""

    def build_rule_struct(index: int, rule: Rule) -> Column:
        fields = alias_columns(
            table_name=F.lit(table_name),
            rule_name=F.lit(rule.name),
            action=F.lit(rule.action.value),
            rows_checked=(
                "rows_read"
                if rule.action is Action.DROP
                else "rows_read - rows_dropped"
            ),
            rows_failed=_counter_name(index),
        )
        return F.struct(*fields)

    rule_structs = (build_rule_struct(index, rule) for index, rule in enumerate(rules))
    return df.agg(*_build_counters(rules)).select(F.inline(F.array(*rule_structs)))


def _combine_conditions(rules: Sequence[Rule], action: Action) -> str:
    return (
        " AND ".join(f"({rule.condition})" for rule in rules if rule.action is action)
        or "true"
    )


def _counter_name(index: int) -> str:
    return f"failed_{index}"


def _build_counters(rules: Sequence[Rule]) -> list[Column]:
    passes_drop_rules = _combine_conditions(rules, Action.DROP)

    def count_failures(condition: str, action: Action) -> str:
        is_checked = "true" if action is Action.DROP else passes_drop_rules
        return f"count_if({is_checked} AND ({condition}) IS NOT TRUE)"

    return alias_columns(
        rows_read="count(*)",
        rows_dropped=count_failures(passes_drop_rules, Action.DROP),
        rows_violating=count_failures(
            _combine_conditions(rules, Action.FAIL), Action.FAIL
        ),
        **{
            _counter_name(index): count_failures(rule.condition, rule.action)
            for index, rule in enumerate(rules)
        },
    )
