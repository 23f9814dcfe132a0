"""Tests for data quality rules and invariants."""

from assayline.quality.invariants import Invariant, check_invariants
from assayline.quality.rules import (
    RuleValidator,
    count_violations,
    drop,
    fail,
    filter_valid_rows,
    warn,
)
from tests.support import collect_by_key, values

RULES = (
    drop("has_name", "name IS NOT NULL"),
    drop("positive", "x > 0"),
    warn("small", "x IS NULL OR x < 10"),
    fail("not_thirteen", "x <> 13"),
)
SCHEMA = "name STRING, x INT"
ROWS = [("a", 1), ("b", 13), ("c", None), (None, -1)]


def test_only_drop_rules_filter_rows_and_null_result_is_a_violation(frame):
    assert values(filter_valid_rows(frame(ROWS, SCHEMA), RULES), "name", "name") == [
        "a",
        "b",
    ]
    assert filter_valid_rows(frame(ROWS, SCHEMA), ()).count() == len(ROWS)


def test_drop_rules_count_independently_and_other_rules_check_remaining_rows(frame):
    validator = RuleValidator(frame(ROWS, SCHEMA), RULES)
    assert len(validator.rows.collect()) == 2
    metrics = validator.tally()
    assert (metrics.rows_read, metrics.rows_dropped, metrics.rows_violating) == (
        4,
        2,
        1,
    )
    assert list(metrics.rows_failed.values()) == [1, 2, 1, 1]
    assert [metrics.rows_checked(rule) for rule in RULES] == [4, 4, 2, 2]


def test_metrics_are_recorded_when_all_rows_are_dropped_before_shuffle(spark):
    validator = RuleValidator(spark.range(100), [drop("negative", "id < 0")])
    assert (
        validator.rows.groupBy("id").count().join(spark.range(5), "id").collect() == []
    )
    assert validator.tally().rows_dropped == 100


def test_violation_report(frame):
    report = collect_by_key(
        count_violations(frame(ROWS, SCHEMA), "things", RULES), "rule_name"
    )
    assert tuple(report["positive"].values()) == ("things", "positive", "drop", 4, 2)
    assert [row["rows_failed"] for row in report.values()] == [1, 2, 1, 1]


def test_all_invariants_are_reported_and_null_metric_fails(spark):
    df = spark.range(3)
    checks_df = check_invariants(
        [
            Invariant("a_count", df.selectExpr("count(*)"), expected=3),
            Invariant("b_strict", df.selectExpr("max(id)"), expected=2, comparison="<"),
            Invariant("c_unknown", df.filter("id > 9").selectExpr("max(id)")),
        ]
    )
    assert values(checks_df, "passed", "check_name") == [True, False, False]
