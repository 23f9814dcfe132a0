"""Test top-N selection and compare distributed ranks with Spark's single-task window functions."""

from random import Random

import pytest
from pyspark.sql import functions as F

from assayline.operators import ranking
from tests.support import assert_same_rows, values


@pytest.fixture
def scores(frame):
    rng = Random(3)
    edge_cases = [None, 0.0, -0.0, 1e-300, -1e-300, 1e300, -1e300, 7.0, 7.0 + 1e-12]
    numbers = (
        [7.0] * 400 + edge_cases * 6 + [round(rng.gauss(0, 30), 1) for _ in range(800)]
    )
    rows = [
        (row_id, rng.choice(["a", "a", "b", None]), x)
        for row_id, x in enumerate(numbers)
    ]
    return frame(rows, "id INT, team STRING, x DOUBLE").repartition(5)


def test_percent_rank_with_many_ties_nulls_and_extremes(scores):
    expected_df = scores.selectExpr("*", "percent_rank() OVER (ORDER BY x) AS p")
    assert_same_rows(ranking.with_percent_rank(scores, "x", "p"), expected_df)


def test_dense_rank_with_many_ties_nulls_and_null_group_key(scores):
    expected_df = scores.withColumn("r", ranking.dense_rank_within("x", "team"))
    assert_same_rows(ranking.with_dense_rank(scores, "x", ["team"], "r"), expected_df)


def test_percent_rank_of_single_row_is_zero(frame):
    assert values(
        ranking.with_percent_rank(frame([(5.0,)], "x DOUBLE"), "x", "p"), "p", "x"
    ) == [0]


def test_top_n_rows_are_ranked_in_sort_order(frame):
    df = frame([("a", 1), ("a", 3), ("a", 2), ("b", 9)], "team STRING, x INT")
    top_per_team_df = ranking.top_n_per_group(df, ["team"], [F.desc("x")], 2)
    assert values(top_per_team_df, "x", ["team", "place"]) == [3, 2, 9]
    assert values(ranking.top_n(df, [F.desc("x")], 3), "x", "place") == [9, 3, 2]


def test_shares_sum_to_one_unless_total_is_zero(frame):
    df = frame([("a", 1), ("a", 3), ("b", 0)], "team STRING, x INT")
    shares_df = df.withColumn("share", ranking.share_within("x", "team"))
    assert values(shares_df, "share", ["team", "x"]) == [0.25, 0.75, None]
