"""Test regression and k-means against hand-computed values."""

import pytest

from assayline.operators.clustering import nearest_centroid, fit_kmeans
from assayline.operators.regression import (
    fit_logistic,
    fit_ridge,
    model_to_dataframe,
    model_from_dataframe,
)
from tests.support import values


def test_ridge_shrinks_slope_but_not_intercept(spark, frame):
    df = frame([(-1.0, 7.0), (1.0, 13.0)], "x DOUBLE, y DOUBLE")
    model = fit_ridge(df, ["x"], "y")
    assert (model.intercept, model.slopes["x"]) == pytest.approx((10, 2))
    assert values(df.withColumn("fit", model.score()), "fit", "x") == pytest.approx(
        [8, 12]
    )
    assert model_from_dataframe(model_to_dataframe(spark, model)) == model


def test_ridge_returns_none_for_empty_input(frame):
    assert fit_ridge(frame([], "x DOUBLE, y DOUBLE"), ["x"], "y") is None


def test_logistic_regression_recovers_class_probabilities(frame):
    samples = [(0.0, 1)] + [(0.0, 0)] * 3 + [(1.0, 1)] * 3 + [(1.0, 0)]
    df = frame(samples, "x DOUBLE, y INT")
    scored_df = df.withColumn("p", fit_logistic(df, ["x"], "y").probability())
    assert values(scored_df, "p", "x") == pytest.approx(
        [0.25] * 4 + [0.75] * 4, abs=0.005
    )


def test_nearest_centroid_breaks_ties_alphabetically(frame):
    centroids = {"b": (-1.0,), "a": (1.0,)}
    assert (
        frame([(0.0,)], "x DOUBLE")
        .select(nearest_centroid(centroids, ["x"]))
        .first()[0]
        == "a"
    )


def test_kmeans_uses_weighted_means_and_preserves_empty_cluster_centroid(frame):
    points_df = frame([(0.0, 3), (4.0, 1), (20.0, 1)], "x DOUBLE, weight INT")
    initial_centroids = {"low": (0.0,), "high": (5.0,), "far": (100.0,)}
    assert fit_kmeans(points_df, initial_centroids, ["x"], "weight", 1) == (
        initial_centroids,
        initial_centroids | {"high": (12.0,)},
    )
    _, converged_centroids = fit_kmeans(
        points_df, initial_centroids, ["x"], "weight", 20
    )
    assert converged_centroids == {"low": (1.0,), "high": (20.0,), "far": (100.0,)}
