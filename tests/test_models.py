"""Tests that validate models against reference implementations and holdout data."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from assayline.market import tables as market_tables
from assayline.market.forecasts import RECENT_RETURNS, RETURN_PREDICTORS
from assayline.market.queries import next_day_return_forecast, volatility_forecast
from assayline.operators.regression import model_from_dataframe
from assayline.quality.statements import statement
from assayline.retail import tables as retail_tables
from assayline.retail.queries.customers import customer_value_clusters
from assayline.retail.queries.delivery import late_delivery_risk
from tests.awkward_tables import generate_edge_case_tables
from tests.retail.rows import make_customer
from tests.support import (
    collect_by_key,
    day,
    index,
    parse_utc_timestamp,
    collect_single_row,
    make_quote,
    run_sql,
    get_sample_dir,
    values,
    write_raw_tables,
)

DAY_KEY = ["index_name", "trade_date"]


def to_sorted_pandas(table, key):
    return table.to_pandas().sort_values(key, ignore_index=True)


@pytest.fixture
def single_year_dir(tmp_path):
    quotes = [
        make_quote("A", day("2024-01-01") + timedelta(n), 100 + n % 3)
        for n in range(60)
    ]
    return write_raw_tables(
        tmp_path / "raw", index_quotes=quotes, index_registry=[index("A")]
    )


def test_next_day_forecast_matches_ridge_regression(spark, data_dir, warehouse):
    features = to_sorted_pandas(
        run_sql(statement("market_forecast_features"), data_dir), DAY_KEY
    )
    next_day = features.groupby("index_name").shift(-1)
    predictors = features[list(RETURN_PREDICTORS)]
    valid_mask = predictors.notna().all(axis=1) & (
        features[list(RECENT_RETURNS)].abs() <= 30
    ).all(axis=1)
    test_year = features.trade_year.max()
    has_target = next_day.daily_return_pct.abs() <= 30
    train_mask = valid_mask & has_target & (next_day.trade_year < test_year)
    test_mask = valid_mask & (features.trade_year == test_year)

    # Solve ridge as ordinary least squares by appending one L2 penalty row per slope.
    design_matrix = np.c_[np.ones(len(features)), predictors]
    penalty_rows = np.eye(design_matrix.shape[1])[1:]
    targets = np.r_[next_day.daily_return_pct[train_mask], np.zeros(len(penalty_rows))]
    weights = np.linalg.lstsq(np.r_[design_matrix[train_mask], penalty_rows], targets)[
        0
    ]

    actual = to_sorted_pandas(
        next_day_return_forecast(spark, data_dir, warehouse.root).toArrow(), DAY_KEY
    )
    assert (
        actual[DAY_KEY].values.tolist() == features[test_mask][DAY_KEY].values.tolist()
    )
    np.testing.assert_allclose(
        actual.target_return_pct, next_day.daily_return_pct[test_mask]
    )
    np.testing.assert_allclose(
        actual.predicted_return_pct, design_matrix[test_mask] @ weights, atol=1e-8
    )
    model = model_from_dataframe(warehouse.read(market_tables.RETURN_MODEL))
    assert (model.intercept if train_mask.any() else model) == pytest.approx(
        weights[0] if train_mask.any() else None
    )


def test_next_day_forecast_is_null_without_training_rows(spark, single_year_dir):
    forecast_df = next_day_return_forecast(spark, single_year_dir)
    assert values(forecast_df, "predicted_return_pct", "trade_date") == [None] * 38


def test_volatility_forecast_outperforms_naive_baseline(spark, warehouse):
    data_dir = get_sample_dir("sf0.1")
    features = to_sorted_pandas(
        run_sql(statement("market_forecast_features"), data_dir), DAY_KEY
    )
    features["target"] = features.groupby("index_name").rolling_vol_21d.shift(-21)
    test_set = features[
        (features.trade_year == features.trade_year.max())
        & features.rolling_vol_21d.notna()
    ]

    actual = to_sorted_pandas(
        volatility_forecast(spark, data_dir, warehouse.root).toArrow(), DAY_KEY
    )
    np.testing.assert_allclose(actual.target_vol, test_set.target)
    assert np.isfinite(actual.predicted_vol).all() and (actual.predicted_vol >= 0).all()

    scored = actual.dropna()[["predicted_vol", "rolling_vol_21d", "target_vol"]]
    mae = scored.sub(scored.target_vol, axis=0).abs().mean()
    rank_correlation = scored.rank().corr().target_vol
    assert len(scored) >= 10_000
    assert mae.predicted_vol < mae.rolling_vol_21d
    assert rank_correlation.predicted_vol > rank_correlation.rolling_vol_21d
    metrics = collect_single_row(warehouse.read(market_tables.VOLATILITY_ERRORS))
    assert metrics["model_error"] == pytest.approx(mae.predicted_vol)
    assert metrics["naive_error"] == pytest.approx(mae.rolling_vol_21d)


def test_volatility_forecast_trains_on_highly_volatile_index(
    spark, tmp_path, warehouse
):
    quotes = [
        make_quote("A", day("2023-06-01") + timedelta(n), 100 + 25 * (n % 2))
        for n in range(280)
    ]
    data_dir = write_raw_tables(
        tmp_path / "raw", index_quotes=quotes, index_registry=[index("A")]
    )
    forecast = volatility_forecast(spark, data_dir, warehouse.root).dropna().toPandas()
    assert (
        model_from_dataframe(warehouse.read(market_tables.VOLATILITY_MODEL)) is not None
    )
    assert forecast.target_vol.min() > 15
    np.testing.assert_allclose(forecast.predicted_vol, forecast.target_vol, rtol=0.02)


def test_volatility_forecast_has_no_lookahead_bias(spark, awkward_dir, tmp_path):
    tables = generate_edge_case_tables(seed=7)
    tables["index_quotes"] = [
        quote
        for quote in tables["index_quotes"]
        if (quote["date_text"] or "") < "2024-02"
    ]
    truncated = collect_by_key(
        volatility_forecast(spark, write_raw_tables(tmp_path, **tables)), *DAY_KEY
    )
    full = collect_by_key(volatility_forecast(spark, awkward_dir), *DAY_KEY)
    assert 0 < len(truncated) < len(full)
    for key, row in truncated.items():
        assert row["predicted_vol"] == pytest.approx(full[key]["predicted_vol"])


def test_volatility_forecast_uses_naive_baseline_without_training_rows(
    spark, single_year_dir
):
    forecast = volatility_forecast(spark, single_year_dir).toArrow()
    assert forecast.num_rows == 58
    assert forecast["predicted_vol"] == forecast["rolling_vol_21d"]


def test_value_clusters_match_reference_kmeans(spark, data_dir):
    customers = to_sorted_pandas(
        run_sql(statement("customer_personas"), data_dir), "customer_unique_id"
    )
    actual = to_sorted_pandas(
        customer_value_clusters(spark, data_dir).toArrow(), "customer_unique_id"
    )
    assert list(actual.customer_persona) == list(customers.customer_persona)
    if customers.empty:
        return

    spend = customers.total_price_unique_cust.fillna(0).clip(lower=0)
    points = np.c_[np.log(1 + spend), np.log(customers.order_volume)]
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    cluster_names, labels = np.unique(customers.customer_persona, return_inverse=True)
    centroids = np.array(
        [points[labels == n].mean(axis=0) for n in range(len(cluster_names))]
    )
    for _ in range(20):
        labels = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
        for n in set(labels):
            centroids[n] = points[labels == n].mean(axis=0)

    assert list(actual.cluster_name) == list(cluster_names[labels])
    distances = np.linalg.norm(points - centroids[labels], axis=1)
    np.testing.assert_allclose(actual.centre_distance, distances, atol=1e-9)


def test_late_delivery_risk_meets_auc_threshold_on_holdout_orders(spark, warehouse):
    data_dir = get_sample_dir("sf0.1")
    orders = to_sorted_pandas(
        run_sql(statement("delivery_order_fact"), data_dir), "order_id"
    )
    purchase_dates = pd.to_datetime(orders.order_purchase_date)
    test_set = orders[purchase_dates >= purchase_dates.max() - timedelta(89)]

    actual = to_sorted_pandas(
        late_delivery_risk(spark, data_dir, warehouse.root).toArrow(), "order_id"
    )
    assert list(actual.order_id) == list(test_set.order_id)
    np.testing.assert_array_equal(actual.is_late, test_set.is_late)
    assert actual.late_probability.between(0, 1).all()

    late_scores, on_time_scores = (
        actual.late_probability[actual.is_late == label].values for label in (1, 0)
    )
    auc = (np.sign(late_scores[:, None] - on_time_scores).mean() + 1) / 2
    assert auc >= 0.75
    metrics = collect_single_row(warehouse.read(retail_tables.LATE_RISK_QUALITY))
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.005)
    assert (
        model_from_dataframe(warehouse.read(retail_tables.LATE_RISK_MODEL)).slopes[
            "distance_km"
        ]
        > 0
    )


def test_late_delivery_risk_does_not_leak_test_period_labels(
    spark, awkward_dir, tmp_path
):
    tables = generate_edge_case_tables(seed=7)
    for order in tables["raw_orders"]:
        purchased_at = order["order_purchase_timestamp"]
        if purchased_at and purchased_at >= parse_utc_timestamp("2023-12-02"):
            order |= {"order_status": "shipped", "order_delivered_customer_date": None}
    masked_risk_df = late_delivery_risk(spark, write_raw_tables(tmp_path, **tables))
    expected = values(
        late_delivery_risk(spark, awkward_dir), "late_probability", "order_id"
    )
    assert len(set(expected)) > 1
    assert values(masked_risk_df, "late_probability", "order_id") == pytest.approx(
        expected, abs=1e-6
    )


def test_late_delivery_risk_is_calibrated_when_all_orders_share_delivery_history(
    spark, tmp_path
):
    def make_order(order_number):
        purchased_at = parse_utc_timestamp("2023-01-01") + timedelta(order_number // 4)
        is_expedited = order_number % 2
        late_per_ten = (1, 6)[order_number % 2]
        estimated_delivery = purchased_at + timedelta(5 if is_expedited else 20)
        return {
            "order_id": f"{is_expedited}-{order_number}",
            "customer_id": "c",
            "order_status": "delivered",
            "order_purchase_timestamp": purchased_at,
            "order_estimated_delivery_date": estimated_delivery,
            "order_delivered_customer_date": estimated_delivery
            + timedelta(order_number // 2 % 10 < late_per_ten),
        }

    orders = map(make_order, range(2000))
    data_dir = write_raw_tables(
        tmp_path, raw_orders=orders, raw_customers=[make_customer("c")]
    )
    risk_df = late_delivery_risk(spark, data_dir)
    standard_risk, *_, expedited_risk = values(risk_df, "late_probability", "order_id")
    assert (standard_risk, expedited_risk) == pytest.approx((0.1, 0.6), abs=0.02)


@pytest.mark.parametrize(
    ("received", "expected"), [(None, 0), ("2023-01-02", 0), ("2023-02-01", 1)]
)
def test_late_delivery_risk_with_single_class_or_no_labels(
    spark, tmp_path, received, expected
):
    orders = [
        {
            "order_id": "new",
            "order_purchase_timestamp": parse_utc_timestamp("2024-01-01"),
        },
        {
            "order_id": "old",
            "order_status": "delivered",
            "order_purchase_timestamp": parse_utc_timestamp("2023-01-01"),
            "order_estimated_delivery_date": parse_utc_timestamp("2023-01-10"),
            "order_delivered_customer_date": received and parse_utc_timestamp(received),
        },
    ]
    risk = collect_single_row(
        late_delivery_risk(spark, write_raw_tables(tmp_path, raw_orders=orders))
    )
    assert risk == {"order_id": "new", "is_late": None, "late_probability": expected}


@pytest.mark.parametrize("job", [volatility_forecast, late_delivery_risk])
def test_empty_input_returns_no_predictions(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0
