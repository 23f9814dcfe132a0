"""Predict the probability of late delivery from features available at checkout.

A logistic regression uses the estimated lead time, the shipping distance and the historical late
rates of the sellers and the customer's state. Orders from the last 90 days form the test set;
their outcomes are excluded from both training and the historical rates.
"""

from __future__ import annotations

import logging

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.functions.columns import alias_columns
from assayline.functions.geo import great_circle_km
from assayline.operators.frames import small_frame
from assayline.operators.joins import lookup_join
from assayline.operators.lineage import materialize
from assayline.operators.regression import fit_logistic, model_to_dataframe
from assayline.retail import tables
from assayline.retail.delivery import build_shipments
from assayline.session import run_concurrently
from assayline.sources.warehouse import Warehouse

LOG = logging.getLogger(__name__)

TEST_DAYS = 90
PREDICTORS = ("log_promised_days", "distance_km", "seller_log_odds", "state_log_odds")
IS_TRAINING = "label IS NOT NULL"
DEFAULTS_SCHEMA = "term STRING, value DOUBLE"

# Smoothing prior: the number of pseudo-observations added at the overall late rate.
PRIOR_ORDERS = 20

# Larger lead times and distances are data entry errors, such as a coordinate with the wrong sign.
MAX_PROMISED_DAYS = 90
MAX_DISTANCE_KM = 4000


def train_and_score(
    deliveries: DataFrame,
    rollup: DataFrame,
    warehouse: Warehouse,
    max_promised_days: int = MAX_PROMISED_DAYS,
    max_distance_km: float = MAX_DISTANCE_KM,
) -> DataFrame:
    """Fit the model and return ``late_probability`` per test order, or 0 without training data.

    Publishes everything needed for scoring (coefficients, delivery histories and imputation
    defaults), along with the scores and their ROC AUC. A lead time or distance above its limit is
    treated as missing; the order is still used for training or scoring.
    """
    spark = warehouse.spark
    publish = warehouse.publish
    orders = materialize(_build_checkout_features(deliveries, max_promised_days))
    shipments = materialize(_build_shipment_features(rollup, orders, max_distance_km))
    seller_history, state_history, base_rate = run_concurrently(
        spark,
        lambda: publish(
            tables.LATE_RISK_SELLERS,
            _aggregate_delivery_history(shipments, "seller_id"),
        ),
        lambda: publish(
            tables.LATE_RISK_STATES,
            _aggregate_delivery_history(orders, "customer_state"),
        ),
        lambda: orders.selectExpr("(sum(label) + 1) / (count(label) + 2)").first()[0],
    )

    model, defaults, probability = None, {}, F.lit(0.0)
    if base_rate is not None:
        orders = materialize(
            _build_predictors(
                orders, shipments, seller_history, state_history, base_rate
            )
        )
        defaults = _compute_training_means(orders)
        orders = orders.fillna(defaults)
        model = fit_logistic(orders.filter(IS_TRAINING), PREDICTORS, "label")
        probability = model.probability()
    scores = orders.filter("is_test").select(
        "order_id", "is_late", probability.alias("late_probability")
    )
    scores = publish(tables.LATE_RISK_SCORES, scores)
    default_rows = [("usual_late_rate", base_rate), *defaults.items()]
    run_concurrently(
        spark,
        lambda: publish(tables.LATE_RISK_MODEL, model_to_dataframe(spark, model)),
        lambda: publish(
            tables.LATE_RISK_DEFAULTS, small_frame(spark, default_rows, DEFAULTS_SCHEMA)
        ),
        lambda: publish(tables.LATE_RISK_QUALITY, _compute_roc_auc(scores)),
    )
    return scores


def _build_checkout_features(
    deliveries: DataFrame, max_promised_days: int
) -> DataFrame:
    """Build checkout features for orders with a purchase date. Only training rows get a label."""
    orders = deliveries.filter("order_purchase_date IS NOT NULL")
    age_days = F.datediff(
        orders.agg(F.max("order_purchase_date")).scalar(), "order_purchase_date"
    )
    lead_time_col = "estimated_lead_time_days"
    return orders.withColumn("is_test", age_days < TEST_DAYS).selectExpr(
        "order_id",
        "is_late",
        "is_test",
        "IF(is_test, NULL, is_late) AS label",
        f"IF({lead_time_col} BETWEEN 0 AND {max_promised_days}, log1p({lead_time_col}), NULL)"
        " AS log_promised_days",
        "customer_state",
        "customer_lat",
        "customer_lng",
    )


def _build_shipment_features(
    rollup: DataFrame, orders: DataFrame, max_km: float
) -> DataFrame:
    distance = great_circle_km(
        "seller_lat", "seller_lng", "customer_lat", "customer_lng"
    )
    return build_shipments(rollup, orders).select(
        "order_id",
        "seller_id",
        "label",
        F.when(distance <= max_km, distance).alias("km"),
    )


def _aggregate_delivery_history(df: DataFrame, key: str) -> DataFrame:
    counts = alias_columns(
        orders_seen="count(label)", orders_late="count_if(label = 1)"
    )
    return df.groupBy(key).agg(*counts)


def _smoothed_log_odds(base_rate: float) -> str:
    """Return a SQL expression for the smoothed, leave-one-out log-odds of late delivery."""
    late = "coalesce(orders_late - coalesce(label, 0), 0)"
    on_time = "coalesce(orders_seen - orders_late - coalesce(1 - label, 0), 0)"
    prior_late = PRIOR_ORDERS * base_rate
    return f"ln(({late} + {prior_late}D) / ({on_time} + {PRIOR_ORDERS - prior_late}D))"


def _build_predictors(
    orders: DataFrame,
    shipments: DataFrame,
    seller_history: DataFrame,
    state_history: DataFrame,
    base_rate: float,
) -> DataFrame:
    """Build each order's predictors, taking the max distance and seller log-odds over shipments."""
    shipment_features = (
        lookup_join(shipments, seller_history, "seller_id")
        .groupBy("order_id")
        .agg(
            *alias_columns(
                distance_km="max(km)",
                seller_log_odds=f"max({_smoothed_log_odds(base_rate)})",
            )
        )
    )
    return (
        lookup_join(
            orders.join(shipment_features, "order_id", "left"),
            state_history,
            "customer_state",
        )
        .selectExpr("*", f"{_smoothed_log_odds(base_rate)} AS state_log_odds")
        .select("order_id", "is_late", "is_test", "label", *PREDICTORS)
    )


def _compute_training_means(orders: DataFrame) -> dict[str, float]:
    mean_exprs = (f"coalesce(avg({name}), 0) AS {name}" for name in PREDICTORS)
    return orders.filter(IS_TRAINING).selectExpr(*mean_exprs).first().asDict()


def _compute_roc_auc(scores: DataFrame) -> DataFrame:
    """Return one row with class counts and ROC AUC; AUC is null unless both classes are present."""
    labelled = scores.filter("is_late IS NOT NULL")
    late, on_time = labelled.selectExpr(
        "count_if(is_late = 1)", "count_if(is_late = 0)"
    ).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="late_probability", labelCol="is_late"
    )
    auc = evaluator.evaluate(labelled) if late and on_time else None
    LOG.info(
        "Late-delivery risk: ROC area %s on %d late, %d punctual orders",
        auc,
        late,
        on_time,
    )
    schema = "late_orders BIGINT, punctual_orders BIGINT, area_under_roc DOUBLE"
    return small_frame(scores.sparkSession, [(late, on_time, auc)], schema)
