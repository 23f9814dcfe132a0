"""Baseline forecasts of next-day returns and next-month volatility.

Both use the latest year of data as the test set. To prevent leakage, a row is used for training
only if both the row and its target are dated before that year.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.functions.columns import alias_columns
from assayline.market.daily import INDEX_DAYS
from assayline.operators.lineage import materialize
from assayline.operators.regression import LinearModel, fit_huber, fit_ridge

# A larger daily move indicates a misplaced decimal point rather than a market event.
PLAUSIBLE_RETURN_PCT = 30

RECENT_RETURNS = (
    "daily_return_pct",
    "lag_return_1d",
    "lag_return_5d",
    "lag_return_21d",
)
RETURN_PREDICTORS = (
    *RECENT_RETURNS,
    "rolling_vol_21d",
    "month_sin",
    "month_cos",
    "dow_sin",
    "dow_cos",
)

VOLATILITY_HORIZON_DAYS = 21
TYPICAL_VIX = 18

# Huber threshold: training rows with a log-volatility residual up to this value get full weight.
ORDINARY_LOG_ERROR = 0.25


@dataclass(frozen=True)
class Forecast:
    """Predictions for the test year and the fitted model, if one could be trained."""

    rows: DataFrame
    model: LinearModel | None


def _is_plausible_return(daily_return: str) -> str:
    return f"abs({daily_return}) <= {PLAUSIBLE_RETURN_PCT}"


def _split_train_test(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into training and test sets, materializing first so windows are computed only once."""
    materialized = materialize(examples)
    test_year = materialized.agg(F.max("trade_year")).first()[0]
    return (
        materialized.filter(F.col("target_year") < test_year),
        materialized.filter(F.col("trade_year") == test_year),
    )


def forecast_next_day_returns(features: DataFrame) -> Forecast:
    """Forecast next-day returns from daily features with one ridge regression for all indices."""
    examples = features.select(
        "index_name",
        "trade_date",
        "trade_year",
        *RETURN_PREDICTORS,
        *alias_columns(
            target_return_pct=INDEX_DAYS.lead("daily_return_pct"),
            target_year=INDEX_DAYS.lead("trade_year"),
        ),
    )
    is_valid = " AND ".join(
        [*map(_is_plausible_return, RECENT_RETURNS), "rolling_vol_21d IS NOT NULL"]
    )
    train, test = (df.filter(is_valid) for df in _split_train_test(examples))
    model = fit_ridge(
        train.filter(_is_plausible_return("target_return_pct")),
        RETURN_PREDICTORS,
        "target_return_pct",
    )
    predicted = model.score() if model else F.lit(None).cast("double")
    predictions = test.select(
        "index_name",
        "trade_date",
        "target_return_pct",
        predicted.alias("predicted_return_pct"),
    )
    return Forecast(predictions, model)


def forecast_next_month_volatility(
    features: DataFrame, max_move_pct: float = PLAUSIBLE_RETURN_PCT
) -> Forecast:
    """Forecast volatility over the next 21 trading days with a log-linear model.

    Volatility clusters and mean-reverts, so the predictors are the index's rolling and expanding
    mean absolute returns and the VIX level. Returns beyond ``max_move_pct`` are excluded from
    those means, since a single outlier inflates a plain rolling standard deviation for a month.
    Huber regression is robust to outliers, so every training row with a finite target is used.
    """
    abs_return = F.when(
        F.abs("daily_return_pct") <= max_move_pct, F.abs("daily_return_pct")
    )
    expanding_mean = F.coalesce(F.avg(abs_return).over(INDEX_DAYS.so_far), F.lit(0.0))
    rolling_mean = F.avg(abs_return).over(INDEX_DAYS.trailing(VOLATILITY_HORIZON_DAYS))
    predictors = {
        "log_recent_move": F.log1p(F.coalesce(rolling_mean, expanding_mean)),
        "log_usual_move": F.log1p(expanding_mean),
        "log_vix_ratio": f"IF(vix_close BETWEEN 8 AND 100, ln(vix_close / {TYPICAL_VIX}), 0)",
    }
    examples = features.select(
        "index_name",
        "trade_date",
        "trade_year",
        "rolling_vol_21d",
        *alias_columns(
            **predictors,
            target_vol=INDEX_DAYS.lead("rolling_vol_21d", VOLATILITY_HORIZON_DAYS),
            target_year=INDEX_DAYS.lead("trade_year", VOLATILITY_HORIZON_DAYS),
        ),
    )
    train, test = (
        df.filter("rolling_vol_21d IS NOT NULL") for df in _split_train_test(examples)
    )
    finite_train = train.filter("target_vol < double('Infinity')")
    model = fit_huber(
        finite_train, list(predictors), "log1p(target_vol)", ORDINARY_LOG_ERROR
    )
    predicted = (
        F.greatest(F.expm1(model.score()), F.lit(0.0)) if model else "rolling_vol_21d"
    )
    predictions = test.select(
        "index_name",
        "trade_date",
        "rolling_vol_21d",
        "target_vol",
        *alias_columns(predicted_vol=predicted),
    )
    return Forecast(predictions, model)


def evaluate_volatility_forecast(predictions: DataFrame) -> DataFrame:
    """Return one row with the mean absolute errors of the model and a naive no-change baseline."""
    return predictions.selectExpr(
        "count(target_vol) AS rows_scored",
        "avg(abs(predicted_vol - target_vol)) AS model_error",
        "avg(abs(rolling_vol_21d - target_vol)) AS naive_error",
    )
