"""Demand forecast and stockout risk models for the next four weeks.

A year of demand is split into four-week periods. Each example is one period of one resource, with
features computed only from earlier periods. The latest period is held out for evaluation; a second
model, trained on data up to the present, produces the forecast.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.models.linear import (
    evaluate_classifier,
    fit_logistic_regression,
    fit_linear_regression,
)
from tallyard.models.series import with_demand_series
from tallyard.session import run_concurrently
from tallyard.sources.scratch import stage

PERIOD_DAYS = 28
HISTORY_PERIODS = 9
TRAINING_PERIODS = 3

# Indices of the holdout and forecast periods in the demand series.
_HOLDOUT_PERIOD = HISTORY_PERIODS + TRAINING_PERIODS
_FORECAST_PERIOD = _HOLDOUT_PERIOD + 1


class EvaluationResult(NamedTuple):
    """A model's holdout predictions, evaluation metrics and next-period predictions."""

    tested: DataFrame
    quality: DataFrame
    outlook: DataFrame


def forecast_demand(
    resources: DataFrame, usage: DataFrame, as_of: datetime
) -> EvaluationResult:
    """Forecast each resource's demand with a single log-scale linear regression."""
    history = _lagged_demand()
    features = {
        "last_period": F.log1p(history[0]),
        "last_quarter": F.log1p(_mean(history[:3])),
        "long_run": F.log1p(_mean(history)),
        "typical_period": _mean([F.log1p(demand) for demand in history]),
        "active_share": _mean([(demand > 0).cast("double") for demand in history]),
    }

    def fit(examples: DataFrame) -> Column:
        log_prediction = fit_linear_regression(
            examples, list(features), F.log1p("actual")
        )
        return F.greatest(F.expm1(log_prediction), F.lit(0.0))

    def rmsle(prediction_col: str) -> Column:
        return F.sqrt(F.avg(F.pow(F.log1p(prediction_col) - F.log1p("actual"), 2)))

    holdout, forecast = _score_holdout_and_forecast(
        resources, usage, as_of, features, fit
    )
    holdout = holdout.select(
        "res_id", "baseline", "actual", F.col("score").alias("predicted")
    )
    metrics = holdout.agg(
        rmsle("predicted").alias("model_error"),
        rmsle("baseline").alias("baseline_error"),
    )
    return EvaluationResult(
        holdout, metrics, forecast.select("res_id", F.col("score").alias("forecast"))
    )


def stockout_risks(
    resources: DataFrame, usage: DataFrame, as_of: datetime
) -> EvaluationResult:
    """Estimate the probability that period demand exceeds current stock by logistic regression."""
    history = _lagged_demand()
    stock = F.col("stock_level").cast("double")
    log_stock = F.log1p(F.greatest(stock, F.lit(0.0)))
    features = {
        "recent_pressure": F.log1p(_mean(history[:3])) - log_stock,
        "long_run_pressure": F.log1p(_mean(history)) - log_stock,
        "peak_pressure": F.log1p(F.greatest(*history)) - log_stock,
        "exceeded_share": _mean(
            [(demand > stock).cast("double") for demand in history]
        ),
        "active_share": _mean([(demand > 0).cast("double") for demand in history]),
    }
    is_stockout = F.col("actual") > F.col("stock_level")

    def fit(examples: DataFrame) -> Column:
        return fit_logistic_regression(examples, list(features), is_stockout)

    holdout, forecast = _score_holdout_and_forecast(
        resources, usage, as_of, features, fit
    )
    risk = F.col("score").alias("risk")
    holdout = holdout.select(
        "res_id", "stock_level", is_stockout.alias("exceeded"), risk
    )
    metrics = evaluate_classifier(holdout, "exceeded", "risk")
    return EvaluationResult(
        holdout, metrics, forecast.select("res_id", "stock_level", risk)
    )


def _lagged_demand() -> list[Column]:
    """Return the demand in each period before the example's period, most recent first."""
    lags = range(1, HISTORY_PERIODS + 1)
    return [F.get("demand", F.col("period") - lag).cast("double") for lag in lags]


def _mean(values: Sequence[Column]) -> Column:
    return sum(values[1:], values[0]) / len(values)


def _score_holdout_and_forecast(
    resources: DataFrame,
    usage: DataFrame,
    as_of: datetime,
    features: dict[str, Column],
    fit: Callable[[DataFrame], Column],
) -> list[DataFrame]:
    """Return the holdout and forecast periods, each scored by a model fit on earlier periods."""
    stock_levels = resources.select("res_id", "stock_level")
    series = stage(
        with_demand_series(
            stock_levels, usage, as_of, PERIOD_DAYS, periods=_FORECAST_PERIOD
        )
    )
    evaluation_columns = {
        "actual": F.get("demand", F.col("period")),
        "baseline": F.get("demand", F.col("period") - 1),
    }

    def build_examples(periods: Sequence[int]) -> DataFrame:
        exploded = series.withColumn("period", F.explode(F.lit(list(periods))))
        return exploded.withColumns({**evaluation_columns, **features})

    def score_period(period: int) -> DataFrame:
        prediction = fit(build_examples(range(period - TRAINING_PERIODS, period)))
        return build_examples([period]).withColumn("score", prediction)

    return run_concurrently(
        resources.sparkSession, score_period, [_HOLDOUT_PERIOD, _FORECAST_PERIOD]
    )
