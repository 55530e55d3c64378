"""Demand forecasting jobs."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyard.models import backtest, demand, segments, smoothing
from tallyard.rules import DEFAULT_AS_OF
from tallyard.sources.store import Store

log = logging.getLogger(__name__)

_TABLES = ("stock_resources", "usage_log")


def usage_rate_backtest(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the monthly forecast error of the per-withdrawal and per-day rates, year to date."""
    tables = Store(spark, data_dir).tables(*_TABLES)
    return backtest.backtest_usage_rate(*tables, datetime(as_of.year, 1, 1), as_of)


def smoothed_demand_forecast(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Forecast next week's demand per resource from 52 weeks with its best-fit smoothing factor."""
    return smoothing.forecast_weekly_demand(
        *Store(spark, data_dir).tables(*_TABLES), as_of
    )


def demand_forecast_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Train a four-week demand model and return predictions for the held-out last four weeks.

    Writes ``demand_forecast`` for the next four weeks, and ``demand_forecast_quality`` comparing
    the holdout error with a naive baseline that repeats the previous period.
    """
    source = Store(spark, data_dir)
    holdout_predictions, metrics, forecast = demand.forecast_demand(
        *source.tables(*_TABLES), as_of
    )
    output_store = source.publish(
        out_dir, demand_forecast=forecast, demand_forecast_quality=metrics
    )
    log.info(
        "Demand forecast: %s",
        output_store.read("demand_forecast_quality").first().asDict(),
    )
    return holdout_predictions


def stockout_risk_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Model the risk that four-week demand exceeds stock and return the holdout predictions.

    Writes ``stockout_risk`` for the next four weeks, and ``stockout_risk_quality``.
    """
    source = Store(spark, data_dir)
    holdout_predictions, metrics, forecast = demand.stockout_risks(
        *source.tables(*_TABLES), as_of
    )
    output_store = source.publish(
        out_dir, stockout_risk=forecast, stockout_risk_quality=metrics
    )
    log.info(
        "Stock-out risk: %s",
        output_store.read("stockout_risk_quality").first().asDict(),
    )
    return holdout_predictions


def consumption_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    segment_count: int = 4,
    min_draws: int = 20,
) -> DataFrame:
    """Cluster resources by day-of-week usage profile to help schedule deliveries.

    Writes ``segment_summary`` with each segment's size and mean usage shares.
    """
    source = Store(spark, data_dir)
    profiles = segments.build_weekday_profiles(*source.tables(*_TABLES), min_draws)
    segmented = segments.with_segments(profiles, segment_count)
    output_store = source.publish(
        out_dir, segment_summary=segments.describe_segments(segmented)
    )
    log.info("Segments: %s", output_store.read("segment_summary").take(segment_count))
    return segmented
