"""Reports on resource usage and its cost."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyard.functions.dates import subtract_one_month
from tallyard.operators import consumption, costs
from tallyard.rules import DEFAULT_AS_OF
from tallyard.sources.scratch import stage
from tallyard.sources.store import Store

log = logging.getLogger(__name__)


def _read_stock_and_usage(
    spark: SparkSession, data_dir: str, since: datetime = datetime.min
) -> list[DataFrame]:
    return Store(spark, data_dir).tables("stock_resources", "usage_log", since=since)


def recent_usage(spark: SparkSession, data_dir: str, *, count: int = 10) -> DataFrame:
    """Return the latest ``count`` usage records."""
    return consumption.get_latest_usage(Store(spark, data_dir).read("usage_log"), count)


def trailing_month_consumption(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Rank resources by trailing-month usage, with recommendations for heavily used ones."""
    tables = _read_stock_and_usage(spark, data_dir, since=subtract_one_month(as_of))
    totals = stage(consumption.summarize_trailing_month(*tables, as_of))
    log.info("Resources analysed: %d", totals.count())
    return consumption.rank_by_total_usage(totals)


def monthly_report(
    spark: SparkSession,
    data_dir: str,
    *,
    month: int | None = None,
    year: int | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Aggregate a calendar month's usage by resource name. Month and year default to ``as_of``."""
    year_month = as_of.year if year is None else year, (
        as_of.month if month is None else month
    )
    tables = _read_stock_and_usage(spark, data_dir, since=datetime(*year_month, 1))
    return consumption.compute_monthly_totals(*tables, *year_month)


def usage_window_analytics(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    days_back: int = 7,
) -> DataFrame:
    """Return recent usage records with a running total, moving average and daily rank."""
    (usage,) = Store(spark, data_dir).tables(
        "usage_log", since=as_of - timedelta(days=days_back)
    )
    return consumption.compute_window_analytics(usage, as_of, days_back)


def blasting_usage_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the explosives safety register: daily usage, responsible staff and holidays."""
    tables = Store(spark, data_dir).tables("stock_resources", "usage_log", "holidays")
    return consumption.build_explosives_register(*tables)


def consumption_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up usage cost by month, department and category, with subtotals and a grand total."""
    return costs.build_cost_rollup(*_read_stock_and_usage(spark, data_dir))


def abc_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify resources as A (highest), B or C (lowest) by their contribution to total cost."""
    return costs.assign_abc_classes(*_read_stock_and_usage(spark, data_dir))


def usage_cost_at_historic_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each resource's monthly cost using point-in-time prices from the audit trail."""
    tables = Store(spark, data_dir).tables("stock_resources", "usage_log", "audit_log")
    return costs.compute_cost_at_historic_prices(*tables)
