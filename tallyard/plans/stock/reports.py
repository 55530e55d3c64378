"""Inventory reports for warehouse staff."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.operators import costs, stock_planning, stock_reports, tracing
from tallyard.operators.stock_reports import LOW_STOCK_PERCENT
from tallyard.rules import DEFAULT_AS_OF, LOOKBACK_DAYS
from tallyard.sources.scratch import releases_stages
from tallyard.sources.store import Store

log = logging.getLogger(__name__)


def _read_stock_and_movements(
    spark: SparkSession, data_dir: str, since: datetime
) -> list[DataFrame]:
    return Store(spark, data_dir).tables(
        "stock_resources", "usage_log", "reorders", since=since
    )


def low_stock_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    percent: float = LOW_STOCK_PERCENT,
) -> DataFrame:
    """Return low-stock resources, most depleted first, with days left, trend, supplier and action.

    Writes ``low_stock_report`` in that order, and ``low_stock_summary`` with the item count.
    """
    source = Store(spark, data_dir)
    resources, suppliers, usage = source.tables(
        "stock_resources",
        "suppliers",
        "usage_log",
        since=as_of - timedelta(days=LOOKBACK_DAYS),
    )
    report = stock_reports.low_stock_report(resources, suppliers, usage, as_of, percent)
    low_stock_resources = resources.where(stock_reports.is_below_threshold(percent))
    published = source.publish(
        out_dir,
        low_stock_report=report.orderBy("position"),
        low_stock_summary=low_stock_resources.agg(
            F.count("*").alias("items_needing_attention")
        ),
    )
    log.info(
        "Items needing attention: %d", published.read("low_stock_summary").first()[0]
    )
    return published.read("low_stock_report").orderBy("position")


def low_stock_brief(
    spark: SparkSession, data_dir: str, *, percent: float = LOW_STOCK_PERCENT
) -> DataFrame:
    """Return a brief list of low-stock resources, sorted by ascending stock level."""
    return stock_reports.low_stock_brief(
        Store(spark, data_dir).read("stock_resources"), percent
    )


def stock_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all resources by headroom (stock level minus threshold)."""
    return stock_reports.stock_headroom(Store(spark, data_dir).read("stock_resources"))


def stock_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every resource with its supplier and stock status: below threshold, low or OK."""
    tables = Store(spark, data_dir).tables("stock_resources", "suppliers")
    return stock_reports.stock_status(*tables)


def reorder_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return resources that need reordering now or are within 20% of their threshold."""
    return stock_reports.reorder_watchlist(
        Store(spark, data_dir).read("stock_resources")
    )


def low_stock_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the supplier contact for each resource that is below its threshold."""
    tables = Store(spark, data_dir).tables("stock_resources", "suppliers")
    return stock_reports.low_stock_suppliers(*tables)


def inventory_kpis(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return stock value, shortages, open orders and turnover per category."""
    tables = _read_stock_and_movements(spark, data_dir, datetime(as_of.year, 1, 1))
    return costs.inventory_kpis(*tables, as_of)


def daily_stock_history(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = 30,
) -> DataFrame:
    """Reconstruct each resource's recent daily closing stock from its current stock level."""
    tables = _read_stock_and_movements(spark, data_dir, as_of - timedelta(days=days))
    return stock_planning.daily_stock_history(*tables, as_of, days)


def stockout_before_delivery(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Predict which resources will stock out before their next delivery, and for how many days."""
    tables = _read_stock_and_movements(
        spark, data_dir, as_of - timedelta(days=LOOKBACK_DAYS)
    )
    return stock_planning.stockout_before_delivery(*tables, as_of)


def threshold_review(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = 90,
) -> DataFrame:
    """Check whether each threshold covers expected demand over the observed lead time."""
    tables = _read_stock_and_movements(spark, data_dir, as_of - timedelta(days=days))
    return stock_planning.threshold_review(*tables, as_of, days)


def stock_ageing(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the age and value of stock on hand as FIFO layers, one per source delivery.

    Stock that cannot be attributed to a delivery forms a final layer with no order or age.
    """
    tables = Store(spark, data_dir).tables("stock_resources", "reorders")
    return stock_planning.build_fifo_layers(*tables, as_of)


@releases_stages
def trace_draws_to_deliveries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Write and return ``draw_trace``, mapping each usage record to its source deliveries (FIFO).

    Used to account for explosives and to trace a faulty delivery to the departments that used it.
    """
    source = Store(spark, data_dir)
    trace = tracing.trace_usage_to_sources(
        *source.tables("stock_resources", "usage_log", "reorders"), as_of
    )
    return source.publish(out_dir, draw_trace=trace).read("draw_trace")
