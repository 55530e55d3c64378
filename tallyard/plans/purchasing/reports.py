"""Purchasing reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyard.operators import purchasing_reports
from tallyard.rules import DEFAULT_AS_OF
from tallyard.sources.store import Store


def reorder_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all purchase orders with their resource names, newest first."""
    tables = Store(spark, data_dir).tables("reorders", "stock_resources")
    return purchasing_reports.list_orders(*tables)


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lead time, on-time delivery and cancellation metrics for each supplier."""
    tables = Store(spark, data_dir).tables("suppliers", "stock_resources", "reorders")
    return purchasing_reports.supplier_scorecard(*tables)


def procurement_digest(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Summarize the count, lateness and value of open orders by supplier and status."""
    tables = Store(spark, data_dir).tables("suppliers", "stock_resources", "reorders")
    return purchasing_reports.summarize_open_orders(*tables, as_of)
