"""Read-only data quality checks."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyard.operators import integrity, order_terms
from tallyard.operators.loading import STOCK_TABLES
from tallyard.rules import DEFAULT_AS_OF
from tallyard.sources.schemas import FEED_SCHEMAS, STORED_TABLE_SCHEMAS
from tallyard.sources.store import Store


def _read_tables_by_name(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    return dict(zip(names, Store(spark, data_dir).tables(*names)))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each of the four stock tables, for verifying a load."""
    return integrity.table_counts(_read_tables_by_name(spark, data_dir, STOCK_TABLES))


def check_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored values that are missing, too long, out of range or not in the allowed set."""
    return integrity.check_rows(
        _read_tables_by_name(spark, data_dir, STORED_TABLE_SCHEMAS)
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate IDs, resource names, holiday dates and feed sequence numbers."""
    return integrity.check_unique(
        _read_tables_by_name(spark, data_dir, STORED_TABLE_SCHEMAS | FEED_SCHEMAS)
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose supplier or resource does not exist."""
    return integrity.check_foreign_keys(
        _read_tables_by_name(spark, data_dir, STOCK_TABLES)
    )


def check_order_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with missing or invalid lifecycle fields, and duplicate open orders per resource."""
    return integrity.check_order_lifecycle(Store(spark, data_dir).read("reorders"))


def check_supplier_terms(
    spark: SparkSession, data_dir: str, *, week_start: date = DEFAULT_AS_OF.date()
) -> DataFrame:
    """Find orders that violate the supplier's minimum order value, weekly capacity or lead time.

    Orders are valued at current prices. Weeks begin on the weekday of ``week_start``.
    """
    table_names = ("reorders", "stock_resources", "supplier_terms")
    reorders, *tables = Store(spark, data_dir).tables(*table_names)
    return order_terms.find_term_violations(
        reorders, order_terms.resolve_resource_terms(*tables), week_start
    )
