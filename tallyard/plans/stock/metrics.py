"""Jobs that compute usage rates and derived metrics for all resources."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyard.operators import metrics, sql_reports, sql_routines
from tallyard.rules import DEFAULT_AS_OF, LOOKBACK_DAYS
from tallyard.sources.store import Store


def _read_stock_and_usage(
    spark: SparkSession, data_dir: str, as_of: datetime, days_back: int = LOOKBACK_DAYS
) -> list[DataFrame]:
    lookback_start = as_of - timedelta(days=days_back)
    return Store(spark, data_dir).tables(
        "stock_resources", "usage_log", since=lookback_start
    )


def usage_rate(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each resource's mean usage over 30 days, used for stockout estimates and orders."""
    return metrics.compute_usage_rates(
        *_read_stock_and_usage(spark, data_dir, as_of), as_of
    )


def stockout_days(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the number of whole days until stockout for each resource at its usage rate."""
    return metrics.stockout_days(*_read_stock_and_usage(spark, data_dir, as_of), as_of)


def reorder_quantity(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the order quantity each resource needs to cover the lead time plus one month."""
    return metrics.compute_reorder_quantities(
        *_read_stock_and_usage(spark, data_dir, as_of), as_of
    )


def consumption_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    days_back: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Classify each resource's usage as increasing, decreasing or stable."""
    tables = _read_stock_and_usage(spark, data_dir, as_of, days_back)
    return metrics.compute_consumption_trends(*tables, as_of, days_back)


def validate_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether current stock covers each usage request, without posting any of them."""
    tables = Store(spark, data_dir).tables("usage_requests", "stock_resources")
    return metrics.check_requests(*tables)


def register_sql_routines(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> None:
    """Register the stock metrics as SQL functions and ``stock_resources`` as a temporary view."""
    resources, usage = _read_stock_and_usage(spark, data_dir, as_of)
    resources.createOrReplaceTempView("stock_resources")
    sql_routines.register_routines(resources, usage, as_of)


def sql_stock_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    needed: int = 100,
) -> DataFrame:
    """Query stockout days, reorder quantity and a stock check per resource via SQL functions."""
    register_sql_routines(spark, data_dir, as_of=as_of)
    return spark.sql(
        """
        SELECT res_id,
               stockout_days(res_id) AS days_until_stockout,
               reorder_quantity(res_id) AS suggested_quantity,
               validate_stock_brief(res_id, :needed) AS stock_validation
        FROM stock_resources
        """,
        args={"needed": needed},
    )


def register_sql_reports(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> None:
    """Register the low-stock, headroom and monthly reports as SQL table-valued functions."""
    tables = Store(spark, data_dir).tables("stock_resources", "suppliers", "usage_log")
    sql_reports.register_reports(*tables, as_of)


def sql_stock_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    percent: float = 70,
    month: int = 11,
) -> DataFrame:
    """Left join the SQL low-stock report to the monthly usage report on resource name."""
    register_sql_reports(spark, data_dir, as_of=as_of)
    return spark.sql(
        """
        SELECT position, res_id, name, stock_level, threshold, supplier_name, days_until_stockout,
               trend, total_used AS month_used
        FROM low_stock_report(:percent) LEFT JOIN monthly_report(month => :month) USING (name)
        """,
        args={"percent": percent, "month": month},
    )
