"""Exact and approximate pattern analysis over the full usage log."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.operators import usage_estimates, usage_patterns
from tallyard.sources.store import Store


def _read_usage_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return Store(spark, data_dir).read("usage_log")


def double_usage_entries(
    spark: SparkSession, data_dir: str, *, within_seconds: int = 120
) -> DataFrame:
    """Find usage records that are likely duplicate entries of the same withdrawal."""
    return usage_patterns.find_duplicate_usage(
        _read_usage_log(spark, data_dir), within_seconds
    )


def usage_outliers(
    spark: SparkSession, data_dir: str, *, min_draws: int = 20
) -> DataFrame:
    """Find unusually large withdrawals per resource, which may indicate a typo, leak or theft."""
    return usage_patterns.find_usage_outliers(
        _read_usage_log(spark, data_dir), min_draws
    )


def resource_kits(
    spark: SparkSession, data_dir: str, *, min_baskets: int = 5
) -> DataFrame:
    """Find frequent itemsets of two or three resources that could be ordered as a kit."""
    return usage_patterns.find_frequent_kits(
        _read_usage_log(spark, data_dir), min_baskets
    )


def approx_usage_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile withdrawal quantity by category and month."""
    tables = Store(spark, data_dir).tables("stock_resources", "usage_log")
    return usage_estimates.estimate_usage_percentiles(*tables)


def approx_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of active resources, operators and machines, monthly and overall."""
    return usage_estimates.estimate_active_counts(_read_usage_log(spark, data_dir))


def approx_busiest_equipment(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.005
) -> DataFrame:
    """Return approximate counts for equipment that accounts for a large share of withdrawals."""
    return usage_estimates.estimate_frequent_equipment(
        _read_usage_log(spark, data_dir), min_share
    )
