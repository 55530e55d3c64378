"""Per-resource demand time series over fixed-length periods."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.functions.amounts import or_zero
from tallyard.functions.dates import SECONDS_PER_DAY, in_time_range, time_bucket


def with_demand_series(
    resources: DataFrame,
    usage: DataFrame,
    end: datetime,
    period_days: int,
    periods: int,
) -> DataFrame:
    """Add a ``demand`` array of positive usage summed per period up to ``end``, oldest first.

    Usage is aggregated before ``collect_list``, so the array size is bounded by ``periods`` even
    for resources with many usage records.
    """
    start = end - timedelta(days=period_days * periods)
    period = time_bucket(F.col("date_used"), period_days * SECONDS_PER_DAY, start).cast(
        "int"
    )
    sparse_demand = (
        usage.where(
            in_time_range(F.col("date_used"), start, end) & (F.col("quantity_used") > 0)
        )
        .groupBy("res_id", period.alias("period"))
        .agg(F.sum("quantity_used").alias("used"))
        .groupBy("res_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("period", "used"))).alias(
                "demand"
            )
        )
    )
    period_indices = F.sequence(F.lit(0), F.lit(periods - 1))
    dense_demand = F.transform(
        period_indices, lambda index: or_zero(F.try_element_at("demand", index))
    )
    return resources.join(sparse_demand, "res_id", "left").withColumn(
        "demand", dense_demand
    )
