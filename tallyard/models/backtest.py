"""Backtest of usage rate forecasts against historical monthly usage."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.functions.amounts import safe_divide, total
from tallyard.functions.dates import in_time_range, month_start
from tallyard.rules import LOOKBACK_DAYS

# Upper bound on the number of month starts within LOOKBACK_DAYS before or after any date.
MAX_CUTOFFS_PER_ROW = 2 * LOOKBACK_DAYS // 28 + 1


def backtest_usage_rate(
    resources: DataFrame, usage: DataFrame, history_start: datetime, as_of: datetime
) -> DataFrame:
    """Return the monthly forecast errors of the per-record mean and the daily mean for each cutoff.

    Cutoffs are the month starts that have a full lookback window of data on both sides.
    """
    lookback = timedelta(days=LOOKBACK_DAYS)
    day = F.col("day")
    cutoff = F.col("cutoff")
    quantity = F.col("quantity_used")
    latest_cutoff = month_start(F.date_add(day, LOOKBACK_DAYS))
    is_before_cutoff = day < cutoff
    past_usage = F.col("past")
    usage_count = F.col("draws")
    actual_usage = F.col("actual")
    usage_by_cutoff = (
        usage.where(in_time_range(F.col("date_used"), history_start, as_of))
        .withColumn("day", F.to_date("date_used"))
        .withColumn("latest", latest_cutoff)
        .withColumn("months_back", F.explode(F.lit(list(range(MAX_CUTOFFS_PER_ROW)))))
        .withColumn("cutoff", F.add_months("latest", -F.col("months_back")))
        .where(F.datediff(day, cutoff) < LOOKBACK_DAYS)
        .where(
            cutoff.between((history_start + lookback).date(), (as_of - lookback).date())
        )
        .groupBy("res_id", "cutoff")
        .agg(
            F.count_if(is_before_cutoff).alias("draws"),
            total(F.when(is_before_cutoff, quantity)).alias("past"),
            total(F.when(~is_before_cutoff, quantity)).alias("actual"),
        )
        .where(usage_count > 0)
        .join(resources, "res_id", "left_semi")
    )
    scaled_error = past_usage * LOOKBACK_DAYS - actual_usage * usage_count
    return usage_by_cutoff.groupBy("cutoff").agg(
        F.count("*").alias("resources_tested"),
        F.avg(F.abs(safe_divide(scaled_error, usage_count))).alias("per_row_error"),
        F.avg(F.abs(past_usage - actual_usage).cast("double")).alias("per_day_error"),
        F.count_if(scaled_error < 0).alias("per_row_too_low"),
    )
