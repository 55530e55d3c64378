"""Resource consumption reports."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.functions.amounts import (
    AMOUNT_TYPE,
    TOTAL,
    or_zero,
    safe_divide,
    divide_rounded,
    total,
)
from tallyard.functions.dates import (
    days_before,
    in_time_range,
    timestamp_literal,
    subtract_one_month,
)
from tallyard.operators.calendar_rule import with_holiday_flag
from tallyard.primitives.measures import (
    group_sum,
    previous_row,
    row_number,
    running_sum,
)
from tallyard.primitives.ordered import OrderedGroups, add_sequence_numbers
from tallyard.sources.scratch import stage

# A monthly total above this threshold triggers the recommendation.
HIGH_CONSUMPTION_THRESHOLD = 1000
HIGH_CONSUMPTION_ADVICE = "RECOMMENDATION: High consumption - monitor stock closely"

EXPLOSIVES_CATEGORY = "Blasting"

USAGE_COLUMNS = ("log_id", "res_id", "date_used", "quantity_used")


def get_latest_usage(usage: DataFrame, limit: int) -> DataFrame:
    """Return the latest usage log rows, newest first."""
    newest_first = usage.orderBy(F.desc("date_used"), F.desc("log_id"))
    return newest_first.limit(limit).select(*USAGE_COLUMNS, "department")


def summarize_trailing_month(
    resources: DataFrame, usage: DataFrame, as_of: datetime
) -> DataFrame:
    """Return total, mean and peak usage for each resource used since one month before ``as_of``.

    Like every usage rate in this project, ``avg_daily`` is the mean per withdrawal, not per day.
    """
    total_consumption = F.col("total_consumption")
    usage_by_resource = (
        usage.where(F.col("date_used") >= timestamp_literal(subtract_one_month(as_of)))
        .groupBy("res_id")
        .agg(
            F.sum("quantity_used").alias("total_consumption"),
            F.count("*").alias("draws"),
            F.max("quantity_used").alias("peak_usage"),
        )
    )
    return resources.join(usage_by_resource, "res_id").select(
        "res_id",
        "name",
        "category",
        total_consumption,
        divide_rounded(total_consumption, F.col("draws"), decimals=2)
        .cast(AMOUNT_TYPE)
        .alias("avg_daily"),
        "peak_usage",
        F.when(
            total_consumption > HIGH_CONSUMPTION_THRESHOLD, HIGH_CONSUMPTION_ADVICE
        ).alias("recommendation"),
    )


def rank_by_total_usage(totals: DataFrame) -> DataFrame:
    """Rank and sort :func:`summarize_trailing_month` rows by total consumption, descending."""
    sort_keys = [-F.col("total_consumption"), -F.col("res_id")]
    return add_sequence_numbers(totals, "position", sort_keys).orderBy("position")


def compute_monthly_totals(
    resources: DataFrame, usage: DataFrame, year: int, month: int
) -> DataFrame:
    """Sum usage by resource name for one calendar month."""
    start = datetime(year, month, 1)
    end = (start + timedelta(days=31)).replace(day=1)
    usage_by_resource = (
        usage.where(in_time_range(F.col("date_used"), start, end))
        .groupBy("res_id")
        .agg(F.sum("quantity_used").alias("used"))
    )
    joined = usage_by_resource.join(resources, "res_id")
    return joined.groupBy("name").agg(total("used").alias("total_used"))


def with_running_metrics(usage: DataFrame) -> DataFrame:
    """Add a ``running_total`` and a three-row moving average per resource.

    Rows of a resource that have the same timestamp share the same running total.
    """
    quantity = F.col("quantity_used")
    windowed = (
        OrderedGroups.of(usage, ["res_id"], ["date_used", "log_id"])
        .measured(so_far=running_sum(quantity), one_back=previous_row(quantity))
        .measured_among_ties(
            tie_total=group_sum(quantity), tie_so_far=running_sum(quantity)
        )
        .measured(two_back=previous_row("one_back.quantity_used"))
    )
    running_total = F.col("so_far") + F.col("tie_total") - F.col("tie_so_far")
    lagged_quantities = [
        F.col("one_back.quantity_used"),
        F.col("two_back.quantity_used"),
    ]
    moving_avg = safe_divide(
        sum(map(or_zero, lagged_quantities), quantity),
        sum((value.isNotNull().cast("int") for value in lagged_quantities), F.lit(1)),
    )
    return windowed.rows.select(
        *usage.columns,
        running_total.cast(TOTAL).alias("running_total"),
        moving_avg.alias("moving_avg"),
    )


def with_daily_rank(usage: DataFrame) -> DataFrame:
    """Rank withdrawals within each day, largest first. Ties share a rank and leave a gap."""
    keyed = usage.withColumns(
        {"day": F.to_date("date_used"), "size": -F.col("quantity_used")}
    )
    numbered = (
        OrderedGroups.of(keyed, ["day"], ["size", "log_id"])
        .measured(place=row_number())
        .measured_among_ties(place_in_tie=row_number())
    )
    rank = F.col("place") - F.col("place_in_tie") + 1
    return numbered.rows.select(*usage.columns, rank.alias("daily_rank"))


def compute_window_analytics(
    usage: DataFrame, as_of: datetime, lookback_days: int
) -> DataFrame:
    """Return recent withdrawals with their running total, moving average and daily rank."""
    recent_usage = usage.where(
        F.col("date_used") >= days_before(as_of, lookback_days)
    ).select(*USAGE_COLUMNS)
    return (
        with_running_metrics(stage(with_daily_rank(recent_usage)))
        .select(*USAGE_COLUMNS, "running_total", "moving_avg", "daily_rank")
        .orderBy("res_id", "date_used", "log_id")
    )


def build_explosives_register(
    resources: DataFrame, usage: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Aggregate explosives usage by resource and day, with totals for rows missing an operator."""
    explosives = resources.where(
        F.col("category").rlike(rf"(?i)\A *{EXPLOSIVES_CATEGORY} *\z")
    )
    operator_id = F.when(F.trim("operator_id") != "", F.col("operator_id"))
    register = (
        usage.join(explosives, "res_id")
        .groupBy("res_id", F.to_date("date_used").alias("usage_day"), "name")
        .agg(
            F.count("*").alias("draws"),
            total("quantity_used").alias("quantity"),
            F.count_distinct(operator_id).alias("operators"),
            F.count_if(operator_id.isNull()).alias("unattributed_draws"),
            total(F.when(operator_id.isNull(), F.col("quantity_used"))).alias(
                "unattributed_quantity"
            ),
        )
    )
    return with_holiday_flag(register, holidays, F.col("usage_day"), "on_holiday")
