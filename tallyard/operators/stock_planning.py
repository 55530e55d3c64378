"""Stock planning: historical balances, coverage until delivery and threshold reviews."""

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyard import rules
from tallyard.functions import orders
from tallyard.functions.amounts import MONEY_TYPE, TOTAL, or_zero, safe_divide, total
from tallyard.functions.dates import in_time_range, timestamp_literal, seconds_between
from tallyard.operators.metrics import stockout_days
from tallyard.primitives.keyed import union_all
from tallyard.primitives.measures import row_number, running_sum
from tallyard.primitives.ordered import OrderedGroups

# Safety stock z-score for a 95% cycle service level.
SERVICE_FACTOR = 1.65


def daily_stock_history(
    resources: DataFrame,
    usage: DataFrame,
    reorders: DataFrame,
    as_of: datetime,
    days: int,
) -> DataFrame:
    """Return each resource's daily movements and closing stock for the days before ``as_of``.

    Balances are computed backward from the current stock level. Negative balances are kept
    because they reveal unrecorded movements.
    """
    end = datetime.combine(as_of, time.min)
    start = end - timedelta(days=days)
    withdrawals = usage.where(in_time_range(F.col("date_used"), start, end)).select(
        "res_id",
        F.to_date("date_used").alias("day"),
        F.col("quantity_used").alias("used"),
    )
    receipts = reorders.where(
        (F.col("status") == rules.DELIVERED)
        & in_time_range(F.col("actual_delivery"), start, end)
    ).select("res_id", F.to_date("actual_delivery").alias("day"), "quantity")
    daily_totals = F.struct(
        total("used").alias("used"), total("quantity").alias("delivered")
    )
    movements = (
        union_all(withdrawals, receipts)
        .groupBy("res_id", "day")
        .agg(daily_totals.alias("moved"))
        .groupBy("res_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("day", "moved"))).alias(
                "movements"
            )
        )
    )

    # Repartition before exploding the dates to keep the shuffle small. Each window partition
    # holds only one row per day.
    calendar = F.sequence(F.lit(start.date()), F.lit(end.date() - timedelta(days=1)))
    day_movement = F.try_element_at("movements", "stock_day")
    resource_days = (
        resources.join(movements, "res_id", "left")
        .repartition("res_id")
        .withColumn("stock_day", F.explode(calendar))
        .withColumns(
            {
                "used": or_zero(day_movement["used"]),
                "delivered": or_zero(day_movement["delivered"]),
            }
        )
    )
    later_days_window = (
        Window.partitionBy("res_id")
        .orderBy(F.desc("stock_day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    later_net_outflow = or_zero(
        F.sum(F.col("used") - F.col("delivered")).over(later_days_window)
    )
    closing_stock = (F.col("stock_level") + later_net_outflow).cast(TOTAL)
    return resource_days.withColumn("closing_stock", closing_stock).select(
        "res_id",
        "stock_day",
        "used",
        "delivered",
        "closing_stock",
        (F.col("closing_stock") < F.col("threshold")).alias("below_threshold"),
    )


def stockout_before_delivery(
    resources: DataFrame, usage: DataFrame, reorders: DataFrame, as_of: datetime
) -> DataFrame:
    """Predict whether each resource in use has enough stock to last until its next order is due."""
    due_date = F.col("expected_delivery")
    on_order = (
        reorders.where(orders.is_active())
        .groupBy("res_id")
        .agg(
            F.count("*").alias("active_orders"),
            F.min(F.when(due_date >= timestamp_literal(as_of), due_date)).alias(
                "next_due"
            ),
        )
    )
    days_left = F.col("days_until_stockout")
    gap_days = F.datediff(F.to_date("next_due"), F.lit(as_of.date())) - days_left
    coverage = (
        F.when(F.col("active_orders").isNull(), "NO_ORDER")
        .when(F.col("next_due").isNull(), "NO_DUE_DATE")
        .when(gap_days > 0, "GAP")
        .otherwise("COVERED")
    )
    return (
        stockout_days(resources, usage, as_of)
        .where(days_left.isNotNull())
        .join(on_order, "res_id", "left")
        .select(
            "res_id",
            days_left,
            or_zero("active_orders").alias("active_orders"),
            "next_due",
            F.when(gap_days < 0, 0).otherwise(gap_days).alias("gap_days"),
            coverage.alias("coverage"),
        )
    )


def with_daily_demand(
    resources: DataFrame, usage: DataFrame, as_of: datetime, days: int
) -> DataFrame:
    """Add the ``daily_mean`` and ``daily_stddev`` of demand, counting days without usage as 0."""
    demand = F.col("demand")
    in_review_period = in_time_range(
        F.col("date_used"), as_of - timedelta(days=days), as_of
    )
    # The sums are exact, so the one-pass variance formula is safe from catastrophic cancellation.
    variance_numerator = F.sum(demand * demand) * days - F.sum(demand) * F.sum(demand)
    demand_stats = (
        usage.where(in_review_period & (F.col("quantity_used") > 0))
        .groupBy("res_id", F.to_date("date_used"))
        .agg(F.sum("quantity_used").alias("demand"))
        .groupBy("res_id")
        .agg(
            (F.sum(demand).cast("double") / days).alias("daily_mean"),
            (F.sqrt(variance_numerator) / days).alias("daily_stddev"),
        )
    )
    return resources.join(demand_stats, "res_id", "left").fillna(
        0.0, ["daily_mean", "daily_stddev"]
    )


def threshold_review(
    resources: DataFrame,
    usage: DataFrame,
    reorders: DataFrame,
    as_of: datetime,
    days: int,
) -> DataFrame:
    """Compare each threshold with the reorder point derived from demand and actual lead times."""
    lead_times = (
        reorders.where(orders.has_lead_time())
        .groupBy("res_id")
        .agg(F.avg(orders.lead_days()).alias("lead_days"))
    )
    lead_days = F.col("lead_days")
    reorder_point = F.col("daily_mean") * lead_days + SERVICE_FACTOR * F.col(
        "daily_stddev"
    ) * F.sqrt(lead_days)
    return (
        with_daily_demand(resources, usage, as_of, days)
        .join(lead_times, "res_id", "left")
        .fillna(float(rules.LEAD_DAYS), "lead_days")
        .select(
            "res_id",
            "threshold",
            "daily_mean",
            "daily_stddev",
            lead_days,
            reorder_point.alias("reorder_point"),
            safe_divide(F.col("threshold"), reorder_point).alias("threshold_cover"),
        )
    )


def build_fifo_layers(
    resources: DataFrame, reorders: DataFrame, as_of: datetime
) -> DataFrame:
    """Split the stock on hand into FIFO layers by receipt, numbered from newest to oldest."""
    quantity = F.col("quantity")
    delivered_at = F.col("actual_delivery")
    is_delivered = (F.col("status") == rules.DELIVERED) & (
        delivered_at < timestamp_literal(as_of)
    )
    receipts = reorders.where(is_delivered & (quantity > 0))
    # An undated placeholder receipt sorts last and absorbs any stock not covered by real receipts.
    candidates = union_all(
        receipts.select("res_id", "order_id", quantity, delivered_at),
        resources.select("res_id", F.col("stock_level").alias("quantity")),
    )
    sort_keys = {
        "is_undated": delivered_at.isNull(),
        "age": seconds_between(delivered_at, timestamp_literal(as_of)),
        "reversed_id": F.bitwise_not("order_id"),
    }
    layers = (
        OrderedGroups.of(candidates.withColumns(sort_keys), ["res_id"], list(sort_keys))
        .measured(layer=row_number(), newer=running_sum(quantity, own_row=False))
        .joined(
            resources.select("res_id", "category", "stock_level", "unit_price"), "inner"
        )
    )
    on_hand = F.least(quantity, F.col("stock_level") - F.col("newer"))
    return layers.rows.where(on_hand > 0).select(
        "res_id",
        "layer",
        "category",
        "order_id",
        F.datediff(F.lit(as_of.date()), delivered_at).cast("bigint").alias("age_days"),
        on_hand.cast(resources.schema["stock_level"].dataType).alias("on_hand"),
        (on_hand * F.col("unit_price")).cast(MONEY_TYPE).alias("stock_value"),
    )
