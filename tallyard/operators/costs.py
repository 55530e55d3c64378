"""Inventory valuation and consumption cost reports.

When usage rows are joined to resources, both sides are read directly from their tables so that
adaptive query execution can split skewed partitions. The aggregate that follows is small.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard import rules
from tallyard.functions import orders
from tallyard.functions.amounts import MONEY_TYPE, or_zero, safe_divide, sum_money
from tallyard.functions.dates import in_time_range, month_start
from tallyard.functions.text import extract_audit_amount, normalize_label
from tallyard.primitives.keyed import union_all
from tallyard.primitives.measures import (
    group_sum,
    last_non_null,
    row_number,
    running_sum,
)
from tallyard.primitives.ordered import OrderedGroups
from tallyard.sources.scratch import stage

# Cutoffs for classes A and B, as cumulative percentages of total consumption cost.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def build_cost_rollup(resources: DataFrame, usage: DataFrame) -> DataFrame:
    """Roll up consumption at current prices by month, department and category, with subtotals."""
    agg_exprs = [
        or_zero(F.sum("usage_rows")).alias("usage_rows"),
        or_zero(F.sum("unpriced_rows")).alias("unpriced_rows"),
        sum_money("cost").alias("cost"),
    ]
    # Pre-aggregate so that label normalization and the rollup's row expansion run on fewer rows.
    pre_aggregated = (
        usage.join(resources, "res_id")
        .groupBy(
            month_start("date_used").alias("month_start"), "department", "category"
        )
        .agg(
            F.count("*").alias("usage_rows"),
            F.count_if(F.col("unit_price").isNull()).alias("unpriced_rows"),
            F.sum(F.col("quantity_used") * F.col("unit_price")).alias("cost"),
        )
        .withColumns(
            {name: normalize_label(name) for name in ("department", "category")}
        )
    )
    # A rollup of empty input returns no rows, so add a placeholder to guarantee a grand total.
    placeholder = usage.sparkSession.range(1).select(F.lit(0).alias("usage_rows"))
    grain = F.get(
        F.lit(["CATEGORY", "DEPARTMENT", "MONTH", "TOTAL"]),
        F.bit_count(F.grouping_id()),
    )
    dimensions = ["month_start", "department", "category"]
    return (
        union_all(pre_aggregated, placeholder)
        .rollup(*dimensions)
        .agg(grain.alias("grain"), *agg_exprs)
        .where((F.col("usage_rows") > 0) | (F.col("grain") == "TOTAL"))
        .select("grain", *dimensions, "usage_rows", "unpriced_rows", "cost")
    )


def inventory_kpis(
    resources: DataFrame, usage: DataFrame, reorders: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute stock value, shortages, on-order value and year-to-date turnover by category."""
    is_ytd = in_time_range(F.col("date_used"), datetime(as_of.year, 1, 1), as_of)
    ytd_usage = (
        usage.where(is_ytd).groupBy("res_id").agg(F.sum("quantity_used").alias("used"))
    )
    on_order = (
        reorders.where(orders.is_active())
        .groupBy("res_id")
        .agg(F.sum("quantity").alias("ordered"))
    )
    stock_level = F.col("stock_level")
    price = F.col("unit_price")
    stock_value = F.col("stock_value")
    return (
        resources.join(ytd_usage, "res_id", "left")
        .join(on_order, "res_id", "left")
        .groupBy(normalize_label("category").alias("category"))
        .agg(
            F.count("*").alias("resource_count"),
            F.count_if(stock_level < F.col("threshold")).alias("below_threshold"),
            F.count_if(stock_level <= 0).alias("out_of_stock"),
            sum_money(stock_level * price).alias("stock_value"),
            sum_money(F.col("ordered") * price).alias("on_order_value"),
            sum_money(F.col("used") * price).alias("used_value"),
        )
        .withColumn(
            "turnover",
            F.when(stock_value > 0, safe_divide(F.col("used_value"), stock_value)),
        )
    )


def assign_abc_classes(resources: DataFrame, usage: DataFrame) -> DataFrame:
    """Assign each resource an ABC class by cumulative share of consumption cost.

    A resource that straddles a cutoff stays in the higher class.
    """
    usage_totals = (
        usage.where(F.col("quantity_used") > 0)
        .groupBy("res_id")
        .agg(F.sum("quantity_used").alias("drawn"))
    )
    consumption_cost = F.greatest(F.col("drawn") * F.col("unit_price"), F.lit(0)).cast(
        MONEY_TYPE
    )
    resource_costs = resources.join(usage_totals, "res_id", "left").select(
        "res_id", consumption_cost.alias("used_value")
    )

    used_value = F.col("used_value")
    ranked = OrderedGroups.of(
        stage(resource_costs).withColumn("dearest_first", -used_value),
        [],
        ["dearest_first", "res_id"],
    ).measured(
        position=row_number(),
        so_far=running_sum(used_value),
        overall=group_sum(used_value),
    )
    scaled_preceding_total = (F.col("so_far") - used_value) * 100
    abc_class = (
        F.when(used_value == 0, "C")
        .when(scaled_preceding_total < F.col("overall") * CLASS_A_PERCENT, "A")
        .when(scaled_preceding_total < F.col("overall") * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.rows.select(
        "res_id",
        used_value,
        "position",
        F.col("so_far").cast(MONEY_TYPE).alias("cumulative_value"),
        abc_class.alias("abc_class"),
    )


def extract_price_history(audit_log: DataFrame) -> DataFrame:
    """Extract prices from successful resource updates in the audit log; null if unparseable."""
    res_id = F.col("record_id").try_cast("bigint")
    updates = audit_log.where(
        (F.col("table_name") == rules.RESOURCES)
        & (F.col("operation_type") == rules.UPDATE)
        & (F.col("status") == rules.SUCCESS)
        & (res_id.cast("string") == F.col("record_id"))
    )
    price = extract_audit_amount(F.col("new_values"), "unit_price").alias("price")
    return updates.select(res_id.alias("res_id"), "operation_date", "audit_id", price)


def compute_cost_at_historic_prices(
    resources: DataFrame, usage: DataFrame, audit_log: DataFrame
) -> DataFrame:
    """Compute each resource's monthly cost at as-of prices, falling back to the current price."""
    price_events = extract_price_history(audit_log).select(
        "res_id",
        F.col("operation_date").alias("at"),
        F.lit(False).alias("is_draw"),
        F.col("audit_id").alias("id"),
        "price",
    )
    usage_events = usage.select(
        "res_id",
        F.col("date_used").alias("at"),
        F.lit(True).alias("is_draw"),
        F.col("log_id").alias("id"),
        "quantity_used",
    )
    priced_events = (
        OrderedGroups.of(
            union_all(price_events, usage_events), ["res_id"], ["at", "is_draw", "id"]
        )
        .measured(price_then=last_non_null(F.col("price")))
        .joined(resources.select("res_id", "unit_price"), "inner")
    )
    effective_price = F.coalesce("price_then", "unit_price")
    return (
        priced_events.rows.where("is_draw")
        .groupBy("res_id", month_start("at").alias("month_start"))
        .agg(
            F.count("*").alias("usage_rows"),
            F.count_if(F.col("price_then").isNull()).alias("fallback_rows"),
            sum_money(F.col("quantity_used") * effective_price).alias("cost"),
        )
    )
