"""Reports on purchase orders and their suppliers."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard import rules
from tallyard.functions import orders
from tallyard.functions.amounts import sum_money
from tallyard.functions.dates import timestamp_literal
from tallyard.primitives.ordered import median, with_group_positions
from tallyard.sources.scratch import stage


def list_orders(reorders: DataFrame, resources: DataFrame) -> DataFrame:
    """Return all orders for known resources, newest first."""
    return (
        reorders.join(resources, "res_id")
        .select(
            "order_id",
            F.col("name").alias("resource_name"),
            "order_date",
            "quantity",
            "status",
            "expected_delivery",
        )
        .orderBy(F.desc("order_date"), F.desc("order_id"))
    )


def supplier_scorecard(
    suppliers: DataFrame, resources: DataFrame, reorders: DataFrame
) -> DataFrame:
    """Compute order counts, cancellations, lead times and on-time delivery rate per supplier."""
    is_delivered = orders.has_lead_time().eqNullSafe(True)
    supplier_orders = reorders.join(
        resources.where(F.col("supplier_id").isNotNull()), "res_id"
    ).select(
        "supplier_id",
        "order_id",
        (F.col("status") == rules.CANCELLED).alias("is_cancelled"),
        is_delivered.alias("delivered"),
        F.when(is_delivered, orders.lead_days()).alias("lead_days"),
        F.when(is_delivered, ~orders.was_late()).cast("int").alias("on_time"),
    )
    metrics = (
        with_group_positions(
            stage(supplier_orders),
            ["supplier_id", "delivered"],
            ["lead_days", "order_id"],
        )
        .rows.groupBy("supplier_id")
        .agg(
            F.count("*").alias("order_count"),
            F.count_if("is_cancelled").alias("cancelled"),
            F.count("lead_days").alias("deliveries"),
            F.avg("lead_days").alias("mean_lead_days"),
            median("lead_days").alias("median_lead_days"),
            F.avg("on_time").alias("on_time_share"),
        )
    )
    scorecard = suppliers.select("supplier_id", "name").join(
        metrics, "supplier_id", "left"
    )
    return scorecard.fillna(0, ["order_count", "cancelled", "deliveries"])


def summarize_open_orders(
    suppliers: DataFrame, resources: DataFrame, reorders: DataFrame, as_of: datetime
) -> DataFrame:
    """Aggregate open orders by supplier and status. Unknown suppliers are grouped under null."""
    due_date = F.col("expected_delivery")
    contacts = suppliers.select(
        "supplier_id", F.col("contact").alias("supplier_contact")
    )
    resource_lookup = resources.select(
        "res_id", "unit_price", F.col("supplier_id").alias("named_supplier")
    )
    return (
        reorders.where(orders.is_active())
        .join(resource_lookup, "res_id", "left")
        .join(contacts, F.col("named_supplier") == F.col("supplier_id"), "left")
        .groupBy("supplier_id", "status", "supplier_contact")
        .agg(
            F.count("*").alias("open_orders"),
            F.count_if(due_date < timestamp_literal(as_of)).alias("overdue"),
            F.count_if(due_date.isNull()).alias("undated"),
            F.min("order_date").alias("oldest_order_date"),
            sum_money(F.col("quantity") * F.col("unit_price")).alias("open_value"),
        )
    )
