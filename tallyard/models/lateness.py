"""Predict the probability that an order arrives after its due date."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard import rules
from tallyard.functions import orders
from tallyard.functions.amounts import or_zero
from tallyard.functions.dates import timestamp_literal
from tallyard.models.linear import fit_logistic_regression
from tallyard.sources.scratch import stage

# Smooth each supplier's statistics with this many pseudo-deliveries (default lead time, half of
# them late) so that a short delivery history does not carry too much weight.
PRIOR_DELIVERIES = 2


def predict_late_probabilities(
    reorders: DataFrame, resources: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on deliveries before the cutoff and score the orders placed on or after it.

    The features are the supplier's delivery history and the lead time the order allows. Only the
    resource, order date and due date of a scored order are used for its prediction.
    """
    order_date = F.col("order_date")
    cutoff_ts = timestamp_literal(cutoff)
    orders_with_due_date = reorders.where(F.col("expected_delivery").isNotNull()).join(
        resources.select("res_id", "supplier_id"), "res_id", "left"
    )
    delivered = orders_with_due_date.where(
        orders.has_lead_time()
        & (order_date < cutoff_ts)
        & (F.col("actual_delivery") < cutoff_ts)
    )
    order_stats = {
        "deliveries": F.lit(1),
        "late": orders.was_late().cast("int"),
        "lead_days": _days_from_order("actual_delivery"),
    }
    sums = [F.sum(value).alias(name) for name, value in order_stats.items()]
    supplier_stats = stage(delivered.groupBy("supplier_id").agg(*sums))

    # Leave each example's own outcome out of its supplier's statistics to avoid target leakage.
    features = _build_features(
        *(or_zero(F.col(name) - value) for name, value in order_stats.items())
    )
    examples = delivered.join(supplier_stats, "supplier_id", "left").withColumns(
        features
    )
    probability = fit_logistic_regression(examples, list(features), orders.was_late())
    return (
        orders_with_due_date.where(order_date >= cutoff_ts)
        .join(supplier_stats, "supplier_id", "left")
        .withColumns(_build_features(*map(or_zero, order_stats)))
        .select(
            "order_id",
            "res_id",
            orders.was_late().alias("was_late"),
            probability.alias("late_probability"),
        )
    )


def _days_from_order(timestamp_col: str) -> Column:
    return F.datediff(F.to_date(timestamp_col), F.to_date("order_date"))


def _build_features(
    delivery_count: Column, late_count: Column, total_lead_days: Column
) -> dict[str, Column]:
    mean_lead_days = (total_lead_days + PRIOR_DELIVERIES * rules.LEAD_DAYS) / (
        delivery_count + PRIOR_DELIVERIES
    )
    late_odds = (late_count + PRIOR_DELIVERIES / 2) / (
        delivery_count - late_count + PRIOR_DELIVERIES / 2
    )
    return {
        "supplier_odds": F.log(late_odds),
        "usual_lead": F.log1p(mean_lead_days),
        "allowed_lead": F.log1p(
            F.greatest(_days_from_order("expected_delivery"), F.lit(0))
        ),
    }
