"""Supply forecasting and procurement planning jobs."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyard.models import lateness, procurement, supply_plan, thresholds
from tallyard.models.linear import evaluate_classifier
from tallyard.models.lot_sizing import CostRates
from tallyard.models.procurement import CostParameters
from tallyard.models.supply_plan import PLAIN, PLAN
from tallyard.operators.order_terms import (
    evaluate_planned_orders,
    resolve_resource_terms,
)
from tallyard.operators.ordering import is_created, order_changes
from tallyard.plans.records import build_insert_outputs
from tallyard.rules import DEFAULT_AS_OF
from tallyard.sources.scratch import releases_stages, stage
from tallyard.sources.store import Store

log = logging.getLogger(__name__)

# Train/test cutoff: train on deliveries before this time and score orders placed from it onwards.
DEFAULT_CUTOFF = datetime(2025, 10, 1)


def late_delivery_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train on deliveries before ``cutoff`` and predict the late probability of orders since then.

    Writes ``late_delivery_quality``, evaluated on the scored orders that have been delivered.
    """
    source = Store(spark, data_dir)
    scored = lateness.predict_late_probabilities(
        *source.tables("reorders", "stock_resources"), cutoff
    )
    metrics = evaluate_classifier(scored, "was_late", "late_probability")
    output_store = source.publish(out_dir, late_delivery_quality=metrics)
    log.info(
        "Late deliveries: %s",
        output_store.read("late_delivery_quality").first().asDict(),
    )
    return scored


def _build_candidates_and_orders(
    source: Store, as_of: datetime, weeks: int, rates: CostRates
) -> tuple[DataFrame, DataFrame]:
    table_names = ("stock_resources", "supplier_terms", "reorders", "usage_log")
    since = as_of - timedelta(days=supply_plan.DEMAND_DAYS)
    resources, terms, *history = source.tables(*table_names, since=since)
    candidates = supply_plan.with_supplier_terms(resources, terms)
    planning_inputs = supply_plan.planning_facts(
        candidates.where("reason IS NULL"), *history, as_of, weeks
    )
    return candidates, supply_plan.choose_orders(planning_inputs, weeks, rates)


def procurement_cost_optimization(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    weeks: int = supply_plan.DEFAULT_WEEKS,
    holding_rate: float = CostRates.holding,
    shortage_rate: float = CostRates.shortage,
) -> DataFrame:
    """Plan weekly order quantities within supplier terms to reduce cost and downtime.

    Demand is projected from the last 30 days. The per-unit holding cost is ``holding_rate`` times
    the unit price per week, and the per-unit shortage cost is ``shortage_rate`` times the price.
    No supplier's plan costs more than the baseline policy, which orders four weeks of demand
    whenever a resource would run short.

    Writes ``planned_orders``, ``unplanned_resources`` with the reason for exclusion, and
    ``procurement_costs`` per supplier for both the plan and the baseline policy.
    """
    source = Store(spark, data_dir)
    rates = CostRates(holding_rate, shortage_rate)
    candidates, orders = _build_candidates_and_orders(source, as_of, weeks, rates)
    plan, baseline = (
        supply_plan.build_weekly_projection(orders, policy, rates)
        for policy in (PLAN, PLAIN)
    )
    unplanned = candidates.dropna(subset="reason").select(
        "res_id", "supplier_id", "reason"
    )
    output_store = source.publish(
        out_dir,
        planned_orders=supply_plan.planned_orders(plan, as_of),
        unplanned_resources=unplanned,
        procurement_costs=supply_plan.aggregate_costs(
            plan.unionByName(baseline), "supplier_id"
        ),
    )
    for totals in supply_plan.aggregate_costs(
        output_store.read("procurement_costs")
    ).collect():
        log.info("Procurement: %s", totals.asDict())
    metric_columns = (
        "demand",
        "order_quantity",
        "arrivals",
        "shortage",
        "closing_stock",
        "cost",
    )
    return plan.select("res_id", "week", *metric_columns)


@releases_stages
def release_planned_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    weeks: int = supply_plan.DEFAULT_WEEKS,
    holding_rate: float = CostRates.holding,
    shortage_rate: float = CostRates.shortage,
    audit: bool = False,
) -> DataFrame:
    """Create the first week's orders from the procurement plan and return their outcomes.

    Uses the same plan as ``procurement_cost_optimization``. Run it weekly on its previous output
    so that each plan counts earlier orders as scheduled receipts. Appends to ``reorders``, and to
    ``audit_log`` if ``audit`` is true.
    """
    source = Store(spark, data_dir)
    rates = CostRates(holding_rate, shortage_rate)
    _, orders = _build_candidates_and_orders(source, as_of, weeks, rates)
    planned = supply_plan.build_weekly_projection(orders, PLAN, rates).where(
        "week = 1 AND order_quantity > 0"
    )
    reorders, *tables = source.tables("reorders", "stock_resources", "supplier_terms")
    attempts = stage(
        evaluate_planned_orders(
            planned, resolve_resource_terms(*tables), reorders, as_of
        )
    )
    created = attempts.where(is_created())
    source.publish(
        out_dir,
        **build_insert_outputs(source, "reorders", created, audit, order_changes),
    )
    return attempts.select(
        "res_id",
        "supplier_id",
        "outcome",
        "quantity",
        "order_date",
        "expected_delivery",
    )


def joint_replenishment_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    demand_days: int = procurement.DEFAULT_DEMAND_DAYS,
    per_order: float = CostParameters.per_order,
    per_line: float = CostParameters.per_line,
    yearly_holding_share: float = CostParameters.yearly_holding_share,
    downtime_multiple: float = CostParameters.downtime_multiple,
) -> DataFrame:
    """Compute recurring order cycles for each supplier and its resources, consolidating orders.

    Supplier terms are not required, since lead times and maximum lot sizes come from past orders.
    An order costs ``per_order`` plus ``per_line`` for each resource on it. The annual holding cost
    per unit is ``yearly_holding_share`` times the price, and the downtime cost per unit short is
    ``downtime_multiple`` times the price. Demand is projected from the last ``demand_days`` days.
    Returns a row for every resource that has a supplier.
    """
    table_names = ("stock_resources", "suppliers", "reorders", "usage_log")
    tables = Store(spark, data_dir).tables(
        *table_names, since=as_of - timedelta(days=demand_days)
    )
    costs = CostParameters(per_order, per_line, yearly_holding_share, downtime_multiple)
    planning_inputs = procurement.build_planning_inputs(*tables, as_of, demand_days)
    return procurement.build_order_plan(planning_inputs, as_of, costs)


@releases_stages
def threshold_backtest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    target_percent: float = thresholds.TARGET_FILL_RATE_PERCENT,
) -> DataFrame:
    """Find the lowest reorder threshold that would have met the target fill rate on past usage.

    Simulates automatic reordering at 0.1 to 8 times the current threshold, using the supplier's
    lead time and minimum order quantity. ``target_percent`` is the percentage of the requested
    quantity that must be filled. Writes the totals of every simulation to ``threshold_trials``.
    """
    source = Store(spark, data_dir)
    usage, *tables = source.tables("usage_log", "stock_resources", "supplier_terms")
    trials = thresholds.threshold_trials(resolve_resource_terms(*tables), usage)
    output_store = source.publish(out_dir, threshold_trials=trials)
    return thresholds.select_best_thresholds(
        output_store.read("threshold_trials"), target_percent
    )
