"""Automatic reordering on a stream of micro-batches that may contain late requests.

A resource's state consists of its opening stock, usage totals and orders. It can be rolled back
to any point in time and replayed with :func:`~tallyard.operators.reorder_loop.resume_replay`.
Each balance has ``since`` and ``until`` columns giving the time range the batch affects.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyard.functions.amounts import TOTAL, or_zero, total
from tallyard.functions.dates import days
from tallyard.operators.reorder_loop import resume_replay
from tallyard.primitives.keyed import (
    update_totals,
    apply_changes,
    get_changed_rows,
    join_lookup,
    union_all,
)
from tallyard.rules import LOOKBACK_DAYS

JOURNAL_SCHEMA = """
    seq bigint, ts timestamp_ntz, res_id bigint, quantity_used decimal(10,2), accepted boolean
"""
ORDER_KEYS = ["res_id", "cycle"]
ORDER_SCHEMA = """
    res_id bigint, cycle bigint, order_id bigint, order_date timestamp_ntz,
    delivery_date timestamp_ntz, stock_after decimal(20,2), quantity decimal(10,2),
    refused_quantity decimal(20,2)
"""


def opening_balances(resources: DataFrame) -> DataFrame:
    """Return each resource's initial balance, with no usage and nothing on order."""
    stock_columns = (
        F.col("stock_level").cast(TOTAL).alias(name)
        for name in ("opening_stock", "stock_level")
    )
    zero_totals = (
        F.lit(0).cast(TOTAL).alias(name)
        for name in ("on_order", *_get_balance_deltas())
    )
    return resources.select("res_id", "threshold", *stock_columns, *zero_totals)


def roll_back_orders(
    orders: DataFrame, balances: DataFrame, reverted_requests: DataFrame
) -> DataFrame:
    """Restore orders to their state before ``reverted_requests``."""
    cutoffs = balances.select("res_id", "since")
    prior_orders = orders.join(cutoffs, "res_id").where(
        F.col("order_date") < F.col("since")
    )
    open_orders = prior_orders.where(F.col("delivery_date") > F.col("since"))
    rejected = join_lookup(
        reverted_requests.where(~F.col("accepted")), open_orders, ["res_id"], "inner"
    )
    rejected_before_delivery = rejected.where(F.col("ts") < F.col("delivery_date"))
    deltas = {"refused_quantity": F.col("quantity_used")}
    return update_totals(
        prior_orders, rejected_before_delivery, ORDER_KEYS, deltas, sign=-1
    ).drop("since")


def rewind(
    balances: DataFrame,
    reverted_requests: DataFrame,
    prior_orders: DataFrame,
    requests: DataFrame,
) -> DataFrame:
    """Roll back ``reverted_requests``, then add inventory position and demand from ``requests``."""
    order_totals = prior_orders.groupBy("res_id").agg(
        F.sum("quantity").alias("ordered"),
        F.max_by(F.struct("*"), "cycle").alias("last_order"),
    )
    request_totals = requests.groupBy("res_id").agg(
        F.sum("quantity_used").alias("asked"), F.max("ts").alias("last_request")
    )
    prior_balances = update_totals(
        balances, reverted_requests, ["res_id"], _get_balance_deltas(), sign=-1
    )
    accounts = prior_balances.join(request_totals, "res_id").join(
        order_totals, "res_id", "left"
    )
    position = F.col("opening_stock") + or_zero("ordered") - F.col("used")
    return accounts.withColumn("position", position.cast(TOTAL))


def get_lookback_windows(accounts: DataFrame) -> DataFrame:
    """Return resources that may reorder, with ``since`` as the start of the order-sizing window."""
    may_fall_below_threshold = F.col("position") - _get_quantity_on_order(
        "since"
    ) - F.col("asked") < F.col("threshold")
    candidates = accounts.where(
        may_fall_below_threshold & (_get_quantity_on_order("last_request") == 0)
    )
    return candidates.select(
        "res_id", (F.col("since") - days(LOOKBACK_DAYS)).alias("since")
    )


def evaluate_requests(
    accounts: DataFrame,
    prior_orders: DataFrame,
    recent_entries: DataFrame,
    requests: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return the requests with an ``accepted`` flag, and all the accounts' orders after replay.

    ``recent_entries`` holds the journal entries within the :func:`get_lookback_windows` ranges.
    """

    def to_usage_rows(df: DataFrame) -> DataFrame:
        renamed_columns = F.col("seq").alias("log_id"), F.col("ts").alias("date_used")
        return df.select("res_id", "quantity_used", *renamed_columns)

    accepted_entries = join_lookup(
        recent_entries.where("accepted"), accounts.select("res_id", "since"), ["res_id"]
    )
    prior_usage = accepted_entries.where(F.col("ts") < F.col("since"))
    replay = resume_replay(
        accounts, to_usage_rows(prior_usage), to_usage_rows(requests)
    )
    evaluated = requests.join(replay.refusals, F.col("seq") == F.col("log_id"), "left")
    replayed_orders = replay.orders.to(StructType.fromDDL(ORDER_SCHEMA))
    return (
        evaluated.withColumn("accepted", F.col("log_id").isNull()),
        apply_changes(prior_orders, replayed_orders, ORDER_KEYS),
    )


def closing_balances(
    accounts: DataFrame, evaluated_requests: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute each account's stock level and quantity on order after its last request."""
    is_delivered = F.col("delivery_date") <= F.col("last_request")
    quantity = F.col("quantity")
    order_totals = (
        orders.join(accounts.select("res_id", "last_request"), "res_id")
        .groupBy("res_id")
        .agg(
            total(F.when(is_delivered, quantity)).alias("come"),
            total(quantity).alias("supplied"),
        )
    )
    closing = update_totals(
        accounts, evaluated_requests, ["res_id"], _get_balance_deltas()
    ).join(order_totals, "res_id", "left")
    levels = {
        "stock_level": F.col("opening_stock") + or_zero("come") - F.col("used"),
        "on_order": or_zero(F.col("supplied") - F.col("come")),
    }
    return closing.withColumns(
        {name: level.cast(TOTAL) for name, level in levels.items()}
    )


def diff_orders(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Return new and changed orders, plus key-only tombstones (see :func:`is_retracted`)."""
    tombstones = previous.select(ORDER_KEYS).join(current, ORDER_KEYS, "left_anti")
    return union_all(get_changed_rows(current, previous), tombstones)


def is_retracted() -> Column:
    """Return whether a row from :func:`diff_orders` is a tombstone for a retracted order."""
    return F.col("order_id").isNull()


def _get_quantity_on_order(as_of_column: str) -> Column:
    order = F.col("last_order")
    return F.when(
        order["delivery_date"] > F.col(as_of_column), order["quantity"]
    ).otherwise(0)


def _get_balance_deltas() -> dict[str, Column]:
    """Return the amounts an evaluated request adds to its resource's balance."""
    accepted = F.col("accepted")
    quantity = F.col("quantity_used")
    return {"used": F.when(accepted, quantity), "refused": F.when(~accepted, quantity)}
