"""Post usage requests against stock levels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tallyard import rules
from tallyard.functions.amounts import (
    AMOUNT_TYPE,
    or_zero,
    safe_divide,
    total,
    sum_money,
)
from tallyard.functions.verdicts import (
    OUTCOME_COLUMNS,
    Refusal,
    with_validation_outcome,
)
from tallyard.operators import gate
from tallyard.operators.calendar_rule import with_restriction
from tallyard.operators.feeds import (
    EVENT_ORDER_COLUMNS,
    to_row_changes,
    nullify_empty_strings,
)
from tallyard.operators.lookback import place
from tallyard.primitives.keyed import union_all
from tallyard.primitives.ledger import post_entries
from tallyard.primitives.measures import running_max, running_sum
from tallyard.primitives.ordered import OrderedGroups
from tallyard.sources.schemas import FEED_SCHEMAS
from tallyard.sources.scratch import stage

ACCEPTED = "ACCEPTED"
INSUFFICIENT_STOCK = "INSUFFICIENT_STOCK"
LOW_STOCK_WARNING = "WARNING: Stock level below threshold!"

# Maps each rejection outcome to the table constraint it enforces.
CONSTRAINTS = {
    "UNKNOWN_RESOURCE": "usage_log.res_id is in stock_resources",
    INSUFFICIENT_STOCK: "stock_resources.stock_level >= 0",
    "INVALID_QUANTITY": "usage_log.quantity_used > 0",
}

REQUEST_COLUMNS = tuple(FEED_SCHEMAS["usage_requests"].names)
REQUIRED_REQUEST_COLUMNS = ("seq", "ts", "res_id", "quantity_used")
_ACCOUNT_COLUMNS = ("res_id", "name", "stock_level", "threshold", "unit_price")


def is_accepted() -> Column:
    """Return a predicate that matches accepted requests."""
    return F.col("outcome") == ACCEPTED


def usage_rejection_rules() -> list[Refusal]:
    """Return the rejection rules for usage requests. They require a ``stock_before`` column."""
    quantity = F.col("quantity_used")
    stock = F.col("stock_before")
    return [
        Refusal(stock.isNull(), "UNKNOWN_RESOURCE", -20001, "Resource does not exist"),
        Refusal(quantity > stock, INSUFFICIENT_STOCK, -20002, "Insufficient stock"),
        Refusal(
            or_zero(quantity) <= 0,
            "INVALID_QUANTITY",
            -20099,
            "Quantity must be positive",
        ),
    ]


def _get_stock_level_type(df: DataFrame) -> DataType:
    """Return the type of ``stock_level``. Withdrawals only reduce it, so results always fit."""
    return df.schema["stock_level"].dataType


def _post_withdrawals(grouped_requests: OrderedGroups, quantity: Column) -> DataFrame:
    """Post withdrawals to the ledger, adding ``stock_before`` and ``stock_after``."""
    posted = post_entries(
        grouped_requests, F.col("stock_level"), change=-quantity, needs=quantity
    )
    stock_columns = ("stock_before", "stock_after")
    return posted.withColumns(
        {
            name: F.col(name).cast(_get_stock_level_type(posted))
            for name in stock_columns
        }
    )


def post_requests(
    requests: DataFrame, resources: DataFrame, holidays: DataFrame | None = None
) -> DataFrame:
    """Validate requests in event-time order against each resource's running stock balance.

    A rejected request leaves the balance unchanged, so a later, smaller one may be accepted. If
    ``holidays`` is given, the calendar rule also applies. Adds the resource attributes, the stock
    before and after each request, and the validation outcome.
    """
    quantity = F.col("quantity_used")
    is_eligible = quantity > 0
    rejection_rules = usage_rejection_rules()
    if holidays is not None:
        requests = with_restriction(requests, holidays)
        is_eligible &= F.col("restriction").isNull()
        rejection_rules.append(gate.build_rejection_rule(rules.UPDATE))
    grouped_requests = (
        OrderedGroups.of(requests, ["res_id"], EVENT_ORDER_COLUMNS)
        .without_repeats()
        .joined(resources.select(*_ACCOUNT_COLUMNS))
    )
    return with_validation_outcome(
        _post_withdrawals(grouped_requests, F.when(is_eligible, quantity)),
        rejection_rules,
        ACCEPTED,
    )


def low_stock_warning() -> Column:
    """Return a warning for accepted requests that leave stock below the threshold, else null."""
    return F.when(
        is_accepted() & (F.col("stock_after") < F.col("threshold")), LOW_STOCK_WARNING
    )


def get_accepted_requests(posted: DataFrame) -> DataFrame:
    """Return accepted requests for the usage log, with empty strings converted to null."""
    return nullify_empty_strings(posted.where(is_accepted()))


def get_rejected_requests(posted: DataFrame) -> DataFrame:
    """Return rejected requests with their input columns and validation outcome."""
    input_columns = [name for name in REQUEST_COLUMNS if name in posted.columns]
    return posted.where(~is_accepted()).select(*input_columns, *OUTCOME_COLUMNS)


def union_usage_with_accepted(
    usage: DataFrame, posted: DataFrame, feed: int = 0
) -> DataFrame:
    """Union the usage log with accepted requests for computing usage rates.

    ``valid_from`` makes each request count only from its own position among events with the same
    timestamp.
    """
    accepted = posted.where(is_accepted()).select(
        "res_id",
        F.col("ts").alias("date_used"),
        "quantity_used",
        place(feed).alias("valid_from"),
    )
    return union_all(usage, accepted)


def deduct_stock(resources: DataFrame, posted: DataFrame, stamp: bool) -> DataFrame:
    """Subtract accepted quantities from each resource's stock level.

    Adds the ``accepted`` and ``rejected`` counts and the total quantity ``used``. If ``stamp`` is
    true, sets ``last_updated`` to the timestamp of the latest accepted request.
    """
    per_resource = posted.groupBy("res_id").agg(
        F.count_if(is_accepted()).alias("accepted"),
        F.count_if(~is_accepted()).alias("rejected"),
        total(F.when(is_accepted(), F.col("quantity_used"))).alias("used"),
        F.max(F.when(is_accepted() & F.lit(stamp), F.col("ts"))).alias("last_drawn"),
    )
    return resources.join(per_resource, "res_id", "left").withColumns(
        {
            **{name: or_zero(name) for name in ("accepted", "rejected", "used")},
            "stock_level": (F.col("stock_level") - or_zero("used")).cast(
                _get_stock_level_type(resources)
            ),
            "last_updated": F.coalesce("last_drawn", "last_updated"),
        }
    )


def build_stock_updates(movements: DataFrame, user: str | None) -> DataFrame:
    """Convert movements with ``stock_before`` and ``stock_after`` to resource UPDATE records."""
    unchanged_columns = {name: name for name in ("name", "threshold", "unit_price")}
    old, new = (
        {**unchanged_columns, "stock_level": level}
        for level in ("stock_before", "stock_after")
    )
    return to_row_changes(movements, rules.RESOURCES, rules.UPDATE, old, new, user)


def draw_changes(logged: DataFrame) -> list[DataFrame]:
    """Return the change records for logged withdrawals: usage inserts, then resource updates."""
    return [
        build_usage_inserts(logged),
        build_stock_updates(logged, user="operator_id"),
    ]


def build_usage_inserts(logged: DataFrame) -> DataFrame:
    """Convert new usage rows to INSERT change records for the usage log."""
    new = {name: name for name in ("date_used", "quantity_used", "department")}
    return to_row_changes(
        logged, rules.USAGE_LOG, rules.INSERT, new=new, user="operator_id"
    )


def build_denied_updates(posted: DataFrame) -> DataFrame:
    """Build the attempted stock updates for requests denied by the calendar rule."""
    denied = posted.where(gate.is_denied())
    attempted = denied.withColumn(
        "stock_after", F.col("stock_before") - F.col("quantity_used")
    )
    updates = build_stock_updates(attempted, user="operator_id")
    return updates.withColumn("violation_details", gate.describe_attempted_change())


def summarize_daily_outcomes(posted: DataFrame) -> DataFrame:
    """Aggregate request count and total quantity by day and outcome."""
    return posted.groupBy(
        F.to_date("ts").alias("request_day"), "outcome", "error_code"
    ).agg(F.count("*").alias("requests"), total("quantity_used").alias("quantity"))


def summarize_shortages(posted: DataFrame) -> DataFrame:
    """Return the first rejection time, rejected totals and fill rate per resource with shortages."""
    quantity = F.col("quantity_used")
    is_shortage = F.col("outcome") == INSUFFICIENT_STOCK
    per_resource = (
        posted.where(quantity > 0)
        .groupBy("res_id", "name")
        .agg(
            F.min(F.when(is_shortage, F.col("ts"))).alias("first_refused_at"),
            F.count_if(is_shortage).alias("refused_requests"),
            total(F.when(is_shortage, quantity)).alias("refused_quantity"),
            sum_money(F.when(is_shortage, quantity * F.col("unit_price"))).alias(
                "refused_value"
            ),
            safe_divide(total(F.when(is_accepted(), quantity)), F.sum(quantity)).alias(
                "fill_rate"
            ),
        )
    )
    return per_resource.where(F.col("refused_requests") > 0)


def allocate_stock(requests: DataFrame, resources: DataFrame) -> DataFrame:
    """Allocate stock in FIFO order, partially filling the request that exhausts it.

    Returns accepted requests with the allocated quantity in ``quantity_used`` and the original
    quantity in ``requested``. Partial fills are allowed, so a running sum is enough and no ledger
    is needed.
    """
    quantity = F.col("quantity_used")
    grouped_requests = (
        OrderedGroups.of(requests.where(quantity > 0), ["res_id"], EVENT_ORDER_COLUMNS)
        .without_repeats()
        .measured(asked_before=running_sum(quantity, own_row=False))
        .joined(resources.select(*_ACCOUNT_COLUMNS), "inner")
    )
    available = F.col("stock_level") - F.col("asked_before")
    allocated = F.least(quantity, available)
    return grouped_requests.rows.where(available > 0).withColumns(
        {
            "requested": quantity,
            "quantity_used": allocated.cast(AMOUNT_TYPE),
            "stock_before": available.cast(_get_stock_level_type(resources)),
            "stock_after": (available - allocated).cast(
                _get_stock_level_type(resources)
            ),
            "outcome": F.lit(ACCEPTED),
        }
    )


def reconcile_late_requests(requests: DataFrame, resources: DataFrame) -> DataFrame:
    """Compare posting in arrival order with posting in event-time order, per resource."""
    quantity = F.col("quantity_used")
    valid_quantity = F.when(quantity > 0, quantity)
    withdrawn = F.col("stock_before") - F.col("stock_after")
    arrivals = (
        OrderedGroups.of(
            requests.select(*REQUIRED_REQUEST_COLUMNS), ["res_id"], ["seq"]
        )
        .without_repeats()
        .measured(latest_ts=running_max("ts"))
        .joined(resources.select("res_id", "stock_level"), "inner")
    )
    by_arrival = _post_withdrawals(arrivals, valid_quantity).select(
        *REQUIRED_REQUEST_COLUMNS,
        "stock_level",
        (F.col("latest_ts") > F.col("ts")).alias("late"),
        withdrawn.alias("taken_on_arrival"),
    )
    by_event_time = _post_withdrawals(
        OrderedGroups.of(stage(by_arrival), ["res_id"], EVENT_ORDER_COLUMNS),
        valid_quantity,
    )

    def compute_closing_stock(withdrawn_quantity: Column) -> Column:
        return (F.max("stock_level") - F.sum(withdrawn_quantity)).cast(
            _get_stock_level_type(resources)
        )

    return by_event_time.groupBy("res_id").agg(
        F.count("*").alias("requests"),
        F.count_if("late").alias("late_requests"),
        compute_closing_stock(F.col("taken_on_arrival")).alias("closing_by_arrival"),
        compute_closing_stock(withdrawn).alias("closing_by_time"),
        F.count_if(withdrawn != F.col("taken_on_arrival")).alias("changed_verdicts"),
    )
