"""Apply the period's edits and stock movements to resources, and evaluate the resulting reorders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard import rules
from tallyard.functions.verdicts import with_validation_outcome
from tallyard.operators import deliveries, gate, merges, ordering, usage_posting
from tallyard.operators.lookback import place
from tallyard.operators.period.edits import filter_applied_edits
from tallyard.operators.period.timeline import (
    DRAW,
    EDIT,
    EVENT,
    ORDER_REQUEST,
    RECEIPT,
    TIME_ORDER_COLUMNS,
    is_from_feed,
    version,
)
from tallyard.operators.usage_posting import ACCEPTED, is_accepted
from tallyard.primitives.keyed import last_per_key, union_all
from tallyard.primitives.ledger import post_entries
from tallyard.primitives.measures import last_non_null, running_sum
from tallyard.primitives.ordered import OrderedGroups
from tallyard.sources.scratch import stage


def post_transactions(
    transactions: DataFrame,
    active_order_deltas: DataFrame,
    edits: DataFrame,
    resources: DataFrame,
) -> DataFrame:
    """Add the point-in-time stock, ``active_orders`` and validation outcome to each transaction."""
    is_transaction = F.col("opened").isNull()
    matched = (
        OrderedGroups.of(
            stage(union_all(transactions, active_order_deltas)),
            ["res_id"],
            TIME_ORDER_COLUMNS,
        )
        .measured(
            edit=last_non_null(
                F.when(is_transaction & is_from_feed(EDIT), F.col("seq"))
            ),
            active_orders=running_sum("opened"),
        )
        .rows.where(is_transaction)
        .select("*", version("edit"))
    )
    attribute_columns = ("name", "stock_level", "threshold", "unit_price")
    upserts = filter_applied_edits(edits, rules.RESOURCES).where(~merges.is_delete())
    versions = union_all(
        resources.select("res_id", version(), *attribute_columns),
        upserts.select(
            "res_id", version("seq"), *merges.get_new_image_columns(attribute_columns)
        ),
    )
    accounts = OrderedGroups.of(
        stage(matched), ["res_id", "version"], TIME_ORDER_COLUMNS
    ).joined(versions)

    requested_delta = _get_requested_delta()
    delta = F.when(
        F.col("restriction").isNull() & (~is_from_feed(DRAW) | (requested_delta < 0)),
        requested_delta,
    )
    required_stock = F.when(~is_from_feed(EVENT) & (delta < 0), -delta)
    unknown_resource_rule, *other_usage_rules = usage_posting.usage_rejection_rules()
    restriction_rule = gate.build_rejection_rule(rules.UPDATE)
    rejection_rules = [
        restriction_rule.only_if(is_from_feed(EVENT)),
        unknown_resource_rule,
        *(rule.only_if(is_from_feed(DRAW)) for rule in other_usage_rules),
        *(
            rule.only_if(is_from_feed(RECEIPT))
            for rule in deliveries.get_line_rejection_rules()
        ),
        restriction_rule,
    ]
    posted = post_entries(accounts, F.col("stock_level"), delta, required_stock)
    return with_validation_outcome(posted, rejection_rules, ACCEPTED)


def judge_attempts(
    ledger: DataFrame, edits: DataFrame, usage_versions: DataFrame
) -> DataFrame:
    """Evaluate requested and automatic reorder attempts, allowing one new order per resource.

    Each attempt is sized from the ``usage_versions`` valid at its timestamp, using the same rule
    as the standalone job for that attempt type: a request also counts rows dated after it.
    """
    is_requested = is_from_feed(ORDER_REQUEST)
    ledger_attempts = to_resource_updates(ledger).where(
        is_requested | ordering.is_threshold_crossing()
    )
    levels = ledger.where(is_from_feed(EDIT)).select(
        "seq", "stock_level", "threshold", "active_orders"
    )
    edit_attempts = (
        filter_applied_edits(edits, rules.RESOURCES)
        .where(ordering.is_threshold_crossing())
        .join(levels, "seq")
    )
    attempts = union_all(
        ledger_attempts.withColumn("stock_level", F.col("stock_after")), edit_attempts
    )
    keyed_attempts = attempts.withColumn("place", place(F.col("feed")))
    evaluated = ordering.evaluate_attempts(
        keyed_attempts, usage_versions, open_ended=is_requested, ties=["line"]
    )
    return evaluated.where(is_requested | (F.col("outcome") != ordering.ACTIVE_ORDER))


def to_resource_updates(transactions: DataFrame) -> DataFrame:
    """Convert posted transactions to resource updates attributed to each transaction's user."""
    with_caller = transactions.withColumn(
        "caller", F.coalesce("operator_id", "updated_by", "approved_by")
    )
    return usage_posting.build_stock_updates(with_caller, user="caller")


def to_denied_updates(movements: DataFrame) -> DataFrame:
    """Convert the movements denied by the gate to the resource updates they attempted."""
    denied = movements.where(gate.is_denied())
    return to_resource_updates(
        denied.withColumn("stock_after", F.col("stock_before") + _get_requested_delta())
    )


def build_resource_snapshot(
    resources: DataFrame, edits: DataFrame, movements: DataFrame
) -> DataFrame:
    """Return the latest version of each resource, with subsequent stock movements applied."""
    latest_edits = merges.get_latest_resource_changes(
        filter_applied_edits(edits, rules.RESOURCES)
    )
    merged = merges.merge_resources(
        resources.select("*", version()), latest_edits.select("*", version("seq"))
    )
    join_keys = ["res_id", "version"]
    accepted = movements.where(is_accepted()).select(
        *join_keys, *TIME_ORDER_COLUMNS, "stock_after"
    )
    return merged.join(
        last_per_key(accepted, join_keys, TIME_ORDER_COLUMNS), join_keys, "left"
    ).withColumns(
        {
            "stock_level": F.coalesce("stock_after", "stock_level"),
            "last_updated": F.coalesce("ts", "last_updated"),
        }
    )


def _get_requested_delta() -> Column:
    return F.coalesce("quantity", -F.col("quantity_used"))
