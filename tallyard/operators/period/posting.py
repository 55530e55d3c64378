"""Orchestrate the posting steps for a period and build their output records."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard import rules
from tallyard.functions.verdicts import OUTCOME_COLUMNS
from tallyard.operators import (
    audit_trail,
    deliveries,
    gate,
    order_status,
    ordering,
    usage_posting,
)
from tallyard.operators.calendar_rule import with_restriction
from tallyard.operators.order_status import is_applied
from tallyard.operators.period import order_book, stock_book, usage_book
from tallyard.operators.period.edits import filter_applied_edits, evaluate_edits
from tallyard.operators.period.timeline import (
    DRAW,
    EVENT,
    FEED_ORDER,
    ORDER_REQUEST,
    RECEIPT,
    TIME_ORDER_COLUMNS,
    prepare_feed,
    is_from_feed,
)
from tallyard.operators.usage_posting import is_accepted
from tallyard.primitives.keyed import union_all
from tallyard.sources.scratch import stage


class PostingResult(NamedTuple):
    """A period's transactions with their validation outcomes, and the order state history."""

    edits: DataFrame
    events: DataFrame
    malformed_receipts: DataFrame
    movements: DataFrame
    attempts: DataFrame
    order_states: DataFrame


def post_period(tables: Mapping[str, DataFrame]) -> PostingResult:
    """Validate each feed transaction against the stored tables and all earlier transactions."""
    reorders = tables["reorders"]
    holidays = tables["holidays"]
    row_changes, status_events, delivery_batches, usage_requests, order_requests = (
        prepare_feed(tables[name], feed_id) for feed_id, name in enumerate(FEED_ORDER)
    )
    edits = stage(evaluate_edits(with_restriction(row_changes, holidays)))

    events_with_restriction = with_restriction(status_events, holidays)
    edited_orders = stage(order_book.build_edited_versions(edits, reorders))
    events = stage(
        order_book.judge_events(events_with_restriction, edited_orders, reorders)
    )
    order_states = union_all(edited_orders, events.where(is_applied()))

    receipts = deliveries.validate_list_lengths(delivery_batches)
    receipt_lines = deliveries.explode_lines(receipts.where(deliveries.is_booked()))
    is_delivery_attempt = (is_applied() | gate.is_denied()) & (
        F.col("new_status") == rules.DELIVERED
    )
    transactions = union_all(
        filter_applied_edits(edits, rules.RESOURCES).select(
            *TIME_ORDER_COLUMNS, "res_id"
        ),
        events.where(is_delivery_attempt).select(
            *TIME_ORDER_COLUMNS, "res_id", "quantity", "updated_by"
        ),
        receipt_lines.withColumn("feed", F.lit(RECEIPT)),
        usage_requests,
        order_requests,
    ).transform(with_restriction, holidays)
    active_order_deltas = order_book.openings(reorders, order_states)
    ledger = stage(
        stock_book.post_transactions(
            transactions, active_order_deltas, edits, tables["stock_resources"]
        )
    )
    usage_versions = usage_book.build_usage_versions(tables["usage_log"], edits, ledger)
    return PostingResult(
        edits=edits,
        events=events,
        malformed_receipts=receipts.where(~deliveries.is_booked()),
        movements=ledger.where(is_from_feed(EVENT, RECEIPT, DRAW)),
        attempts=stage(stock_book.judge_attempts(ledger, edits, usage_versions)),
        order_states=order_states,
    )


def accepted_draws(result: PostingResult) -> DataFrame:
    """Return the accepted usage requests, ready to append to the usage log."""
    return usage_posting.get_accepted_requests(
        result.movements.where(is_from_feed(DRAW))
    )


def collect_denials(result: PostingResult) -> DataFrame:
    """Return every transaction denied by the gate as an attempted resource change."""
    denied_changes = union_all(
        result.edits.where(gate.is_denied()),
        stock_book.to_denied_updates(result.movements),
    )
    return denied_changes.withColumn(
        "violation_details", gate.describe_attempted_change()
    )


def build_audit_trail(
    result: PostingResult, new_usage: DataFrame, new_orders: DataFrame
) -> DataFrame:
    """Build the period's audit entries. New usage rows and orders must already have IDs."""
    changes = union_all(
        result.edits.where(is_applied()),
        order_status.to_order_updates(result.events),
        usage_posting.build_usage_inserts(new_usage),
    )
    return audit_trail.union_with_step_order(
        gate.denial_entries(collect_denials(result)),
        audit_trail.success_entries(changes),
        audit_trail.success_entries(
            stock_book.to_resource_updates(result.movements.where(is_accepted()))
        ),
        audit_trail.success_entries(
            ordering.to_order_inserts(new_orders, user="user_name")
        ),
        ordering.build_auto_order_audit_entries(
            result.attempts.where(~is_from_feed(ORDER_REQUEST))
        ),
        order=TIME_ORDER_COLUMNS,
    )


def outcomes(result: PostingResult) -> DataFrame:
    """Return one outcome per transaction, or one per line for a well-formed bulk receipt."""
    evaluated_dfs = (
        result.edits,
        result.events,
        result.malformed_receipts,
        result.movements.where(~is_from_feed(EVENT)),
        result.attempts.where(is_from_feed(ORDER_REQUEST)),
    )
    feed_name = F.get(F.lit(list(FEED_ORDER)), F.col("feed")).alias("feed")
    columns = (feed_name, "seq", "line", "ts", *OUTCOME_COLUMNS)
    return union_all(*(df.select(*columns) for df in evaluated_dfs))
