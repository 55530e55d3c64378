"""Post stock receipts from bulk batches (parallel id and quantity arrays) and delivered orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions.amounts import TOTAL, or_zero, total
from tallyard.functions.text import message
from tallyard.functions.verdicts import (
    OUTCOME_COLUMNS,
    Refusal,
    with_validation_outcome,
)
from tallyard.operators.feeds import EVENT_ORDER_COLUMNS, deduplicate
from tallyard.primitives.keyed import update_totals
from tallyard.primitives.ledger import post_entries
from tallyard.primitives.measures import running_sum
from tallyard.primitives.ordered import OrderedGroups

BOOKED = "BOOKED"
LINE_COLUMNS = ("seq", "ts", "line", "res_id", "quantity")
LINE_KEYS = ("seq", "line")
JOURNAL_SCHEMA = """
    seq bigint, ts timestamp_ntz, line int, res_id bigint, quantity decimal(10,2),
    outcome string, error_code int, error_message string
"""


def is_booked() -> Column:
    """Return whether a batch or line has the BOOKED outcome."""
    return F.col("outcome") == BOOKED


def explode_lines(batches: DataFrame) -> DataFrame:
    """Explode each batch's arrays into one row per line, with its resource id and quantity."""
    pairs = F.posexplode(F.arrays_zip("res_ids", "quantities")).alias("index", "pair")
    return batches.select("seq", "ts", "delivery_date", pairs).select(
        "seq",
        "ts",
        (F.col("index") + 1).alias("line"),
        F.col("pair.res_ids").alias("res_id"),
        F.col("pair.quantities").alias("quantity"),
        F.coalesce("delivery_date", "ts").alias("delivery_date"),
    )


def _reject_unequal_lists(lengths_valid: Column) -> Refusal:
    id_count = F.array_size("res_ids")
    quantity_count = F.array_size("quantities")
    error_message = message(
        "Resource list count (",
        id_count,
        ") does not match quantity list count (",
        quantity_count,
        ")",
    )
    return Refusal(
        ~lengths_valid.eqNullSafe(True), "UNEQUAL_LISTS", -20007, error_message
    )


def validate_list_lengths(batches: DataFrame) -> DataFrame:
    """Reject batches whose id and quantity arrays are null or differ in length."""
    same_length = F.array_size("res_ids") == F.array_size("quantities")
    return with_validation_outcome(
        batches, [_reject_unequal_lists(same_length)], BOOKED
    )


def get_line_rejection_rules() -> list[Refusal]:
    """Return the rejection rules for a line. Requires a ``stock_before`` column."""
    quantity = F.col("quantity")
    stock = F.col("stock_before")
    exceeds_stock = (quantity < 0) & (stock + quantity < 0)
    return [
        Refusal(stock.isNull(), "UNKNOWN_RESOURCE", None, "Resource does not exist"),
        Refusal(
            quantity.isNull(), "INVALID_QUANTITY", None, "The line has no quantity"
        ),
        Refusal(
            exceeds_stock, "INSUFFICIENT_STOCK", None, "The return exceeds the stock"
        ),
    ]


def get_bookable_lines(batches: DataFrame) -> DataFrame:
    """Return the lines of batches that pass array length validation."""
    return explode_lines(validate_list_lengths(batches).where(is_booked())).select(
        *LINE_COLUMNS
    )


def post_lines(lines: DataFrame, resources: DataFrame) -> DataFrame:
    """Post lines in event-time order and add their outcome. Rejected lines do not affect stock."""
    quantity = F.col("quantity")
    lines_by_resource = (
        OrderedGroups.of(lines, ["res_id"], [*EVENT_ORDER_COLUMNS, "line"])
        .without_repeats()
        .joined(resources.select("res_id", "stock_level"))
    )
    return_quantity = F.when(quantity < 0, -quantity)
    posted = post_entries(
        lines_by_resource, F.col("stock_level"), change=quantity, needs=return_quantity
    )
    return with_validation_outcome(
        posted.select(*LINE_COLUMNS, "stock_before"), get_line_rejection_rules(), BOOKED
    )


def summarize_batch_results(batches: DataFrame, posted_lines: DataFrame) -> DataFrame:
    """Return each batch's succeeded and failed line counts and total quantity added."""
    batch_totals = posted_lines.groupBy("seq").agg(
        F.count_if(is_booked()).alias("succeeded"),
        F.count_if(~is_booked()).alias("failed"),
        total(F.when(is_booked(), F.col("quantity"))).alias("quantity_added"),
    )
    metrics = [
        or_zero(name).alias(name) for name in ("succeeded", "failed", "quantity_added")
    ]
    unique_batches = deduplicate(
        validate_list_lengths(batches).select("seq", "error_code")
    )
    return unique_batches.join(batch_totals, "seq", "left").select(
        "seq", "error_code", *metrics
    )


def find_failed_atomic_batches(batches: DataFrame, resources: DataFrame) -> DataFrame:
    """Return the batches that cannot be posted atomically, with the rejection reason.

    Extra quantities and lines for unknown resources are ignored. A negative quantity fails its
    batch; otherwise the batch's outcome would depend on the balances of all its resources.
    """
    quantity = F.col("quantity")
    first_invalid_lines = (
        explode_lines(batches)
        .where(quantity.isNull() | (quantity < 0))
        .join(resources, "res_id", "left_semi")
        .groupBy("seq")
        .agg(F.min("line").alias("bad_line"))
    )
    bad_line = F.col("bad_line")
    reason = message("Line ", bad_line, " has a missing or negative quantity")
    rejection_rules = [
        _reject_unequal_lists(F.array_size("quantities") >= F.array_size("res_ids")),
        Refusal(bad_line.isNotNull(), "INVALID_QUANTITY", None, reason),
    ]
    validated = with_validation_outcome(
        deduplicate(batches).join(first_invalid_lines, "seq", "left"),
        rejection_rules,
        BOOKED,
    )
    return validated.where(~is_booked()).select(*batches.columns, *OUTCOME_COLUMNS)


def get_atomic_batch_receipts(
    batches: DataFrame, failed_batches: DataFrame
) -> DataFrame:
    """Return the lines of the deduplicated batches that are not in ``failed_batches``."""
    return explode_lines(deduplicate(batches).join(failed_batches, "seq", "left_anti"))


def apply_receipts(
    resources: DataFrame, receipts: DataFrame, stamp: str = "ts"
) -> DataFrame:
    """Add receipt quantities to stock and set ``last_updated`` from the latest receipt.

    ``stamp`` names the timestamp column to use. Also adds the receipt count as ``deliveries``
    and the total quantity as ``delivered``.
    """
    resource_totals = receipts.groupBy("res_id").agg(
        F.count("*").alias("deliveries"),
        total("quantity").alias("delivered"),
        F.max_by(stamp, F.struct(*EVENT_ORDER_COLUMNS)).alias("last_receipt"),
    )
    return resources.join(resource_totals, "res_id", "left").withColumns(
        {
            "deliveries": or_zero("deliveries"),
            "delivered": or_zero("delivered"),
            "stock_level": (F.col("stock_level") + or_zero("delivered")).cast(TOTAL),
            "last_updated": F.coalesce("last_receipt", "last_updated"),
        }
    )


def with_stock_levels(receipts: DataFrame, resources: DataFrame) -> DataFrame:
    """Add ``stock_before`` and ``stock_after`` to each receipt, dropping unknown resources."""
    details = resources.select(
        "res_id", "name", "stock_level", "threshold", "unit_price"
    )
    ordered = OrderedGroups.of(receipts, ["res_id"], EVENT_ORDER_COLUMNS).joined(
        details, "inner"
    )
    stock_after = F.col("stock_level") + F.col("received")
    levels = {
        "stock_before": stock_after - F.col("quantity"),
        "stock_after": stock_after,
    }
    cumulative = ordered.measured(received=running_sum("quantity")).rows
    return cumulative.withColumns(
        {name: level.cast(TOTAL) for name, level in levels.items()}
    )


def build_opening_balances(resources: DataFrame) -> DataFrame:
    """Return each resource's initial stock, with ``succeeded`` and ``failed`` set to zero."""
    counts = (F.lit(0).cast("bigint").alias(name) for name in ("succeeded", "failed"))
    return resources.select(
        "res_id", F.col("stock_level").cast(TOTAL), *counts, "last_updated"
    )


def roll_back_balances(balances: DataFrame, reverted_lines: DataFrame) -> DataFrame:
    """Subtract the latest lines from the balances so that they can be reprocessed.

    ``last_updated`` needs no rollback: if any of the lines succeeded, at least one will succeed
    on replay and overwrite it.
    """
    return update_totals(
        balances, reverted_lines, ["res_id"], _get_line_deltas(), sign=-1
    )


def compute_closing_balances(opening: DataFrame, lines: DataFrame) -> DataFrame:
    """Apply validated lines to the opening balances."""
    last_booked = (
        lines.where(is_booked()).groupBy("res_id").agg(F.max("ts").alias("ts"))
    )
    closing = update_totals(opening, lines, ["res_id"], _get_line_deltas()).join(
        last_booked, "res_id", "left"
    )
    return closing.withColumn("last_updated", F.coalesce("ts", "last_updated")).drop(
        "ts"
    )


def _get_line_deltas() -> dict[str, Column]:
    return {
        "stock_level": F.when(is_booked(), F.col("quantity")),
        "succeeded": is_booked().cast("int"),
        "failed": (~is_booked()).cast("int"),
    }
