"""Jobs that post goods receipts to stock. Each updates ``stock_resources``."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.operators import deliveries, order_status, settlement
from tallyard.operators.deliveries import is_booked
from tallyard.operators.feeds import deduplicate
from tallyard.sources.outputs import TruncateOutput
from tallyard.sources.scratch import releases_stages, stage
from tallyard.sources.store import Store


def bulk_delivery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Post delivery batches line by line and return the number of successful lines per batch.

    Also writes ``rejected_delivery_calls`` and ``failed_delivery_lines``.
    """
    source = Store(spark, data_dir)
    batches, resources = source.tables("delivery_batches", "stock_resources")
    lines = stage(
        deliveries.post_lines(deliveries.get_bookable_lines(batches), resources)
    )
    source.publish(
        out_dir,
        stock_resources=deliveries.apply_receipts(resources, lines.where(is_booked())),
        rejected_delivery_calls=deduplicate(
            deliveries.validate_list_lengths(batches).where(~is_booked())
        ),
        failed_delivery_lines=lines.where(~is_booked()),
        delivery_batches=TruncateOutput(),
    )
    return deliveries.summarize_batch_results(batches, lines)


@releases_stages
def bulk_delivery_dated(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Post each delivery batch atomically with its delivery date and return the updated stock.

    Also writes ``rejected_delivery_calls``.
    """
    source = Store(spark, data_dir)
    batches, resources = source.tables("delivery_batches", "stock_resources")
    failed_batches = stage(deliveries.find_failed_atomic_batches(batches, resources))
    receipts = deliveries.get_atomic_batch_receipts(batches, failed_batches)
    restocked_resources = stage(
        deliveries.apply_receipts(resources, receipts, stamp="delivery_date")
    )
    source.publish(
        out_dir,
        stock_resources=restocked_resources,
        rejected_delivery_calls=failed_batches,
        delivery_batches=TruncateOutput(),
    )
    return restocked_resources.select(
        "res_id", "delivered", "stock_level", "last_updated"
    )


@releases_stages
def settle_receipts_with_returns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Post each delivery batch atomically, including returned goods, and return the outcomes.

    A return that exceeds available stock fails the whole batch, for every resource in it. Sets
    ``last_updated`` to the delivery date and writes failed batches to ``rejected_delivery_calls``.
    """
    source = Store(spark, data_dir)
    batches, resources = source.tables("delivery_batches", "stock_resources")
    settled_claims = settlement.settle(
        stage(settlement.build_claims(batches, resources))
    )
    outcomes = settlement.call_outcomes(batches, settled_claims)
    source.publish(
        out_dir,
        stock_resources=deliveries.apply_receipts(
            resources, settled_claims.where("booked"), "delivery_date"
        ),
        rejected_delivery_calls=outcomes.where(~is_booked()),
        delivery_batches=TruncateOutput(),
    )
    return outcomes.select(
        "seq", "outcome", "failed_position", "lines_booked", "quantity_booked"
    )


def receive_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add each order that a status event marks delivered to stock once, and return the stock.

    ``reorders`` is updated in the same commit, so a receipt cannot be lost or double-counted.
    """
    source = Store(spark, data_dir)
    events, reorders, resources = source.tables(
        "status_events", "reorders", "stock_resources"
    )
    updated_orders = order_status.apply_milestones(
        reorders, order_status.aggregate_milestones(events)
    )
    restocked_resources = stage(
        deliveries.apply_receipts(
            resources, order_status.get_new_receipts(updated_orders)
        )
    )
    source.publish(
        out_dir,
        stock_resources=restocked_resources,
        reorders=updated_orders,
        status_events=TruncateOutput(),
    )
    return restocked_resources.select(
        "res_id", "deliveries", "delivered", "stock_level", "last_updated"
    )
