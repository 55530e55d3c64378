"""Streaming jobs that maintain an up-to-date replica of a stored table.

Spark's state store holds the few events that determine each row. These are min/max aggregates, so
duplicates and arrival order do not affect them. Each batch upserts the rows whose state it updated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard import rules
from tallyard.operators import merges, order_status
from tallyard.operators.feeds import filter_table_changes
from tallyard.sources.outputs import Output, UpsertOutput
from tallyard.sources.scratch import stage
from tallyard.sources.store import Store
from tallyard.streaming import runner


def stream_reorder_status(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Apply status events to ``reorders`` and return the current state of each order."""
    source = Store(spark, data_dir)
    reorders = source.read("reorders")

    def process_batch(milestones: DataFrame, _: Store) -> dict[str, Output]:
        affected_orders = source.rows_for("reorders", milestones.select("order_id"))
        updated_orders = stage(
            order_status.apply_milestones(affected_orders, milestones)
        )
        return {"reorders": UpsertOutput(updated_orders, ["order_id"], start=reorders)}

    events = source.stream("status_events", files_per_batch)
    store = runner.run_stream(
        order_status.aggregate_milestones(events),
        source.output(out_dir),
        process_batch,
        every,
    )
    return store.read("reorders").select(
        "order_id",
        "res_id",
        "status",
        "approval_date",
        "approved_by",
        "actual_delivery",
    )


def stream_resource_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Apply each resource's latest change to ``stock_resources``, ignoring calendar restrictions."""
    source = Store(spark, data_dir)
    resources = source.read("stock_resources")

    def process_batch(changes: DataFrame, _: Store) -> dict[str, Output]:
        return {
            "stock_resources": UpsertOutput(
                changes, ["res_id"], merges.is_delete(), resources
            )
        }

    changes = filter_table_changes(
        source.stream("row_changes", files_per_batch), rules.RESOURCES
    )
    valid_df = changes.where(merges.is_delete() | F.col("new_row").isNotNull())
    store = runner.run_stream(
        merges.get_latest_resource_changes(valid_df),
        source.output(out_dir),
        process_batch,
        every,
    )
    return store.read("stock_resources")
