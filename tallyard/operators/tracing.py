"""FIFO allocation of stock withdrawals (draws) to the deliveries that supplied them.

Running totals map a resource's draws, and separately its receipts, to consecutive ranges of
cumulative quantity. Each range start begins a segment that belongs to one draw and one receipt.
Sorting the start offsets once therefore replaces a range join, and the output row count is at most
the number of draws plus receipts.

Draws are the large side, so they are shuffled once and the receipts are partitioned to match. When
a resource's draws are split into slices, each slice covers a contiguous cumulative range and is
traced independently.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyard import rules
from tallyard.functions.amounts import (
    AMOUNT_TYPE,
    TOTAL,
    from_hundredths,
    or_zero,
    to_hundredths,
)
from tallyard.functions.dates import timestamp_literal
from tallyard.primitives.keyed import union_all
from tallyard.primitives.measures import last_non_null, row_number, running_sum
from tallyard.primitives.ordered import OrderedGroups
from tallyard.primitives.slicing import (
    SLICE_COLUMN,
    SLICES_PER_PARTITION,
    SlicePartitioner,
)
from tallyard.session import get_shuffle_partitions
from tallyard.sources.scratch import stage


def trace_usage_to_sources(
    resources: DataFrame, usage: DataFrame, reorders: DataFrame, as_of: datetime
) -> DataFrame:
    """Return one row per draw before ``as_of`` and source that it consumes.

    A draw may be allocated to a receipt delivered after it. Each resource's first source is the
    opening stock inferred to reconcile its balance, which has a null ``order_id`` and
    ``days_held``. Draws of unknown resources are excluded.
    """
    quantity = F.col("quantity")
    cutoff = timestamp_literal(as_of)
    draws = usage.withColumnRenamed("quantity_used", "quantity")
    draws = draws.where((quantity > 0) & (F.col("date_used") < cutoff))
    is_delivered = (F.col("status") == rules.DELIVERED) & (
        F.col("actual_delivery") < cutoff
    )
    receipts = reorders.where(is_delivered & (quantity > 0)).join(
        resources, "res_id", "left_semi"
    )
    receipts = receipts.select("res_id", "actual_delivery", "order_id", quantity)

    draws = draws.select("res_id", "date_used", "log_id", "department", quantity)
    draw_groups = OrderedGroups.of(draws, ["res_id"], ["date_used", "log_id"])
    slice_totals = draw_groups.sliced.groupBy(*draw_groups.slicing.partition_by)
    slice_totals = stage(slice_totals.agg(F.sum(quantity).alias("quantity")))
    sources = stage(
        union_all(_derive_opening_stock(resources, slice_totals, receipts), receipts)
    )
    sources = stage(
        _split_sources_by_slice(
            _with_cumulative_ranges(sources), slice_totals, draw_groups.slicing
        )
    )

    is_draw = quantity.isNotNull()
    draw = F.struct(
        (F.col("start") + quantity).alias("end"), "date_used", "log_id", "department"
    )
    segments = (
        _starts(draw_groups, sources)
        .measured(
            taker=last_non_null(F.when(is_draw, draw)),
            giver=last_non_null(F.col("source")),
        )
        .measured(first_giver=last_non_null(F.when(is_draw, F.col("giver.number"))))
    )
    allocated_quantity = F.least("taker.end", "giver.end") - F.col("start")
    return segments.rows.where(
        F.col("first_giver").isNotNull() & (allocated_quantity > 0)
    ).select(
        "taker.log_id",
        (F.col("giver.number") - F.col("first_giver") + 1).alias("part"),
        "res_id",
        "taker.department",
        "giver.order_id",
        from_hundredths(allocated_quantity).cast(AMOUNT_TYPE).alias("quantity"),
        F.datediff("taker.date_used", "giver.actual_delivery")
        .cast("bigint")
        .alias("days_held"),
    )


def _derive_opening_stock(
    resources: DataFrame, draws: DataFrame, receipts: DataFrame
) -> DataFrame:
    quantity = F.col("quantity")
    outflows = union_all(
        draws.select("res_id", quantity),
        receipts.select("res_id", (-quantity).alias("quantity")),
    )
    net_outflows = outflows.groupBy("res_id").agg(F.sum(quantity).alias("quantity"))
    opening_stock = (
        (F.greatest("stock_level", F.lit(0)) + quantity).cast(TOTAL).alias("quantity")
    )
    return (
        resources.join(net_outflows, "res_id")
        .select("res_id", opening_stock)
        .where(quantity > 0)
    )


def _with_cumulative_ranges(sources: DataFrame) -> DataFrame:
    """Add each source's cumulative ``start``, ``end`` and row ``number`` within its resource."""
    ordered = OrderedGroups.of(sources, ["res_id"], ["actual_delivery", "order_id"])
    ordered = ordered.measured(end=running_sum("quantity"), number=row_number()).rows
    return ordered.withColumn("start", F.col("end") - F.col("quantity"))


def _split_sources_by_slice(
    sources: DataFrame, slice_totals: DataFrame, partitioner: SlicePartitioner
) -> DataFrame:
    """Replicate each ``source`` to every slice it overlaps, with offsets relative to that slice."""
    start, end = F.col("start"), F.col("end")
    if partitioner.has_cuts:
        slice_end = F.sum("quantity").over(
            Window.partitionBy("res_id").orderBy(SLICE_COLUMN)
        )
        # Safe to broadcast: one row per slice, and the shuffle partition count bounds the slices.
        bounds = slice_totals.where(partitioner.in_cut_group())
        bounds = bounds.select(
            "res_id", SLICE_COLUMN, slice_end - F.col("quantity"), slice_end
        )
        bounds = F.broadcast(bounds.toDF("cut_id", SLICE_COLUMN, "begins", "ends"))
        overlaps_slice = (start < F.col("ends")) & (end > F.col("begins"))
        sources = sources.join(
            bounds, (F.col("res_id") == F.col("cut_id")) & overlaps_slice, "left"
        )
        sources = sources.where(
            F.col(SLICE_COLUMN).isNotNull() | ~partitioner.in_cut_group()
        )
        sources = sources.withColumn(SLICE_COLUMN, or_zero(SLICE_COLUMN))
        start = start - or_zero("begins")
        end = end - or_zero("begins")
    source = F.struct(
        to_hundredths(end).alias("end"), "number", "actual_delivery", "order_id"
    )
    start = to_hundredths(start).alias("start")
    return sources.select(*partitioner.partition_by, start, source.alias("source"))


def _starts(draw_groups: OrderedGroups, sources: DataFrame) -> OrderedGroups:
    """Union each slice's draws and staged sources, ordered by ``start`` offset in hundredths."""
    draws = draw_groups.sliced.withColumn("quantity", to_hundredths(F.col("quantity")))
    # Each task sorts twice, by time and then by offset, so size partitions to about one slice.
    num_partitions = SLICES_PER_PARTITION * get_shuffle_partitions(sources.sparkSession)
    combined = union_all(draws, sources).repartition(
        num_partitions, *draw_groups.slicing.partition_by
    )
    draw_offset = or_zero(
        running_sum("quantity", own_row=False).local(draw_groups.window)
    )
    combined = combined.withColumn("start", F.coalesce("start", draw_offset))

    # Only sources can still make a slice too large for a task, so base any further splits on them.
    combined, sources = (
        df.withColumnRenamed(SLICE_COLUMN, "stretch") for df in (combined, sources)
    )
    partitioner = SlicePartitioner(
        sources, sources.drop("start", "source").columns, ["start"]
    )
    combined = partitioner.label(stage(combined) if partitioner.has_cuts else combined)
    # Source rows have a null quantity here, so they sort before a draw with the same start.
    return OrderedGroups(combined, ["start", "quantity"], partitioner)
