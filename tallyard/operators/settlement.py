"""Atomic (all-or-nothing) settlement of bulk receipt batches, including returns.

Whether a return has enough stock depends on earlier batches for the same resource, whose outcomes
in turn depend on every other resource they reference. Most batches are resolved without following
these dependency chains. Running sums give lower and upper bounds on the stock before each batch,
regardless of how the unresolved batches turn out. A batch is booked if the lower bound covers it,
and fails if the upper bound does not. Each iteration tightens the bounds for the remaining batches.

Batches that the bounds cannot resolve are replayed in event order. Each task handles a bounded
number of claims at a time, and batches that share no contested resource are replayed in parallel.
"""

import math
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyard.functions.amounts import TOTAL, or_zero, total
from tallyard.functions.text import message, build_struct
from tallyard.functions.verdicts import Refusal, with_validation_outcome
from tallyard.operators.deliveries import BOOKED, is_booked, explode_lines
from tallyard.operators.feeds import EVENT_ORDER_COLUMNS, deduplicate
from tallyard.primitives.batches import Batches, map_rows, iter_rows
from tallyard.primitives.components import connected_components
from tallyard.primitives.keyed import join_lookup, union_all
from tallyard.primitives.measures import WindowMeasure, row_number, running_sum
from tallyard.primitives.ordered import OrderedGroups
from tallyard.sources.scratch import releases_stages, stage

# Each task replays the batches that start within this many claims. Does not affect results.
REPLAYED_CLAIMS = 500_000


def build_claims(batches: DataFrame, resources: DataFrame) -> DataFrame:
    """Aggregate the lines of well-formed batches into one claim per batch and known resource.

    ``quantity`` is the sum of the claim's lines. ``checks`` lists the lines that can fail, each
    with the stock required before the batch (``needs``). A line without a quantity has a null
    ``needs`` and always fails.
    """
    quantity = F.col("quantity")
    running_total = F.sum(quantity).over(
        Window.partitionBy("seq", "res_id").orderBy("line")
    )
    required_stock = F.when(quantity < 0, -running_total)
    check = F.when(
        quantity.isNull() | (quantity < 0),
        build_struct(line=F.col("line"), needs=required_stock),
    )
    return (
        explode_lines(deduplicate(batches).where(_has_valid_lists()))
        .withColumn("check", check)
        .groupBy("seq", "res_id", "ts", "delivery_date")
        .agg(
            F.count("*").alias("lines"),
            total(quantity).alias("quantity"),
            F.collect_list("check").alias("checks"),
        )
        .join(resources.select("res_id", F.col("stock_level").cast(TOTAL)), "res_id")
    )


@releases_stages
def settle(claims: DataFrame) -> DataFrame:
    """Add the batch's ``booked`` flag and the pre-batch ``stock_before`` to each staged claim."""
    failed_batches = stage(
        _find_failed_batches(claims).withColumn("booked", F.lit(False))
    )
    resolved = claims.join(failed_batches, "seq", "left").fillna(True, "booked")
    with_prior_totals = OrderedGroups.of(
        resolved, ["res_id"], EVENT_ORDER_COLUMNS
    ).measured(earlier=_sum_prior_bookings())
    stock_before = (F.col("stock_level") + F.col("earlier")).cast(TOTAL)
    return stage(
        with_prior_totals.rows.withColumn("stock_before", stock_before).drop(
            "earlier", "stock_level"
        )
    )


def call_outcomes(batches: DataFrame, settled: DataFrame) -> DataFrame:
    """Return each batch with its outcome, first failing line position and booked totals."""
    stock_before = F.col("stock_before")
    failed_checks = F.filter(
        "checks",
        lambda check: check["needs"].isNull() | (check["needs"] > stock_before),
    )
    batch_totals = settled.groupBy("seq").agg(
        F.min(F.array_min(failed_checks)).alias("failure"),
        F.sum("lines").alias("lines"),
        total("quantity").alias("quantity"),
    )
    line = F.col("failure.line")
    required_stock = F.col("failure.needs")
    rejection_rules = [
        Refusal(
            ~_has_valid_lists(),
            "BAD_LISTS",
            None,
            "A list is missing, or an id has no quantity",
        ),
        Refusal(
            required_stock.isNotNull(),
            "OVERDRAWN",
            None,
            message("Line ", line, " exceeds the stock"),
        ),
        Refusal(
            line.isNotNull(),
            "NULL_QUANTITY",
            None,
            message("Line ", line, " has no amount"),
        ),
    ]
    validated = with_validation_outcome(
        deduplicate(batches).join(batch_totals, "seq", "left"), rejection_rules, BOOKED
    )
    outcome_columns = {
        "failed_position": line,
        "lines_booked": or_zero(F.when(is_booked(), F.col("lines"))),
        "quantity_booked": or_zero(F.when(is_booked(), F.col("quantity"))),
    }
    return validated.withColumns(outcome_columns).drop("failure", "lines", "quantity")


def _has_valid_lists() -> Column:
    return (F.array_size("quantities") >= F.array_size("res_ids")).eqNullSafe(True)


def _sum_prior_bookings() -> WindowMeasure:
    return running_sum(F.when(F.col("booked"), F.col("quantity")), own_row=False)


def _find_failed_batches(claims: DataFrame) -> DataFrame:
    """Return the ``seq`` of each failed batch. ``booked`` is null while a batch is unresolved."""
    has_null_quantity = F.exists("checks.needs", F.isnull)
    with_required_stock = claims.withColumn("needs", F.array_max("checks.needs"))
    iterations = [stage(_with_booking_status(with_required_stock, has_null_quantity))]
    previous_count = math.inf
    while unresolved_count := iterations[-1].where(F.col("booked").isNull()).count():
        undecided = _get_unresolved_claims(iterations[-1])
        if (
            len(iterations) == 1
            or REPLAYED_CLAIMS < unresolved_count <= previous_count / 2
        ):
            evaluated = _with_booking_status(undecided, F.col("most") < F.col("needs"))
            previous_count = unresolved_count
        else:
            evaluated = _replayed(stage(undecided), unresolved_count)
            previous_count = math.inf
        iterations.append(stage(evaluated))
    return union_all(*iterations).where(~F.col("booked")).select("seq").distinct()


def _with_booking_status(claims: DataFrame, failure_condition: Column) -> DataFrame:
    """Set ``booked`` per batch: false if any claim fails, else true if every ``needs`` is null."""
    batch_window = Window.partitionBy("seq")
    all_covered = F.bool_and(F.col("needs").isNull()).over(batch_window)
    booked = (
        F.when(F.bool_or(failure_condition).over(batch_window), False)
        .when(all_covered, True)
        .alias("booked")
    )
    return claims.select(
        *EVENT_ORDER_COLUMNS, "res_id", "quantity", "needs", "stock_level", booked
    )


def _get_unresolved_claims(claims: DataFrame) -> DataFrame:
    """Return the claims of unresolved batches, with prior bookings added to ``stock_level``.

    ``most`` is the upper bound on stock. ``needs`` is set to null where the lower bound covers it.
    """
    is_unresolved = F.col("booked").isNull()
    quantity = F.col("quantity")
    with_running_sums = OrderedGroups.of(
        claims, ["res_id"], EVENT_ORDER_COLUMNS
    ).measured(
        earlier=_sum_prior_bookings(),
        gains=running_sum(
            F.when(is_unresolved & (quantity > 0), quantity), own_row=False
        ),
        losses=running_sum(
            F.when(is_unresolved & (quantity < 0), quantity), own_row=False
        ),
    )
    level = (F.col("stock_level") + F.col("earlier")).cast(TOTAL)
    required_stock = F.col("needs")
    bounds = {
        "stock_level": level,
        "most": level + F.col("gains"),
        "needs": F.when(level + F.col("losses") < required_stock, required_stock),
    }
    return (
        with_running_sums.rows.where(is_unresolved)
        .withColumns(bounds)
        .select(*claims.columns, "most")
    )


def _replayed(undecided: DataFrame, count: int) -> DataFrame:
    """Resolve the earliest batches of each connected component by replaying them sequentially."""

    def replay_partition(record_batches: Batches) -> Iterator[dict]:
        for _, component_rows in groupby(
            iter_rows(batch.columns for batch in record_batches), itemgetter(0)
        ):
            stock_deltas = Counter()
            for seq, rows in groupby(component_rows, itemgetter(1)):
                claims = [row[2:] for row in rows]
                booked = all(
                    shortfall is None or shortfall <= stock_deltas[res_id]
                    for res_id, _, shortfall in claims
                )
                if booked:
                    stock_deltas.update(
                        {res_id: quantity for res_id, quantity, _ in claims}
                    )
                yield {"seq": seq, "booked": booked}

    if count <= REPLAYED_CLAIMS:
        earliest = undecided.withColumn("tangle", F.lit(0))
    else:
        components = OrderedGroups.of(
            stage(_with_connected_components(undecided)),
            ["tangle"],
            EVENT_ORDER_COLUMNS,
        )
        batch_start = F.min("place").over(
            Window.partitionBy(*components.slicing.partition_by, "seq")
        )
        numbered = components.measured(place=row_number()).with_columns(
            start=batch_start
        )
        earliest = numbered.rows.where(F.col("start") <= REPLAYED_CLAIMS)
    sorted_claims = earliest.repartition("tangle").sortWithinPartitions(
        "tangle", *EVENT_ORDER_COLUMNS
    )
    shortfall = F.col("needs") - F.col("stock_level")
    replay_input = sorted_claims.select(
        "tangle", "seq", "res_id", "quantity", shortfall.alias("short")
    )
    outcomes = map_rows(
        replay_input, replay_partition, StructType.fromDDL("seq bigint, booked boolean")
    )
    return undecided.drop("booked", "most").join(outcomes, "seq", "left")


def _with_connected_components(undecided: DataFrame) -> DataFrame:
    """Return the claims on contested resources, with their connected component ID in ``tangle``.

    Two resources are connected if they appear in the same batch.
    """
    contested = undecided.where(F.col("needs").isNotNull()).select("res_id").distinct()
    min_res_id = F.min("res_id").over(Window.partitionBy("seq"))
    claims = stage(
        join_lookup(undecided, contested, ["res_id"], "left_semi").withColumn(
            "node", min_res_id
        )
    )
    roots = connected_components(claims.select("res_id", "node"))
    return claims.join(roots, "node", "left").withColumn(
        "tangle", F.coalesce("lower", "node")
    )
