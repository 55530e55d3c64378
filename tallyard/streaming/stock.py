"""Streaming jobs that incrementally maintain demand and stock tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyard.functions import dates
from tallyard.functions.amounts import total
from tallyard.operators import deliveries, live_ordering, monitor, usage_posting
from tallyard.operators.deliveries import is_booked
from tallyard.operators.feeds import deduplicate
from tallyard.operators.monitor import EVENT_KEYS, is_successful
from tallyard.primitives.keyed import (
    filter_by_ids,
    filter_subset_changes,
    get_changed_rows,
    join_lookup,
)
from tallyard.rules import LOOKBACK_DAYS
from tallyard.sources import history
from tallyard.sources.layout import get_partition_names
from tallyard.sources.outputs import (
    AppendOutput,
    Output,
    PartitionedOutput,
    UpsertOutput,
)
from tallyard.sources.schemas import create_empty_df
from tallyard.sources.scratch import stage
from tallyard.sources.store import Store
from tallyard.streaming import runner
from tallyard.streaming.journal import LATEST_CALL_COLUMN, Journal, get_call_time_ranges

_BALANCES_TABLE = "stock_balances"
_LIVE_ORDERS_TABLE = "live_orders"


def stream_daily_demand(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain and return ``daily_demand``: demand per resource and day, fulfilled or not."""
    source = Store(spark, data_dir)

    def process_batch(requests: DataFrame, stored: Store) -> dict[str, Output]:
        demand = requests.select(
            F.to_date("ts").alias("request_day"),
            "res_id",
            F.lit(1).alias("requests"),
            F.col("quantity_used").alias("quantity"),
            F.col("quantity_used").alias("largest_request"),
        )
        if "daily_demand" in stored:
            days = get_partition_names(demand, "request_day")
            demand = demand.unionByName(
                stored.read("daily_demand", lambda day: day in days)
            )
        totals = demand.groupBy("request_day", "res_id").agg(
            F.sum("requests").alias("requests"),
            total("quantity").alias("quantity"),
            F.max("largest_request").alias("largest_request"),
        )
        return {
            "daily_demand": PartitionedOutput(
                totals, "request_day", ["res_id"], replacing=()
            )
        }

    requests = _read_valid_requests(source, files_per_batch)
    return runner.run_stream(
        requests, source.output(out_dir), process_batch, every
    ).read("daily_demand")


def stream_stock_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain and return ``stock_balances`` from streams of usage requests and order events.

    Also maintains ``raised_orders``, ``rejections``, ``order_statuses`` and the ``journal`` of all
    calls. A late-arriving call can change the outcome of every later call on its resource, so that
    resource is rolled back to the call's timestamp and replayed. Only changed rows are written.
    """
    source = Store(spark, data_dir)
    calls = monitor.union_feeds(
        source.stream("usage_requests", files_per_batch),
        source.stream("status_events", files_per_batch),
    ).dropDuplicates(list(EVENT_KEYS))
    stored = runner.run_stream(
        calls, source.output(out_dir), partial(_post_calls, source), every
    )
    return stored.read(_BALANCES_TABLE).select(
        "res_id",
        "stock_level",
        "accepted",
        "rejected",
        "delivered",
        "order_date",
        "order_quantity",
    )


def stream_reorder_loop(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain and return ``live_orders``, reordering whenever replenished stock runs low again.

    Applies the ``repeat_reorder_loop`` rule to streamed requests for a positive quantity of a known
    resource. An order is delivered after the lead time, and its ``order_id`` is the ``seq`` of the
    request that triggered it. A late-arriving request causes its resource to be re-evaluated from
    that timestamp onward, which may reschedule, resize or retract later orders.

    Also maintains ``stock_balances``, as of each resource's latest request, and the ``journal``.
    """
    source = Store(spark, data_dir)
    requests = _read_valid_requests(source, files_per_batch)
    process_batch = partial(_post_and_reorder, source)
    return runner.run_stream(
        requests, source.output(out_dir), process_batch, every
    ).read(_LIVE_ORDERS_TABLE)


def stream_bulk_delivery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain and return ``stock_balances`` from a stream of bulk receipts and returns.

    Also maintains ``rejected_delivery_calls``, the current ``failed_delivery_lines`` and the
    ``journal`` of all lines. A late-arriving line causes later lines for its resource to be
    re-evaluated, since it changes the quantity available to return.
    """
    source = Store(spark, data_dir)
    batches = deduplicate(source.stream("delivery_batches", files_per_batch))
    stored = runner.run_stream(
        batches, source.output(out_dir), partial(_post_receipts, source), every
    )
    return stored.read(_BALANCES_TABLE).drop(LATEST_CALL_COLUMN)


def _read_valid_requests(source: Store, files_per_batch: int | None) -> DataFrame:
    """Return a deduplicated stream of requests with a resource ID and a positive quantity."""
    return deduplicate(
        source.stream("usage_requests", files_per_batch)
        .where(F.col("res_id").isNotNull() & (F.col("quantity_used") > 0))
        .select("seq", "ts", "res_id", "quantity_used")
    )


def _post_calls(source: Store, new: DataFrame, stored: Store) -> dict[str, Output]:
    journal = Journal(stored, EVENT_KEYS, monitor.JOURNAL_SCHEMA)
    orders = stage(source.rows_for("reorders", new.select("order_id")))
    new = monitor.with_resource_ids(new, orders)
    initial = monitor.opening_balances(*source.tables("stock_resources", "reorders"))
    current = _get_current_balances(stored, initial, new)
    rolled_back = journal.overtaken(current)
    calls = new.unionByName(rolled_back.select(*new.columns))

    opening = monitor.rewind(current, rolled_back)
    if "order_statuses" in stored:
        missing_order_ids = rolled_back.select("order_id").join(
            orders, "order_id", "left_anti"
        )
        orders = orders.unionByName(source.rows_for("reorders", missing_order_ids))
        statuses = stored.rows_for("order_statuses", calls.select("order_id"))
        orders = monitor.rewind_orders(orders, statuses, rolled_back)
    evaluated = monitor.judge_calls(calls, opening, orders)
    entries = journal.entries(evaluated)

    triggers = monitor.find_order_triggers(evaluated)
    lookbacks = triggers.select(
        "res_id", (F.col("ts") - dates.days(LOOKBACK_DAYS)).alias("since")
    )
    retained_entries = get_changed_rows(journal.since(lookbacks), rolled_back)
    usage_history = filter_by_ids(
        history.read_usage_for_lookback(source, triggers), triggers.select("res_id")
    )
    usage = usage_posting.union_usage_with_accepted(
        usage_history, retained_entries.unionByName(entries)
    )
    closing = stage(monitor.closing_balances(opening, evaluated, triggers, usage))

    has_order = F.col("order_date").isNotNull()
    updated_orders = monitor.raised_orders(closing)
    previous_orders = monitor.raised_orders(current)
    order_changes = filter_subset_changes(
        updated_orders, previous_orders, ["res_id"], has_order
    )
    rejection_changes = filter_subset_changes(
        entries, rolled_back, EVENT_KEYS, ~is_successful()
    )
    rejection_changes = rejection_changes.drop("old_status", "received", "opened")
    return {
        **journal.adding(get_changed_rows(entries, rolled_back)),
        _BALANCES_TABLE: _build_balance_upsert(closing, initial),
        "order_statuses": UpsertOutput(monitor.order_statuses(evaluated), ["order_id"]),
        "raised_orders": UpsertOutput(order_changes, ["res_id"], ~has_order),
        "rejections": UpsertOutput(rejection_changes, EVENT_KEYS, is_successful()),
    }


def _post_and_reorder(
    source: Store, new: DataFrame, stored: Store
) -> dict[str, Output]:
    journal = Journal(stored, ["seq"], live_ordering.JOURNAL_SCHEMA)
    initial = live_ordering.opening_balances(source.read("stock_resources"))
    current = _get_current_balances(stored, initial, new)
    rolled_back = journal.overtaken(current)
    resource_ids = current.select("res_id")
    previous_orders = create_empty_df(
        stored.spark, StructType.fromDDL(live_ordering.ORDER_SCHEMA)
    )
    if _LIVE_ORDERS_TABLE in stored:
        previous_orders = stage(stored.rows_for(_LIVE_ORDERS_TABLE, resource_ids))

    requests = stage(
        join_lookup(new, resource_ids, ["res_id"], "left_semi").unionByName(
            rolled_back.drop("accepted")
        )
    )
    retained_orders = live_ordering.roll_back_orders(
        previous_orders, current, rolled_back
    )
    opening = stage(
        live_ordering.rewind(current, rolled_back, retained_orders, requests)
    )
    recent_entries = journal.since(live_ordering.get_lookback_windows(opening))
    evaluated, orders = map(
        stage,
        live_ordering.evaluate_requests(
            opening, retained_orders, recent_entries, requests
        ),
    )
    closing = live_ordering.closing_balances(opening, evaluated, orders)
    order_changes = live_ordering.diff_orders(orders, previous_orders)
    return {
        **journal.adding(get_changed_rows(journal.entries(evaluated), rolled_back)),
        _BALANCES_TABLE: _build_balance_upsert(stage(closing), initial),
        _LIVE_ORDERS_TABLE: UpsertOutput(
            order_changes, live_ordering.ORDER_KEYS, live_ordering.is_retracted()
        ),
    }


def _post_receipts(
    source: Store, batches: DataFrame, stored: Store
) -> dict[str, Output]:
    journal = Journal(stored, deliveries.LINE_KEYS, deliveries.JOURNAL_SCHEMA)
    new_lines = deliveries.get_bookable_lines(batches)
    initial = deliveries.build_opening_balances(source.read("stock_resources"))
    current = _get_current_balances(stored, initial, new_lines)
    rolled_back = journal.overtaken(current)

    opening = deliveries.roll_back_balances(current, rolled_back)
    lines = new_lines.unionByName(rolled_back.select(*new_lines.columns))
    entries = stage(journal.entries(deliveries.post_lines(lines, opening)))
    closing = stage(deliveries.compute_closing_balances(opening, entries))
    failure_changes = filter_subset_changes(
        entries, rolled_back, journal.keys, ~is_booked()
    )
    return {
        **journal.adding(get_changed_rows(entries, rolled_back)),
        _BALANCES_TABLE: _build_balance_upsert(closing, initial),
        "failed_delivery_lines": UpsertOutput(
            failure_changes, journal.keys, is_booked()
        ),
        "rejected_delivery_calls": AppendOutput(
            deliveries.validate_list_lengths(batches).where(~is_booked())
        ),
    }


def _get_current_balances(
    stored: Store, initial: DataFrame, calls: DataFrame
) -> DataFrame:
    """Stage and return the affected resources' balances, joined to :func:`get_call_time_ranges`."""
    time_ranges = get_call_time_ranges(calls)
    if _BALANCES_TABLE not in stored:
        return stage(_with_null_latest_call(initial).join(time_ranges, "res_id"))
    return stage(
        stored.rows_for(_BALANCES_TABLE, time_ranges.select("res_id")).join(
            time_ranges, "res_id"
        )
    )


def _build_balance_upsert(closing: DataFrame, initial: DataFrame) -> UpsertOutput:
    balances = closing.withColumn(
        LATEST_CALL_COLUMN, F.greatest(LATEST_CALL_COLUMN, "until")
    )
    return UpsertOutput(balances, ["res_id"], start=_with_null_latest_call(initial))


def _with_null_latest_call(balances: DataFrame) -> DataFrame:
    return balances.withColumn(LATEST_CALL_COLUMN, F.lit(None).cast("timestamp_ntz"))
