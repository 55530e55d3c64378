"""Test the tables written by the jobs that post stock movements."""

import json
from collections import Counter
from datetime import datetime

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tallyard.operators.usage_posting import post_requests
from tallyard.plans.posting import cycles, receipts, usage
from tallyard.sources import outputs
from tallyard.sources.scratch import stage
from tallyard.sources.store import Store
from tests.support import values

LAST_UPDATED = datetime(2025, 12, 1)
FRIDAY, SATURDAY, SUNDAY = (datetime(2026, 1, day) for day in (2, 3, 4))
BOLTS_RESOURCE = {
    "res_id": 1,
    "name": "Bolts",
    "stock_level": 10,
    "threshold": 5,
    "supplier_id": 1,
    "last_updated": LAST_UPDATED,
}
USAGE_LOG_ROW = {
    "log_id": 70,
    "res_id": 1,
    "date_used": "2025-12-30",
    "quantity_used": 2,
}
OPEN_ORDER = {
    "order_id": 30,
    "res_id": 1,
    "order_date": LAST_UPDATED,
    "quantity": 5,
    "status": "Ordered",
}


def make_usage_request(
    seq: int, quantity: int | None, ts: datetime = SATURDAY, res_id: int = 1
) -> dict:
    details = {"department": "", "operator_id": "W1"}
    return {
        "seq": seq,
        "ts": ts,
        "res_id": res_id,
        "quantity_used": quantity,
        **details,
    }


def make_order_event(seq: int, status: str) -> dict:
    return {"seq": seq, "ts": FRIDAY, "order_id": 30, "new_status": status}


@pytest.fixture
def requested(inputs) -> str:
    requests = [
        make_usage_request(1, 6),
        make_usage_request(1, 6),
        make_usage_request(2, 7),
        make_usage_request(3, 3),
        make_usage_request(4, 1, res_id=9),
    ]
    return inputs(
        stock_resources=[BOLTS_RESOURCE],
        usage_log=[USAGE_LOG_ROW],
        usage_requests=requests,
    )


def read_stock_levels(store: Store) -> list[tuple]:
    return values(store.read("stock_resources"), "stock_level", "last_updated")


def test_record_usage_is_idempotent(spark, requested, out_dir, tmp_path):
    usage.record_usage(spark, requested, out_dir)
    usage.record_usage(spark, requested, out_dir)
    usage.record_usage(spark, out_dir, str(tmp_path / "next"))

    for store in (Store(spark, out_dir), Store(spark, str(tmp_path / "next"))):
        usage_rows = values(
            store.read("usage_log"), "log_id", "quantity_used", "operator_id"
        )
        assert usage_rows == [(70, 2, None), (71, 6, None), (72, 3, None)]
        assert read_stock_levels(store) == [(1, LAST_UPDATED)]
    rejected_df = Store(spark, out_dir).read("rejected_usage_requests")
    assert values(rejected_df, "seq", "error_code", "error_message") == [
        (2, -20002, "Insufficient stock"),
        (4, -20001, "Resource does not exist"),
    ]


@pytest.mark.usefixtures("tiny_slices")
def test_outcomes_and_ids_are_deterministic_under_task_retries(spark, odd_dir):
    def fail_first_attempt(batches):
        for batch in list(batches):
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")

    source = Store(spark, odd_dir)
    requests_df, resources_df = source.tables("usage_requests", "stock_resources")
    baseline_df, retried_df = (
        source.with_new_ids("usage_log", stage(post_requests(df, resources_df)))
        for df in (
            requests_df,
            requests_df.repartition(3).mapInArrow(
                fail_first_attempt, requests_df.schema
            ),
        )
    )
    assert values(retried_df) == values(baseline_df)


def test_detailed_usage_preserves_details_and_sets_last_updated(
    spark, requested, out_dir
):
    usage.record_usage_detailed(spark, requested, out_dir)
    output = Store(spark, out_dir)
    usage_rows = values(output.read("usage_log"), "log_id", "operator_id", "department")
    assert usage_rows == [(70, None, None), (71, "W1", None), (72, "W1", None)]
    assert read_stock_levels(output) == [(1, SATURDAY)]
    assert values(
        output.read("rejected_usage_requests"), "seq", "broken_constraint"
    ) == [
        (2, "stock_resources.stock_level >= 0"),
        (4, "usage_log.res_id is in stock_resources"),
    ]


def test_clamped_usage_logs_granted_quantity(spark, requested, out_dir):
    usage.record_usage_clamped(spark, requested, out_dir)
    output = Store(spark, out_dir)
    assert values(output.read("usage_log"), "log_id", "quantity_used")[1:] == [
        (71, 6),
        (72, 4),
    ]
    assert read_stock_levels(output) == [(0, SATURDAY)]


def test_request_on_restricted_day_is_logged_as_denied(spark, inputs, out_dir):
    folder = inputs(
        stock_resources=[BOLTS_RESOURCE],
        holidays=[{"holiday_id": 1, "holiday_date": SUNDAY.date()}],
        usage_requests=[
            make_usage_request(1, 9, FRIDAY),
            make_usage_request(2, 8),
            make_usage_request(3, 3),
            make_usage_request(4, 1, SUNDAY),
        ],
    )
    usage.gated_usage_posting(spark, folder, out_dir)
    output = Store(spark, out_dir)
    assert read_stock_levels(output) == [(2, SATURDAY)]
    assert values(output.read("rejected_usage_requests"), "seq") == [3]
    assert values(
        output.read("security_violations"), "violation_id", "restriction_type"
    ) == [
        (1, "WEEKDAY_RESTRICTION"),
        (2, "HOLIDAY_RESTRICTION"),
    ]
    audit_entries = values(
        output.read("audit_log"), "status", "user_name", "new_values"
    )
    attempted_values = (
        '{"name":"Bolts","stock_level":1.00,"threshold":5.00,"unit_price":null}'
    )
    assert audit_entries == [("DENIED", "W1", attempted_values)] * 2


def test_cascade_reorders_at_threshold_crossing_and_audits_every_step(
    spark, requested, out_dir
):
    cycles.usage_to_reorder_cascade(spark, requested, out_dir)
    output = Store(spark, out_dir)
    assert read_stock_levels(output) == [(1, SATURDAY)]
    assert values(output.read("rejected_usage_requests"), "seq") == [2, 4]

    # Mean usage covers only 2 and 6: the request for 3 has the same timestamp but comes after
    # the threshold crossing.
    orders = values(
        output.read("reorders"), "order_id", "quantity", "status", "approved_by"
    )
    assert orders == [(1, 37 * 4, "Pending", None)]

    audit_entries = output.read("audit_log").orderBy("audit_id").collect()
    assert [
        (row.table_name, row.operation_type, row.record_id) for row in audit_entries
    ] == [
        ("USAGE_LOG", "INSERT", "71"),
        ("RESOURCES", "UPDATE", "1"),
        ("REORDERS", "INSERT", "1"),
        ("RESOURCES", "AUTO_REORDER", "1"),
        ("USAGE_LOG", "INSERT", "72"),
        ("RESOURCES", "UPDATE", "1"),
    ]
    assert json.loads(audit_entries[3].new_values) == {
        "new_stock": 4,
        "reorder_qty": 148,
    }


def test_cycle_applies_deliveries_then_usage_then_reorders(spark, inputs, out_dir):
    folder = inputs(
        suppliers=[{"supplier_id": 1}],
        stock_resources=[BOLTS_RESOURCE],
        reorders=[OPEN_ORDER],
        status_events=[
            make_order_event(1, "Delivered"),
            make_order_event(2, "Delivered"),
        ],
        usage_requests=[
            make_usage_request(1, 12, datetime(2026, 1, 1)),
            make_usage_request(2, 4),
        ],
    )
    cycles.replenishment_cycle(spark, folder, out_dir, closing_time=SUNDAY)
    output = Store(spark, out_dir)
    assert values(output.read("stock_resources"), "stock_level") == [3]
    assert values(output.read("usage_log"), "quantity_used") == [12]
    columns = ("order_id", "status", "quantity", "approved_by", "expected_delivery")
    assert values(output.read("reorders"), *columns) == [
        (30, "Delivered", 5, None, None),
        (31, "Pending", 37 * 12, "SYSTEM_AUTO", datetime(2026, 1, 11)),
    ]
    assert values(output.read("rejected_status_events"), "error_code") == [-20005]
    assert values(output.read("rejected_usage_requests"), "error_code") == [-20002]


def test_cycle_conserves_stock_when_rerun_after_partial_write(
    spark, odd_dir, out_dir, monkeypatch
):
    def fail_on_reorders_write(table, *args):
        if table == "reorders":
            raise OSError("power cut")
        return outputs.write(table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr("tallyard.sources.store.write", fail_on_reorders_write)
        cycles.replenishment_cycle(spark, odd_dir, out_dir)
    assert "stock_resources" not in Store(spark, out_dir)
    cycles.replenishment_cycle(spark, odd_dir, out_dir)

    def compute_opening_balances(store: Store) -> Counter:
        """Return current stock plus total usage minus total deliveries for each resource."""
        balances = Counter(
            dict(values(store.read("stock_resources"), "res_id", "stock_level"))
        )
        delivered_df = store.read("reorders").where(F.col("status") == "Delivered")
        usage_df = store.read("usage_log").select("res_id", "quantity_used")
        for res_id, quantity in values(
            usage_df.union(delivered_df.selectExpr("res_id", "-quantity"))
        ):
            if res_id in balances:
                balances[res_id] += quantity
        return balances

    assert compute_opening_balances(Store(spark, out_dir)) == compute_opening_balances(
        Store(spark, odd_dir)
    )


@pytest.fixture
def received(inputs) -> str:
    calls = [([1, 1, 9], [10, 5, 1]), ([1, 1], [-99, 2]), ([1], [1, 1]), ([1, 1], [1])]
    batches = [
        {
            "seq": seq,
            "ts": FRIDAY,
            "res_ids": ids,
            "quantities": quantities,
            "delivery_date": SUNDAY,
        }
        for seq, (ids, quantities) in enumerate(calls)
    ]
    return inputs(stock_resources=[BOLTS_RESOURCE], delivery_batches=batches * 2)


def test_bulk_delivery_skips_only_failed_lines(spark, received, out_dir):
    receipts.bulk_delivery(spark, received, out_dir)
    output = Store(spark, out_dir)
    assert read_stock_levels(output) == [(27, FRIDAY)]
    assert values(output.read("rejected_delivery_calls"), "seq") == [2, 3]
    assert values(output.read("failed_delivery_lines"), "seq", "line", "outcome") == [
        (0, 3, "UNKNOWN_RESOURCE"),
        (1, 1, "INSUFFICIENT_STOCK"),
    ]


def test_dated_bulk_delivery_rejects_batches_atomically(spark, received, out_dir):
    receipts.bulk_delivery_dated(spark, received, out_dir)
    output = Store(spark, out_dir)
    assert read_stock_levels(output) == [(26, SUNDAY)]
    rejected = values(output.read("rejected_delivery_calls"), "seq", "outcome")
    assert rejected == [(1, "INVALID_QUANTITY"), (3, "UNEQUAL_LISTS")]


def test_replayed_events_do_not_double_count_deliveries(
    spark, inputs, out_dir, tmp_path
):
    events = [make_order_event(1, "Delivered")]
    folder = inputs(
        stock_resources=[BOLTS_RESOURCE], reorders=[OPEN_ORDER], status_events=events
    )
    assert values(
        receipts.receive_deliveries(spark, folder, out_dir), "stock_level"
    ) == [15]

    replay_dir = str(tmp_path / "replay")
    Store(spark, out_dir).publish(
        replay_dir, status_events=Store(spark, folder).read("status_events")
    )
    replayed_df = receipts.receive_deliveries(spark, replay_dir)
    assert values(replayed_df, "deliveries", "stock_level") == [(0, 15)]
